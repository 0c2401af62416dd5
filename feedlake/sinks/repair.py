"""Repair of tables that have grown by insert-only loads.

A load never changes a stored row.  When a late file or a new name makes
another row the right one for a key, the load adds it and the old one stays.
The repair takes such superseded rows out and merges small files.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.marts import MART_TABLES
from feedlake.marts.build import persisted_mart
from feedlake.session import ensure_utc
from feedlake.sinks.lake import distinct_by_start, flag_unseen, read_stored, table_location
from feedlake.sinks.replace import discard_staged, put_in_place, stage_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepairCount:
    feed: str
    table_name: str
    stored_rows: int
    removed_rows: int
    kept_rows: int


def repair_table(spark: SparkSession, current: DataFrame, path: str, feed: str, table: str) -> RepairCount:
    """Keep only the stored rows that ``current``, the table as all history gives it, has; one for each id.

    Rows that a load has yet to add are not added.  A table with nothing to
    take out and no file to merge stays untouched.  The kept rows are taken
    from ``current``, so of the stored table only the ids are shuffled.
    """
    stored = read_stored(spark, path)
    if stored is None:
        return RepairCount(feed, table, 0, 0, 0)
    right = flag_unseen(spark, distinct_by_start(current), path).filter(~F.col("_new"))
    staged = stage_table(right.select(*stored.columns), path, deal=False)
    kept = spark.read.schema(stored.schema).parquet(staged)
    before, after = stored.count(), kept.count()
    if before == after and len(stored.inputFiles()) <= len(kept.inputFiles()):
        discard_staged(spark, staged)
    else:
        put_in_place(spark, staged, path)
    log.info("%s/%s: %d rows stored, %d kept", feed, table, before, after)
    return RepairCount(feed, table, before, before - after, after)


def repair_lake(spark: SparkSession, raw_feeds: Mapping[str, DataFrame | None], lake_root: str) -> list[RepairCount]:
    """Repair every table of the feeds that are present, facts first, so that no fact loses its dimension row before it goes."""
    ensure_utc(spark)
    counts = []
    for feed, tables in MART_TABLES.items():
        raw = raw_feeds.get(feed)
        if raw is None:
            continue
        with persisted_mart(feed, raw) as build:
            done = {t: repair_table(spark, build.tables[t], table_location(lake_root, feed, t), feed, t) for t in reversed(tables)}
        counts.extend(done[t] for t in tables)
    return counts
