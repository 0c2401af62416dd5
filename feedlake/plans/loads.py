"""Build the marts from raw feeds and load them into the lake.

``load_marts`` is the multi-table load: each present feed's mart is built
over one persisted base and its tables are appended, dimensions before the
fact, so a rerun after a failure completes the missing tables without
duplicating the others.  Absent feeds are skipped with a warning.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.marts import MART_TABLES
from feedlake.marts.build import persisted_mart
from feedlake.session import ensure_utc, new_work_dir
from feedlake.sinks.catalog import register_lake_views
from feedlake.sinks.lake import LoadCount, append_unseen, audit_frame, load_tables, read_stored, table_location, without_withdrawn_days
from feedlake.sources.raw import FEEDS, read_feed_if_present

log = logging.getLogger(__name__)


def _load_feed(spark: SparkSession, feed: str, raw: DataFrame, lake_root: str, order: list[str]) -> list[LoadCount]:
    """Load one feed's tables: its dimensions concurrently, then its fact once they are written.

    The feed's quarantine (rows its cleansing drops) is kept beside the
    refined tables under ``<lake_root>/quarantine/<feed>``, insert-only like
    the tables themselves.
    """
    with persisted_mart(feed, raw) as build:
        mart = build.tables
        dims = [t for t in order if not t.startswith("fact")]
        facts = [t for t in order if t.startswith("fact")]
        with ThreadPoolExecutor(max_workers=max(1, len(dims))) as pool:
            futures = [pool.submit(load_tables, spark, feed, mart, lake_root, [t]) for t in dims]
            counts = [c for f in futures for c in f.result()]
        counts.extend(load_tables(spark, feed, mart, lake_root, facts))
        for name, rows in build.quarantine.items():
            append_unseen(spark, rows, f"{lake_root.rstrip('/')}/quarantine/{feed}/{name}", feed, name)
    by_order = {t: i for i, t in enumerate(order)}
    return sorted(counts, key=lambda c: by_order[c.table_name])


def load_marts(
    spark: SparkSession,
    raw_feeds: Mapping[str, DataFrame | None],
    lake_root: str,
    tables: Iterable[str] | None = None,
) -> list[LoadCount]:
    """Build and load each present feed's mart; returns one count per loaded table.

    Feeds load concurrently (separate Spark jobs sharing the executors); within
    a feed, dimensions are written before the fact, so a run that stops midway
    leaves no fact row whose dimensions were not attempted.  ``tables`` limits
    the load to those table names (all when None).  Snapshots of days that were
    withdrawn from the lake are left out.
    """
    ensure_utc(spark)
    wanted = set(tables) if tables is not None else None
    present = []
    for feed in FEEDS:
        if raw_feeds.get(feed) is None:
            log.warning("feed %s is absent; its mart is skipped", feed)
            continue
        order = [t for t in MART_TABLES[feed] if wanted is None or t in wanted]
        present.append((feed, order))
    with ThreadPoolExecutor(max_workers=max(1, len(present))) as pool:
        futures = [
            pool.submit(_load_feed, spark, feed, without_withdrawn_days(raw_feeds[feed], lake_root, F.to_date("snapshot_ts")), lake_root, order)
            for feed, order in present
        ]
        counts = [c for f in futures for c in f.result()]
    register_stored_views(spark, lake_root)
    return counts


def register_stored_views(spark: SparkSession, lake_root: str) -> list[str]:
    """Register every stored refined table as a view ``<feed>_<table>``."""
    present = {
        feed: [t for t in names if read_stored(spark, table_location(lake_root, feed, t)) is not None]
        for feed, names in MART_TABLES.items()
    }
    return register_lake_views(spark, lake_root, present)


def read_raw_feeds(spark: SparkSession, raw_dir: str, feeds: Iterable[str] = FEEDS) -> dict[str, DataFrame | None]:
    return {feed: read_feed_if_present(spark, raw_dir, feed) for feed in feeds}


def _load_job(spark: SparkSession, raw_dir: str, feeds: Iterable[str], lake_root: str | None) -> DataFrame:
    lake_root = lake_root or new_work_dir(spark, "lake")
    return audit_frame(spark, load_marts(spark, read_raw_feeds(spark, raw_dir, feeds), lake_root))


def load_bikepoint_mart(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Load refined/bikepoint/{dim_station, dim_time, fact_bike}; returns the load counts."""
    return _load_job(spark, raw_dir, ["bikepoint"], lake_root)


def load_arrivals_mart(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Load the five refined/arrivals tables; returns the load counts."""
    return _load_job(spark, raw_dir, ["arrivals"], lake_root)


def load_tubestatus_mart(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Load the three refined/tubestatus tables; returns the load counts."""
    return _load_job(spark, raw_dir, ["tubestatus"], lake_root)


def load_all_marts(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Load all eleven refined tables in one run, skipping absent feeds."""
    return _load_job(spark, raw_dir, FEEDS, lake_root)


def table_counts(spark: SparkSession, lake_root: str) -> list[tuple[str, str, int]]:
    """(feed, table, stored rows) for every stored refined table."""
    out = []
    for feed, names in MART_TABLES.items():
        for t in names:
            stored = read_stored(spark, table_location(lake_root, feed, t))
            out.append((feed, t, 0 if stored is None else stored.count()))
    return out
