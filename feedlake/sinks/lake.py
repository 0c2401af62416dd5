"""Idempotent, insert-only loading of refined tables.

Each stored row carries ``id``, the row hash of its columns in order, as the
last column.  A load hashes the batch, keeps one row per id, anti-joins the
ids already stored and appends only the rest, so repeating a load inserts
nothing and a load that stopped midway can simply be rerun.

Only a missing path or an empty folder counts as a first load; any other
read error, or a stored table without ``id``, stops the load instead of
appending a second copy of the table.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.hashing import row_hash
from feedlake.operators.dedupe import earliest_per_key
from feedlake.sinks.replace import finish_replacement

log = logging.getLogger(__name__)

AUDIT_SCHEMA = "feed string, table_name string, batch_rows bigint, new_rows bigint"
# Table of the capture days whose snapshots were taken out of the lake.
WITHDRAWN = "withdrawn"
FIRST_LOAD_CONDITIONS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


@dataclass(frozen=True)
class LoadCount:
    feed: str
    table_name: str
    batch_rows: int
    new_rows: int


def table_location(lake_root: str, feed: str, table: str) -> str:
    return f"{lake_root.rstrip('/')}/refined/{feed}/{table}"


def with_row_id(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Append ``id``, the hash of ``cols`` (default: every column) in order; input must not have ``id`` already."""
    if "id" in df.columns:
        raise ValueError("input already has an 'id' column; refusing to overwrite it")
    return df.withColumn("id", row_hash(df.columns if cols is None else cols))


def id_start(row_id: Column) -> Column:
    """A number that stands for a row hash where rows are dealt and ordered."""
    return F.xxhash64(row_id)


def distinct_by_start(df: DataFrame) -> DataFrame:
    """The rows of ``distinct_ids``, dealt over the tasks by ``_start``, a number made of their id.

    A hash can't be compressed and is longer than most rows.  So only a number made of it
    travels with a row, and the whole is computed again where the rows meet.
    """
    cols = list(df.columns)
    met = with_row_id(df).withColumn("_start", id_start(F.col("id"))).drop("id").repartition("_start")
    return earliest_per_key(with_row_id(met, cols), ["_start", "id"], cols, payload=cols).select(*cols, "id", "_start")


def distinct_ids(df: DataFrame) -> DataFrame:
    """Hash rows and keep one row per id (the least row, so reruns pick the same one)."""
    return distinct_by_start(df).drop("_start")


def without_ids(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Rows whose id the others don't have; ids are compared as bytes, half as long as their text."""
    return rows.join(others.select(F.unhex("id").alias("_other")), F.unhex(rows["id"]) == F.col("_other"), "left_anti")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when it does not exist yet (missing or empty folder).

    Any other read error propagates.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in FIRST_LOAD_CONDITIONS:
            return None
        raise


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored refined table (which must carry ``id``), or None before its first load.

    A replacement that an earlier run didn't finish is finished first.
    """
    stored = read_if_exists(spark, path)
    if stored is None and finish_replacement(spark, path):
        stored = read_if_exists(spark, path)
    if stored is None:
        return None
    if "id" not in stored.columns:
        raise ValueError(f"stored table {path} has no 'id' column")
    return stored


def without_withdrawn_days(rows: DataFrame, lake_root: str, day: Column) -> DataFrame:
    """Rows whose capture day has not been withdrawn from the lake."""
    withdrawn = read_if_exists(rows.sparkSession, f"{lake_root.rstrip('/')}/{WITHDRAWN}")
    if withdrawn is None:
        return rows
    return rows.join(withdrawn.select(F.col("capture_day").alias("_withdrawn")).distinct(), day == F.col("_withdrawn"), "left_anti")


def unseen_rows(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Rows of an id-bearing batch whose id is not stored at ``path``."""
    stored = read_stored(spark, path)
    if stored is None:
        return batch
    return without_ids(batch, stored)


def insert_set(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """The rows a load of ``df`` into ``path`` would append: hashed, one per id, not yet stored."""
    return unseen_rows(spark, distinct_ids(df), path)


def flag_unseen(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """The batch of ``distinct_by_start`` with ``_new``: true where the id is not stored at ``path``.

    Stored ids are gathered by ``_start`` first, so the left join cannot
    multiply rows, and the batch stays where it is.
    """
    stored = read_stored(spark, path)
    if stored is None:
        return batch.withColumn("_new", F.lit(True))
    seen = stored.groupBy(id_start(F.col("id")).alias("_start")).agg(F.collect_set(F.unhex("id")).alias("_seen"))
    known = F.coalesce(F.array_contains("_seen", F.unhex("id")), F.lit(False))
    return batch.join(seen, "_start", "left").withColumn("_new", ~known).drop("_seen")


def append_unseen(spark: SparkSession, df: DataFrame, path: str, feed: str, table: str) -> LoadCount:
    """Load one table: hash, de-duplicate, flag stored ids, count both, append the new rows.

    Two actions per table: one aggregate for both counts over the persisted,
    flagged batch, and the append itself, skipped when nothing is new.
    """
    cols = list(df.columns)
    flagged = flag_unseen(spark, distinct_by_start(df), path).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = flagged.agg(
            F.count("*").alias("batch_rows"), F.coalesce(F.sum(F.col("_new").cast("long")), F.lit(0)).alias("new_rows")
        ).first()
        batch_rows, new_rows = int(totals["batch_rows"]), int(totals["new_rows"])
        if new_rows:
            new = flagged.filter(F.col("_new")).select(*cols, "id")
            new.write.mode("append").option("compression", "snappy").parquet(path)
    finally:
        flagged.unpersist()
    log.info("%s/%s: batch %d, new %d", feed, table, batch_rows, new_rows)
    return LoadCount(feed, table, batch_rows, new_rows)


def load_tables(
    spark: SparkSession,
    feed: str,
    tables: Mapping[str, DataFrame],
    lake_root: str,
    order: Sequence[str] | None = None,
) -> list[LoadCount]:
    """Load the tables of one mart in order (dimensions before facts)."""
    counts = []
    for table in (list(tables) if order is None else order):
        if table not in tables:
            continue
        counts.append(append_unseen(spark, tables[table], table_location(lake_root, feed, table), feed, table))
    return counts


def audit_frame(spark: SparkSession, counts: Sequence[LoadCount]) -> DataFrame:
    """The load counts as a small DataFrame (feed, table_name, batch_rows, new_rows)."""
    return spark.createDataFrame([(c.feed, c.table_name, c.batch_rows, c.new_rows) for c in counts], AUDIT_SCHEMA)
