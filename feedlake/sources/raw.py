"""Raw feed tables: one row per top-level record of one saved snapshot file.

The raw zone is stored as Parquet tables named ``<feed>_raw`` under a base
folder, each row carrying ``snapshot_file``, ``snapshot_ts`` and
``landed_at``.  Column pruning and filters reach the Parquet scan, so a job
reading two columns of the arrivals feed reads only those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEEDS = ("bikepoint", "arrivals", "tubestatus")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_feed(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    """Read the raw table of one feed (``bikepoint``, ``arrivals`` or ``tubestatus``)."""
    if feed not in FEEDS:
        raise ValueError(f"unknown feed {feed!r}")
    return read_table(spark, base_dir, f"{feed}_raw")


def read_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_endpoints")


def read_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fetch_responses")


def read_feed_if_present(spark: SparkSession, base_dir: str, feed: str) -> DataFrame | None:
    """The feed's raw table, or None when it is missing or holds no rows.

    Any other read error propagates: only an absent feed is skipped.
    """
    from pyspark.errors import AnalysisException

    try:
        df = read_feed(spark, base_dir, feed)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    if df.isEmpty():
        return None
    return df
