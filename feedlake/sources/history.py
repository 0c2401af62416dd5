"""A feed's full raw history: the stored raw table plus snapshot files saved since."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from feedlake.session import new_work_dir
from feedlake.sources.raw import read_feed_if_present
from feedlake.sources.snapshots import SnapshotRead, read_snapshots


def feed_history(
    spark: SparkSession, raw_dir: str | None, raw_root: str | None, feed: str
) -> tuple[DataFrame | None, SnapshotRead | None]:
    """Union of the feed's raw table (under ``raw_dir``) and its snapshot files (under ``raw_root``).

    Either source may be absent; the result is None when both are.  The files
    are read and parsed once, into Parquet, as every table of a mart reads them again.
    The second value lists the corrupt files from there, so they can be quarantined.
    """
    table = read_feed_if_present(spark, raw_dir, feed) if raw_dir else None
    files = read_snapshots(spark, raw_root, feed) if raw_root else None
    parts = [] if table is None else [table]
    if files:
        parsed = f"{new_work_dir(spark, 'parsed')}/{feed}"
        # Each task reads few snapshot files, so its records alone would make a small file.
        files.parsed.hint("rebalance").write.parquet(parsed)
        files = replace(files, parsed=spark.read.schema(files.parsed.schema).parquet(parsed))
        parts.append(files.records)
    if not parts:
        return None, files
    history = parts[0]
    for p in parts[1:]:
        history = history.unionByName(p, allowMissingColumns=True)
    return history, files
