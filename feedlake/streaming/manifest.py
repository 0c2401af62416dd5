"""Refresh the lake from a manifest of landed files, so that no refresh lists the raw zone.

Whoever lands files announces them: each gets one row in the feed's manifest,
a table beside the lake that says when the file landed, how many records it
has and where they are stored.  The streams read the manifest alone and open
only the files of its new rows, so a refresh costs what the new files cost,
however many there are already.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.marts import MART_TABLES
from feedlake.operators.keyjoin import rows_with_unseen_keys
from feedlake.session import new_work_dir
from feedlake.sinks.lake import read_if_exists
from feedlake.sources.raw import FEEDS
from feedlake.streaming.lake import LakeBatchWriter, run_until_caught_up
from feedlake.streaming.sources import REMEMBERED, raw_table_schema

MANIFEST_SCHEMA = "snapshot_file string, landed_at timestamp, records bigint, stored_in array<string>"


def manifest_location(work_dir: str, feed: str) -> str:
    return f"{work_dir.rstrip('/')}/manifest/{feed}"


def origins_location(work_dir: str, feed: str) -> str:
    """Path of the table that says which file each row of the feed's fact came from."""
    return f"{work_dir.rstrip('/')}/origins/{feed}"


def announce_files(landed: DataFrame, work_dir: str, feed: str) -> None:
    """Enter the snapshot files of ``landed`` in the feed's manifest, each once.

    ``landed`` is a plain read of the Parquet files that were just written, in
    the raw table's layout.  Files that the manifest has already are passed over.
    """
    spark, path = landed.sparkSession, manifest_location(work_dir, feed)
    files = landed.groupBy("snapshot_file").agg(
        F.min("landed_at").alias("landed_at"), F.count("*").alias("records"), F.collect_set("_metadata.file_path").alias("stored_in")
    )
    known = read_if_exists(spark, path)
    if known is not None:
        files = rows_with_unseen_keys(files, known.select("snapshot_file"), ["snapshot_file"])
    files.write.mode("append").parquet(path)


def rows_of_listed_files(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """The rows whose snapshot file is listed.

    Data files seldom hold rows of other snapshot files.  Those are listed instead and stored, so that Spark knows how
    few they are and doesn't shuffle all rows to leave them out.
    """
    spark, others = rows.sparkSession, f"{new_work_dir(rows.sparkSession, 'unlisted')}/files"
    named = rows.where("snapshot_file IS NOT NULL")
    named.select("snapshot_file").distinct().join(listed, "snapshot_file", "left_anti").write.parquet(others)
    return named.join(spark.read.schema("snapshot_file string").parquet(others), "snapshot_file", "left_anti")


class ManifestBatchWriter:
    """``foreachBatch`` function loading the files behind new manifest rows into the lake."""

    def __init__(self, work_dir: str, feed: str):
        self.feed = feed
        self.load = LakeBatchWriter(f"{work_dir.rstrip('/')}/lake", feed, origins=origins_location(work_dir, feed))

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        listed = batch.select("snapshot_file", "stored_in").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # The reader needs the names of the data files that it opens, as it would get them from a listing.
            paths = [r[0] for r in listed.select(F.explode("stored_in")).distinct().collect()]
            if paths:
                rows = batch.sparkSession.read.schema(raw_table_schema(self.feed)).parquet(*paths)
                self.load(rows_of_listed_files(rows, listed), epoch_id)
        finally:
            listed.unpersist()


def start_manifest_stream(spark: SparkSession, work_dir: str, feed: str) -> StreamingQuery:
    """Load what the feed's manifest lists since the last run, then stop."""
    entries = spark.readStream.option("maxFileAge", REMEMBERED).schema(MANIFEST_SCHEMA).parquet(manifest_location(work_dir, feed))
    writer = entries.writeStream.foreachBatch(ManifestBatchWriter(work_dir, feed))
    return writer.option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoints/{feed}").trigger(availableNow=True).start()


def refresh_from_manifest(spark: SparkSession, work_dir: str) -> None:
    """Bring ``<work_dir>/lake`` up to date with the files announced under ``<work_dir>/manifest``; feeds without any are skipped."""
    present = [feed for feed in FEEDS if read_if_exists(spark, manifest_location(work_dir, feed)) is not None]
    run_until_caught_up([start_manifest_stream(spark, work_dir, feed) for feed in present])


def file_contributions(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every file of the manifest with the number of rows that it added to its feed's fact table."""
    out = spark.createDataFrame([], "feed string, snapshot_file string, landed_at timestamp, records bigint, new_rows bigint")
    for feed in MART_TABLES:
        files = read_if_exists(spark, manifest_location(work_dir, feed))
        if files is None:
            continue
        origins = read_if_exists(spark, origins_location(work_dir, feed))
        if origins is None:
            counted = files.withColumn("new_rows", F.lit(0).cast("bigint"))
        else:
            added = origins.groupBy("snapshot_file").agg(F.count("*").alias("new_rows"))
            counted = files.join(added, "snapshot_file", "left").fillna(0, ["new_rows"])
        out = out.unionByName(counted.select(F.lit(feed).alias("feed"), "snapshot_file", "landed_at", "records", "new_rows"))
    return out
