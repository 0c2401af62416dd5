"""Predictions per stop in 15-minute capture windows, maintained from the arrival file stream.

Windows are assigned by snapshot time and old windows stay open: a late file
updates its window.  Row counts are stored as per-micro-batch partial counts,
one folder per attempt (a replayed micro-batch writes a second attempt and
only one completed attempt per micro-batch is read); distinct prediction ids per
window are stored once each (null-safe anti-join), so the final figures are
exact and equal a batch count over the same rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.operators.keyjoin import rows_with_unseen_keys
from feedlake.sinks.lake import read_if_exists
from feedlake.streaming.state import completed_attempts, new_attempt

from feedlake.streaming.sources import raw_file_stream

WINDOW = "15 minutes"
KEY = ["naptan_id", "window_start"]
EPOCH_PREFIX = "epoch="


def _windowed(batch: DataFrame) -> DataFrame:
    return batch.select(F.col("naptanId").alias("naptan_id"), F.window("snapshot_ts", WINDOW).start.alias("window_start"), "id")


class WindowCountWriter:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = _windowed(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows.groupBy(*KEY).agg(F.count("*").alias("rows")).write.parquet(
                new_attempt(f"{self.root}/rows", EPOCH_PREFIX, epoch_id)
            )
            ids = rows.filter(F.col("id").isNotNull()).select(*KEY, "id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
            try:
                stored = read_if_exists(spark, f"{self.root}/ids")
                new = ids
                if stored is not None:
                    # Looked at twice, and finding them shuffles the stored ids.
                    new = rows_with_unseen_keys(ids, stored, [*KEY, "id"]).persist(StorageLevel.MEMORY_AND_DISK)
                try:
                    if new.count():
                        new.write.mode("append").parquet(f"{self.root}/ids")
                finally:
                    new.unpersist()
            finally:
                ids.unpersist()
        finally:
            rows.unpersist()


def start_window_stream(
    spark: SparkSession, landing: str, root: str, checkpoint: str, fmt: str = "json", max_files_per_trigger: int | None = None
) -> StreamingQuery:
    stream = raw_file_stream(spark, landing, "arrivals", fmt, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(WindowCountWriter(root)).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Final (naptan_id, window_start, rows, predictions) from the stored partials."""
    attempts = list(completed_attempts(f"{root.rstrip('/')}/rows", EPOCH_PREFIX))
    if not attempts:
        return spark.createDataFrame([], "naptan_id string, window_start timestamp, rows bigint, predictions bigint")
    partial = spark.read.parquet(*attempts)
    rows = partial.groupBy(*KEY).agg(F.sum("rows").cast("long").alias("rows"))
    ids = read_if_exists(spark, f"{root.rstrip('/')}/ids")
    if ids is None:
        return rows.withColumn("predictions", F.lit(0).cast("long"))
    preds = ids.groupBy(*KEY).agg(F.count("*").alias("predictions"))
    cond = [rows[k].eqNullSafe(preds[k]) for k in KEY]
    return rows.join(preds, cond, "left").select(
        rows["naptan_id"], rows["window_start"], "rows", F.coalesce(preds["predictions"], F.lit(0)).cast("long").alias("predictions")
    )


def batch_window_counts(raw: DataFrame) -> DataFrame:
    """The same figures computed in one batch pass, for comparison and back-fills."""
    w = _windowed(raw)
    return w.groupBy(*KEY).agg(F.count("*").alias("rows"), F.countDistinct("id").alias("predictions"))

