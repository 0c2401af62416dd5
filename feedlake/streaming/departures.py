"""Live departure board: the next visits at each stop, kept from the stream of arrival files.

The stored board holds the rows of each stop's newest snapshot.  A newer
snapshot replaces them all, an older one that lands late changes nothing, and
the same one once more adds nothing, so the order and grouping of files do not matter.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.times import iso_instant
from feedlake.operators.dedupe import asc, least_by
from feedlake.streaming.sources import raw_file_stream
from feedlake.streaming.state import VersionedTable

_VISIT = ["line_id", "vehicle_id", "destination_name"]


def newest_snapshots(rows: DataFrame) -> DataFrame:
    """The distinct rows of each stop's greatest ``snapshot_ts``."""
    newest = rows.groupBy("naptan_id").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return rows.join(newest, ["naptan_id", "snapshot_ts"], "left_semi").distinct()


class DeparturesBatchWriter:
    """``foreachBatch`` function that brings the stored board forward."""

    def __init__(self, state_root: str):
        self.table = VersionedTable(state_root)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        rows = batch.where("naptanId IS NOT NULL").select(
            F.col("naptanId").alias("naptan_id"), "snapshot_ts", "id", F.col("lineId").alias("line_id"), F.col("vehicleId").alias("vehicle_id"),
            F.col("destinationName").alias("destination_name"), iso_instant("expectedArrival").alias("expected_arrival"),
        )
        # A stop whose newest snapshot has nothing to show keeps its rows here, so that an older snapshot can't return.
        arrived = newest_snapshots(rows).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stored = self.table.read_before(batch.sparkSession, epoch_id)
            self.table.write(arrived if stored is None else newest_snapshots(stored.unionByName(arrived)), epoch_id)
        finally:
            arrived.unpersist()


def start_departures_stream(
    spark: SparkSession, landing: str, state_root: str, checkpoint: str, fmt: str = "json", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    stream = raw_file_stream(spark, landing, "arrivals", fmt, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(DeparturesBatchWriter(state_root)).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def departures(rows: DataFrame) -> DataFrame:
    """The visits still to come of each stop's snapshot, numbered in order of arrival."""
    ahead = rows.where("id IS NOT NULL AND expected_arrival >= snapshot_ts")
    order = [part for c in ("expected_arrival", *_VISIT) for part in asc(c, nulls_last=True)]
    visits = least_by(ahead, ["naptan_id", "id", "snapshot_ts"], order, [*_VISIT, "expected_arrival"])
    place = F.row_number().over(Window.partitionBy("naptan_id").orderBy("expected_arrival", "id"))
    wait = F.floor((F.unix_micros("expected_arrival") - F.unix_micros("snapshot_ts")) / F.lit(1_000_000)).cast("long")
    return visits.select("naptan_id", place.alias("position"), "id", *_VISIT, "snapshot_ts", "expected_arrival", wait.alias("wait_seconds"))


def read_departures(spark: SparkSession, state_root: str) -> DataFrame | None:
    stored = VersionedTable(state_root).read_latest(spark)
    return None if stored is None else departures(stored)
