"""Live bike board: each station's most recent valid reading, kept from the file stream.

Readings are formed within each file.  A station's state moves only forward
- to a reading with a greater snapshot time, then modified text, then
landing time - so a late file holding an older snapshot never overwrites a
newer state.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlake.marts.bikes import bike_readings
from feedlake.operators.dedupe import latest_per_key
from feedlake.streaming.lake import FILE_SCOPE
from feedlake.streaming.sources import raw_file_stream, with_file_landing
from feedlake.streaming.state import VersionedTable

BOARD_COLUMNS = ["station_id", "station_name", "snapshot_ts", "modified", "bikes", "empty_docks", "total_docks", "ebikes"]
_ORDER = ["snapshot_ts", "modified", "landed_at"]


def latest_readings(readings: DataFrame) -> DataFrame:
    """Per station, the reading with the greatest snapshot_ts, then modified, then landed_at."""
    payload = [c for c in BOARD_COLUMNS if c != "station_id"] + ["landed_at"]
    return latest_per_key(readings.select(*BOARD_COLUMNS, "landed_at"), ["station_id"], _ORDER, payload=payload)


class BoardBatchWriter:
    """``foreachBatch`` function upserting the board state table."""

    def __init__(self, state_root: str):
        self.table = VersionedTable(state_root)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        cached = with_file_landing(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            candidates = latest_readings(bike_readings(cached, FILE_SCOPE))
            previous = self.table.read_before(spark, epoch_id)
            merged = candidates if previous is None else latest_readings(previous.unionByName(candidates))
            self.table.write(merged.select(*BOARD_COLUMNS, "landed_at"), epoch_id)
        finally:
            cached.unpersist()


def start_board_stream(
    spark: SparkSession, landing: str, state_root: str, checkpoint: str, fmt: str = "json",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    stream = raw_file_stream(spark, landing, "bikepoint", fmt, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(BoardBatchWriter(state_root)).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def read_board(spark: SparkSession, state_root: str) -> DataFrame | None:
    latest = VersionedTable(state_root).read_latest(spark)
    return None if latest is None else latest.select(*BOARD_COLUMNS)
