"""Arrivals mart: prediction records -> dim_vehicle, dim_line, dim_station, dim_time, fact_arrival.

Only the vehicle dimension filters nulls; null stops, lines and times are
kept as their own key values.  Survivors are the earliest snapshot, then the
least untruncated ``expectedArrival`` text, then the output columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.times import hour_key, iso_instant
from feedlake.operators.dedupe import earliest_per_key
from feedlake.operators.timedim import hour_dimension

FACT_COLUMNS = ["fact_arrival_id", "station_id", "vehicle_id", "time_to_station", "line_id", "time_id"]


def predictions(raw: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """The columns the mart uses, renamed to table names."""
    return raw.select(
        *[c for c in scope if c != "snapshot_ts"],
        "snapshot_ts",
        F.col("id").alias("fact_arrival_id"),
        F.col("naptanId").alias("station_id"),
        F.col("stationName").alias("station_name"),
        F.col("vehicleId").alias("vehicle_id"),
        F.col("lineId").alias("line_id"),
        F.col("lineName").alias("line_name"),
        F.col("modeName").alias("mode"),
        F.col("timeToStation").alias("time_to_station"),
        F.col("expectedArrival").alias("expected_arrival"),
    )


def dim_vehicle(pred: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return pred.select(*scope, "vehicle_id").filter(F.col("vehicle_id").isNotNull()).distinct()


def dim_line(pred: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return earliest_per_key(
        pred.select(*scope, "line_id", "line_name", "mode", "snapshot_ts", "expected_arrival"),
        [*scope, "line_id"],
        ["snapshot_ts", "expected_arrival", "line_name", "mode"],
        payload=["line_name", "mode"],
    )


def dim_station(pred: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return earliest_per_key(
        pred.select(*scope, "station_id", "station_name", "snapshot_ts", "expected_arrival"),
        [*scope, "station_id"],
        ["snapshot_ts", "expected_arrival", "station_name"],
        payload=["station_name"],
    )


def dim_time(pred: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Hours of every predicted arrival, before predictions are de-duplicated (date last)."""
    return hour_dimension(pred, iso_instant("expected_arrival"), date_first=False, scope=scope)


def earliest_predictions(pred: DataFrame, scope: Sequence[str] = (), first_by: Sequence[str] = ()) -> DataFrame:
    """The surviving row of each prediction id, still carrying its untruncated time text.

    Rows that are least by ``first_by`` (such as the file's landing time) go before all others.
    """
    payload = ["snapshot_ts", "expected_arrival", "station_id", "vehicle_id", "time_to_station", "line_id"]
    return earliest_per_key(
        pred.select(*scope, *first_by, "fact_arrival_id", *payload), [*scope, "fact_arrival_id"], [*first_by, *payload],
        payload=[*first_by, *payload],
    )


def fact_arrival(pred: DataFrame, scope: Sequence[str] = (), first_by: Sequence[str] = ()) -> DataFrame:
    chosen = earliest_predictions(pred, scope, first_by)
    return chosen.withColumn("time_id", hour_key(iso_instant("expected_arrival"))).select(*scope, *first_by, *FACT_COLUMNS)


def arrivals_mart(raw: DataFrame, scope: Sequence[str] = ()) -> dict[str, DataFrame]:
    pred = predictions(raw, scope)
    return {
        "dim_vehicle": dim_vehicle(pred, scope),
        "dim_line": dim_line(pred, scope),
        "dim_station": dim_station(pred, scope),
        "dim_time": dim_time(pred, scope),
        "fact_arrival": fact_arrival(pred, scope),
    }
