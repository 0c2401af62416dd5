"""Line-status mart: line -> status -> validity period -> dim_line, dim_time, fact_status.

The status's own ``lineId`` is the line key and is required; a status with
no validity period vanishes, and its line too if nothing else survives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.hashing import row_hash
from feedlake.functions.times import hour_key, iso_instant
from feedlake.operators.dedupe import earliest_per_key
from feedlake.operators.timedim import hour_dimension

PERIOD_COLUMNS = [
    "snapshot_file", "snapshot_ts", "line_name", "mode", "line_id", "status", "reason", "start_time", "end_time",
]
FACT_KEY = ["line_id", "start_time_id", "end_time_id", "status"]
FACT_COLUMNS = ["line_id", "status", "reason", "start_time_id", "end_time_id", "fact_tube_status_id"]


def status_periods(raw: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per (line, status, validity period); rows without a status line id are dropped."""
    extra = [c for c in scope if c not in ("snapshot_file", "snapshot_ts")]
    statuses = raw.select(
        *extra, "snapshot_file", "snapshot_ts", F.col("name").alias("line_name"), F.col("modeName").alias("mode"),
        F.explode("lineStatuses").alias("s"),
    )
    periods = statuses.select(
        *extra, "snapshot_file", "snapshot_ts", "line_name", "mode",
        F.col("s.lineId").alias("line_id"),
        F.col("s.statusSeverityDescription").alias("status"),
        F.col("s.reason").alias("reason"),
        F.explode("s.validityPeriods").alias("p"),
    )
    return periods.filter(F.col("line_id").isNotNull()).select(
        *extra, *PERIOD_COLUMNS[:-2], F.col("p.fromDate").alias("start_time"), F.col("p.toDate").alias("end_time"),
    )


def dim_line(periods: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return earliest_per_key(
        periods.select(*scope, "line_id", "line_name", "mode", "snapshot_ts", "start_time"),
        [*scope, "line_id"],
        ["snapshot_ts", "start_time", "line_name", "mode"],
        payload=["line_name", "mode"],
    )


def dim_time(periods: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Hours of period starts and ends (not the hours between), date last."""
    ends = periods.select(*scope, F.explode(F.array("start_time", "end_time")).alias("t")).filter(F.col("t").isNotNull())
    return hour_dimension(ends, iso_instant("t"), date_first=False, scope=scope)


def fact_status(periods: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    keyed = periods.select(
        *scope, "line_id", "status", "reason", "snapshot_ts", "start_time", "end_time",
        hour_key(iso_instant("start_time")).alias("start_time_id"),
        hour_key(iso_instant("end_time")).alias("end_time_id"),
    )
    chosen = earliest_per_key(
        keyed, [*scope, *FACT_KEY], ["snapshot_ts", "start_time", "end_time", "reason"], payload=["reason"]
    )
    return chosen.withColumn("fact_tube_status_id", row_hash(FACT_KEY)).select(*scope, *FACT_COLUMNS)


def status_mart(raw: DataFrame, scope: Sequence[str] = ()) -> dict[str, DataFrame]:
    periods = status_periods(raw, scope)
    return {
        "dim_line": dim_line(periods, scope), "dim_time": dim_time(periods, scope), "fact_status": fact_status(periods, scope),
    }
