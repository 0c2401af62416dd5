"""Bike-dock mart: station properties -> readings -> dim_station, dim_time, fact_bike.

Each station record carries a bag of key/value/modified properties.  A
reading is the set of properties sharing the station, its name and the
property's own ``modified`` text; the six count fields are pivoted out of it,
cleansed, and sampled once per station and hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.casts import strict_int
from feedlake.functions.times import hour_key, iso_instant
from feedlake.operators.dedupe import earliest_per_key
from feedlake.operators.reshape import pivot_first_value
from feedlake.operators.timedim import hour_dimension

# Property keys pivoted into reading fields (exact, case-sensitive), and the
# text column each becomes.
PROPERTY_KEYS = ["TerminalName", "NbBikes", "NbEmptyDocks", "NbDocks", "NbStandardBikes", "NbEBikes"]
READING_FIELDS = ["terminal_name", "nb_bikes", "nb_empty_docks", "nb_docks", "nb_standard_bikes", "nb_ebikes"]

# Integer counts made from the text fields.
COUNT_COLUMNS = {
    "bikes": "nb_bikes",
    "empty_docks": "nb_empty_docks",
    "total_docks": "nb_docks",
    "standard_bikes": "nb_standard_bikes",
    "ebikes": "nb_ebikes",
}

READING_KEY = ["station_id", "station_name", "modified"]
VALID_COLUMNS = ["station_id", "station_name", "modified", "snapshot_ts", "terminal_name", *COUNT_COLUMNS]
FACT_COLUMNS = ["station_id", "bikes", "empty_docks", "total_docks", "standard_bikes", "ebikes", "time_id"]

REJECT_COLUMNS = ["station_id", "station_name", "modified", "snapshot_ts", "reason"]
# Reasons a pivoted reading is rejected, in the order the checks run.
REJECT_REASONS = ["missing_field", "duplicate", "not_integer", "negative", "unbalanced"]


def explode_properties(raw: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per property element; a null or empty bag gives no rows."""
    extra = [c for c in scope if c not in ("snapshot_file", "snapshot_ts")]
    return raw.select(
        *extra,
        "snapshot_file",
        "snapshot_ts",
        F.col("id").alias("station_id"),
        F.col("commonName").alias("station_name"),
        F.explode("additionalProperties").alias("p"),
    ).select(
        *extra,
        "snapshot_file",
        "snapshot_ts",
        "station_id",
        "station_name",
        F.col("p.key").alias("key"),
        F.col("p.value").alias("value"),
        F.col("p.modified").alias("modified"),
    )


def pivot_readings(properties: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One reading per (station_id, station_name, modified) with the six fields as text.

    With a ``scope`` (such as the snapshot file), readings are formed within
    each scope value only.
    """
    scope = list(scope)
    pivoted = pivot_first_value(
        properties.select(*scope, "snapshot_ts", *READING_KEY, "key", "value"),
        [*scope, *READING_KEY],
        "key",
        "value",
        PROPERTY_KEYS,
        READING_FIELDS,
        "snapshot_ts",
    )
    return pivoted.select(*scope, *READING_KEY, "snapshot_ts", *READING_FIELDS)


def classify_readings(pivoted: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Pivoted readings with integer counts and ``reason`` (null when the reading is valid).

    Checks run in order: required fields, one reading per (station_id,
    modified) by least snapshot_ts then name, integer conversion, non-negative
    docks and bike kinds, and the dock balance.  De-duplication comes before
    the value rules, so a losing duplicate never stands in for a bad winner.
    """
    required = ["station_id", "station_name", "modified", *READING_FIELDS]
    complete = F.lit(True)
    for c in required:
        complete = complete & F.col(c).isNotNull()
    by_reading = Window.partitionBy(*scope, "station_id", "modified").orderBy(
        F.when(complete, 0).otherwise(1), "snapshot_ts", "station_name"
    )
    typed = pivoted.withColumn("_complete", complete).withColumn("_rank", F.row_number().over(by_reading))
    for name, text in COUNT_COLUMNS.items():
        typed = typed.withColumn(name, strict_int(text))
    all_int = F.lit(True)
    for name in COUNT_COLUMNS:
        all_int = all_int & F.col(name).isNotNull()
    non_negative = (
        (F.col("empty_docks") >= 0) & (F.col("total_docks") >= 0) & (F.col("standard_bikes") >= 0) & (F.col("ebikes") >= 0)
    )
    balanced = F.col("bikes").cast("long") + F.col("empty_docks").cast("long") == F.col("total_docks").cast("long")
    reason = (
        F.when(~F.col("_complete"), F.lit("missing_field"))
        .when(F.col("_rank") > 1, F.lit("duplicate"))
        .when(~all_int, F.lit("not_integer"))
        .when(~non_negative, F.lit("negative"))
        .when(~balanced, F.lit("unbalanced"))
    )
    return typed.withColumn("reason", reason).drop("_complete", "_rank")


def valid_readings(pivoted: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Readings that pass every check, with integer counts."""
    return classify_readings(pivoted, scope).filter(F.col("reason").isNull()).select(*scope, *VALID_COLUMNS)


def reading_rejects(pivoted: DataFrame) -> DataFrame:
    """Readings the cleansing drops, with the first check each one failed."""
    return classify_readings(pivoted).filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def dim_station(valid: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Stations with a valid reading; the name of the earliest reading wins."""
    return earliest_per_key(
        valid.select(*scope, "station_id", "station_name", "snapshot_ts", "modified"),
        [*scope, "station_id"],
        ["snapshot_ts", "modified", "station_name"],
        payload=["station_name"],
    )


def dim_time(valid: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Hours in which valid readings were reported (date first)."""
    return hour_dimension(valid, iso_instant("modified"), date_first=True, scope=scope)


def fact_bike(valid: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One sampled reading per station and hour (the earliest), unsorted."""
    keyed = valid.withColumn("time_id", hour_key(iso_instant("modified")))
    counts = FACT_COLUMNS[1:-1]
    chosen = earliest_per_key(
        keyed.select(*scope, "station_id", "time_id", "snapshot_ts", "modified", *counts),
        [*scope, "station_id", "time_id"],
        ["snapshot_ts", "modified", *counts],
        payload=counts,
    )
    return chosen.select(*scope, *FACT_COLUMNS)


def sorted_fact_bike(valid: DataFrame) -> DataFrame:
    """The bike fact ordered by hour, as the mart presents it."""
    return fact_bike(valid).orderBy("time_id")


def bike_readings(raw: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Raw bike records -> valid readings."""
    return valid_readings(pivot_readings(explode_properties(raw, scope), scope), scope)


def bike_mart(raw: DataFrame, scope: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The three bike tables over one shared reading base."""
    valid = bike_readings(raw, scope)
    return {
        "dim_station": dim_station(valid, scope), "dim_time": dim_time(valid, scope), "fact_bike": fact_bike(valid, scope),
    }
