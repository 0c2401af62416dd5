"""Referential checks across the three star schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.marts import arrivals_mart, bikes, status
from feedlake.session import ensure_utc, materialise
from feedlake.sources.raw import read_feed

# (feed, fact table, key column, dimension table, dimension key) for every
# foreign key the marts declare.
FOREIGN_KEYS = [
    ("bikepoint", "fact_bike", "station_id", "dim_station", "station_id"),
    ("bikepoint", "fact_bike", "time_id", "dim_time", "time_id"),
    ("arrivals", "fact_arrival", "station_id", "dim_station", "station_id"),
    ("arrivals", "fact_arrival", "vehicle_id", "dim_vehicle", "vehicle_id"),
    ("arrivals", "fact_arrival", "line_id", "dim_line", "line_id"),
    ("arrivals", "fact_arrival", "time_id", "dim_time", "time_id"),
    ("tubestatus", "fact_status", "line_id", "dim_line", "line_id"),
    ("tubestatus", "fact_status", "start_time_id", "dim_time", "time_id"),
    ("tubestatus", "fact_status", "end_time_id", "dim_time", "time_id"),
]


def orphan_counts(marts: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """Per foreign key: fact rows whose non-null key is missing from the dimension, and null keys.

    Fact keys are counted per distinct value first, so the join against the
    dimension carries one row per key value rather than one per fact row.
    """
    checks = []
    for feed, fact_name, key, dim_name, dim_key in FOREIGN_KEYS:
        fact = marts[feed][fact_name]
        per_key = fact.groupBy(F.col(key).alias("_k")).agg(F.count("*").alias("_n"))
        dim_keys = marts[feed][dim_name].select(F.col(dim_key).alias("_d")).filter(F.col("_d").isNotNull()).distinct()
        joined = per_key.join(dim_keys, per_key["_k"] == dim_keys["_d"], "left")
        checks.append(joined.agg(
            F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & F.col("_d").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
        ).select(F.lit(fact_name).alias("fact_table"), F.lit(key).alias("key_column"), "orphan_rows", "null_keys"))
    return reduce(DataFrame.unionByName, checks)


def fact_dimension_orphans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Referential check of the three star schemas built from the raw feeds."""
    ensure_utc(spark)
    valid = materialise(bikes.bike_readings(read_feed(spark, raw_dir, "bikepoint")))
    periods = materialise(status.status_periods(read_feed(spark, raw_dir, "tubestatus")))
    marts = {
        "bikepoint": {"dim_station": bikes.dim_station(valid), "dim_time": bikes.dim_time(valid), "fact_bike": bikes.fact_bike(valid)},
        "arrivals": arrivals_mart(read_feed(spark, raw_dir, "arrivals")),
        "tubestatus": {"dim_line": status.dim_line(periods), "dim_time": status.dim_time(periods), "fact_status": status.fact_status(periods)},
    }
    return orphan_counts(marts)
