"""The star-schema tables and their intermediate steps, one job each.

Every function takes ``(spark, raw_dir)`` and returns a lazy DataFrame; the
raw tables are read with only the columns each step needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.functions.hashing import null_safe_hash, row_hash
from feedlake.marts import arrivals as arr
from feedlake.marts import bikes
from feedlake.marts import status as st
from feedlake.plans.sqlfiles import sql_text
from feedlake.session import ensure_utc, materialise, new_work_dir
from feedlake.sinks.catalog import register_views
from feedlake.sinks.lake import append_unseen
from feedlake.sources.raw import read_feed


def _bike_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_feed(spark, raw_dir, "bikepoint")


def bike_properties_exploded(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per station property with its key, text value and own modified time."""
    return bikes.explode_properties(_bike_raw(spark, raw_dir))


def bike_readings_pivoted(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One reading per station, name and report time, six count fields as text."""
    return bikes.pivot_readings(bikes.explode_properties(_bike_raw(spark, raw_dir)))


def bike_readings_valid(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleansed readings: required fields, one per station and report time, lenient ints, dock rules."""
    return bikes.bike_readings(_bike_raw(spark, raw_dir))


def bike_reading_rejects(spark: SparkSession, raw_dir: str, lake_root: str | None = None) -> DataFrame:
    """Readings the cleansing drops with the first failed rule, written as a quarantine table.

    The quarantine table at ``<lake_root>/quarantine/bikepoint/reading_rejects``
    (a fresh run folder when no lake is given) is insert-only with a row hash
    ``id``, like the refined tables; it is returned as read back, without ``id``.
    """
    pivoted = bikes.pivot_readings(bikes.explode_properties(_bike_raw(spark, raw_dir)))
    rejects = bikes.reading_rejects(pivoted)
    lake_root = lake_root or new_work_dir(spark, "lake")
    path = f"{lake_root}/quarantine/bikepoint/reading_rejects"
    append_unseen(spark, rejects, path, "bikepoint", "reading_rejects")
    return spark.read.parquet(path).drop("id")


def bike_dim_station(spark: SparkSession, raw_dir: str) -> DataFrame:
    return bikes.dim_station(bikes.bike_readings(_bike_raw(spark, raw_dir)))


def bike_dim_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    return bikes.dim_time(bikes.bike_readings(_bike_raw(spark, raw_dir)))


def bike_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bike fact: one sampled reading per station and hour, ordered by hour."""
    return bikes.sorted_fact_bike(bikes.bike_readings(_bike_raw(spark, raw_dir)))


def bike_fact_row_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bike fact rows with the load's row hash ``id`` as the last column."""
    fact = bikes.fact_bike(bikes.bike_readings(_bike_raw(spark, raw_dir)))
    return fact.withColumn("id", row_hash(fact.columns))


def bike_station_hour_of_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Total bikes and docks per station and hour of day, in SQL over the refined-table views."""
    valid = materialise(bikes.bike_readings(_bike_raw(spark, raw_dir)))
    marts = {"bikepoint": {"dim_station": bikes.dim_station(valid), "dim_time": bikes.dim_time(valid), "fact_bike": bikes.fact_bike(valid)}}
    register_views(marts)
    return spark.sql(sql_text("station_hour_of_day"))


def _arrivals_pred(spark: SparkSession, raw_dir: str) -> DataFrame:
    ensure_utc(spark)
    return arr.predictions(read_feed(spark, raw_dir, "arrivals"))


def arrivals_dim_vehicle(spark: SparkSession, raw_dir: str) -> DataFrame:
    return arr.dim_vehicle(_arrivals_pred(spark, raw_dir))


def arrivals_dim_line(spark: SparkSession, raw_dir: str) -> DataFrame:
    return arr.dim_line(_arrivals_pred(spark, raw_dir))


def arrivals_dim_station(spark: SparkSession, raw_dir: str) -> DataFrame:
    return arr.dim_station(_arrivals_pred(spark, raw_dir))


def arrivals_dim_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    return arr.dim_time(_arrivals_pred(spark, raw_dir))


def arrivals_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    return arr.fact_arrival(_arrivals_pred(spark, raw_dir))


def _status_periods(spark: SparkSession, raw_dir: str) -> DataFrame:
    ensure_utc(spark)
    return st.status_periods(read_feed(spark, raw_dir, "tubestatus"))


def status_periods(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _status_periods(spark, raw_dir)


def status_dim_line(spark: SparkSession, raw_dir: str) -> DataFrame:
    return st.dim_line(_status_periods(spark, raw_dir))


def status_dim_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    return st.dim_time(_status_periods(spark, raw_dir))


def status_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    return st.fact_status(_status_periods(spark, raw_dir))


def status_fact_null_safe_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Status fact grain with a hash in which a null keeps its position."""
    fact = st.fact_status(_status_periods(spark, raw_dir))
    return fact.select(*st.FACT_KEY[:3], "status", null_safe_hash(["line_id", "start_time_id", "end_time_id", "status"]).alias("null_safe_id"))
