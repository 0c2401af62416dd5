"""SQL access to refined tables: each table becomes a view ``<feed>_<table>``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def view_name(feed: str, table: str) -> str:
    return f"{feed}_{table}"


def register_views(marts: Mapping[str, Mapping[str, DataFrame]]) -> list[str]:
    """Register every table of every mart as a temporary view; returns the view names."""
    names = []
    for feed, tables in marts.items():
        for table, df in tables.items():
            name = view_name(feed, table)
            df.createOrReplaceTempView(name)
            names.append(name)
    return names


def register_lake_views(spark: SparkSession, lake_root: str, tables: Mapping[str, list[str]]) -> list[str]:
    """Register stored refined tables under ``<lake_root>/refined/<feed>/<table>`` as views."""
    names = []
    for feed, table_names in tables.items():
        for table in table_names:
            df = spark.read.parquet(f"{lake_root.rstrip('/')}/refined/{feed}/{table}")
            name = view_name(feed, table)
            df.createOrReplaceTempView(name)
            names.append(name)
    return names
