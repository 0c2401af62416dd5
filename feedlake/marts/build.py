"""Build a feed's mart with its shared base persisted once for all of its tables."""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.marts import arrivals, bikes, status


@dataclass
class MartBuild:
    """A feed's refined tables and its quarantine tables (rows the cleansing drops)."""

    tables: dict[str, DataFrame]
    quarantine: dict[str, DataFrame]


@contextmanager
def persisted_mart(feed: str, raw: DataFrame):
    """Yield the feed's ``MartBuild``; the base its tables share is persisted and released afterwards.

    Bike readings come out of an explode, a pivot and the cleansing checks
    (classified once, so valid readings and rejects share it), and line-status periods
    out of a two-level explode; both feed three tables, so they are computed
    once.  Arrival tables each read a few columns of the raw table directly.
    """
    quarantine: dict[str, DataFrame] = {}
    if feed == "bikepoint":
        base = bikes.classify_readings(bikes.pivot_readings(bikes.explode_properties(raw))).persist(StorageLevel.MEMORY_AND_DISK)
        valid = base.filter(F.col("reason").isNull()).select(*bikes.VALID_COLUMNS)
        tables = {"dim_station": bikes.dim_station(valid), "dim_time": bikes.dim_time(valid), "fact_bike": bikes.fact_bike(valid)}
        quarantine["reading_rejects"] = base.filter(F.col("reason").isNotNull()).select(*bikes.REJECT_COLUMNS)
    elif feed == "tubestatus":
        base = status.status_periods(raw).persist(StorageLevel.MEMORY_AND_DISK)
        tables = {"dim_line": status.dim_line(base), "dim_time": status.dim_time(base), "fact_status": status.fact_status(base)}
    elif feed == "arrivals":
        base = None
        tables = arrivals.arrivals_mart(raw)
    else:
        raise ValueError(f"unknown feed {feed!r}")
    try:
        yield MartBuild(tables, quarantine)
    finally:
        if base is not None:
            base.unpersist()

