"""Hourly time dimensions built from the hours actually seen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.times import calendar_columns

DATE_FIRST_COLUMNS = ["date", "time_id", "year", "month", "day", "hour"]
DATE_LAST_COLUMNS = ["time_id", "year", "month", "day", "hour", "date"]


def hour_dimension(df: DataFrame, instant: Column, date_first: bool = False, scope: Sequence[str] = ()) -> DataFrame:
    """Distinct hours of ``instant`` with their key and UTC calendar parts.

    A null instant yields one row with every column null.  Only the truncated
    hour is shuffled (after map-side distinct), so the shuffle is bounded by the
    number of distinct hours per task.  ``scope`` columns (for example the
    snapshot file) are kept and make hours distinct per scope value.
    """
    hours = df.select(*scope, F.date_trunc("hour", instant).alias("_h")).distinct()
    parts = calendar_columns("_h")
    order = DATE_FIRST_COLUMNS if date_first else DATE_LAST_COLUMNS
    return hours.select(*scope, *[parts[c].alias(c) for c in order])
