"""Flattening and pivoting of nested feed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_first_value(
    df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    value_col: str,
    keys: Sequence[str],
    names: Sequence[str],
    order_col: str,
) -> DataFrame:
    """Pivot a fixed list of keys into columns, one row per group.

    Each new column takes the non-null value of its key from the row with the
    least ``order_col`` (ties by least value); null when the key is absent or
    only null.  Keys outside the list are ignored but their rows still form
    groups.  The least ``order_col`` of the whole group is kept too.

    The fixed list avoids a value-discovery pass, and every cell is a
    partial-aggregating ``min`` so the shuffle carries at most one row per group
    per map task.
    """
    aggs = [F.min(order_col).alias(order_col)]
    for key, name in zip(keys, names, strict=True):
        hit = (F.col(key_col) == F.lit(key)) & F.col(value_col).isNotNull()
        cell = F.min(F.when(hit, F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v"))))
        aggs.append(cell.getField("v").alias(name))
    return df.groupBy(*group_cols).agg(*aggs)
