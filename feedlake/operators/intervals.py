"""Interval operators: merging overlapping periods and covering clock hours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Start-time bucket of the first merging pass.
DAY_SECONDS = 86400


def _merge_pass(df: DataFrame, keys: Sequence[str], start: str, end: str, weight: str) -> DataFrame:
    """One merging pass: overlapping or touching intervals per key become one, weights summed."""
    w = Window.partitionBy(*keys).orderBy(start, end)
    reach = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = df.withColumn("_new", F.when(reach.isNull() | (F.col(start) > reach), 1).otherwise(0))
    numbered = flagged.withColumn("_episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_episode").agg(
        F.min(start).alias(start), F.max(end).alias(end), F.sum(weight).alias(weight)
    ).drop("_episode")


def merge_closed_intervals(
    df: DataFrame, group_cols: Sequence[str], start: str, end: str, bucket_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Merge closed intervals that overlap or touch, transitively, per group.

    Distinct (start, end) pairs are merged first within (group, start bucket),
    then the partial episodes are merged per group; interval union is
    associative, so the result is the same as one pass, but no window holds
    more than one bucket's periods or one group's partial episodes.  Output:
    group columns, ``episode_start``, ``episode_end`` and ``periods``
    (distinct pairs merged into each episode).
    """
    group_cols = list(group_cols)
    pairs = df.select(*group_cols, start, end).distinct().withColumn("_w", F.lit(1).cast("long"))
    bucketed = pairs.withColumn("_b", F.floor(F.unix_seconds(F.col(start)) / F.lit(bucket_seconds)))
    partial = _merge_pass(bucketed, [*group_cols, "_b"], start, end, "_w").drop("_b")
    merged = _merge_pass(partial, group_cols, start, end, "_w")
    return merged.select(
        *group_cols, F.col(start).alias("episode_start"), F.col(end).alias("episode_end"), F.col("_w").alias("periods")
    )


def covered_hours(df: DataFrame, start: str, end: str) -> DataFrame:
    """Each row once per UTC clock hour overlapping [start, end) by a positive length (column ``hour_start``)."""
    first = F.date_trunc("hour", F.col(start))
    last = F.date_trunc("hour", F.col(end) - F.expr("INTERVAL 1 MICROSECOND"))
    return df.withColumn("hour_start", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))))
