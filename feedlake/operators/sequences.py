"""Consecutive pairs of events within a group, ordered by time.

A group's rows are cut into time buckets.  Pairs inside a bucket come from
``lag`` over a window on (group, bucket); the first row of each bucket is
paired with the last row of the group's previous non-empty bucket, found by
a second window over one summary row per bucket.  The result is exact for
any gap, and no window ever holds more than one bucket of one group (or one
row per bucket), so a hot group - a busy stop, a vehicle running all week -
is spread over many tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_SECONDS = 3600


def consecutive_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    tie_col: str | None,
    carry: Sequence[str] = (),
    bucket_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """(group, prev_*, cur_*) for every row that has a predecessor in its group.

    Rows are ordered by ``time_col`` then ``tie_col`` (None when times are
    unique within a group).  Output columns: the
    group columns, then ``prev_<c>`` and ``cur_<c>`` for the time, tie and
    carried columns.
    """
    group_cols = list(group_cols)
    cols = [time_col, *([tie_col] if tie_col else []), *carry]
    order = [time_col, *([tie_col] if tie_col else [])]
    bucketed = df.select(*group_cols, *cols).withColumn(
        "_bucket", F.floor(F.unix_seconds(F.col(time_col)) / F.lit(bucket_seconds))
    )
    keys = [*group_cols, "_bucket"]
    w = Window.partitionBy(*keys).orderBy(*order)
    within = bucketed.select(
        *keys,
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols],
        *[F.col(c).alias(f"cur_{c}") for c in cols],
        F.row_number().over(w).alias("_rn"),
    )
    out_cols = [*group_cols, *[f"prev_{c}" for c in cols], *[f"cur_{c}" for c in cols]]
    inner = within.filter(F.col("_rn") > 1).select(*out_cols)

    firsts = within.filter(F.col("_rn") == 1).select(*keys, *[f"cur_{c}" for c in cols])
    last_row = F.max(F.struct(*[F.col(c).alias(f"s{i}") for i, c in enumerate(cols)])).alias("_last")
    summaries = bucketed.groupBy(*keys).agg(last_row)
    wb = Window.partitionBy(*group_cols).orderBy("_bucket")
    previous = summaries.select(*keys, F.lag("_last").over(wb).alias("_prev")).filter(F.col("_prev").isNotNull())
    cond = [firsts[k].eqNullSafe(previous[k]) for k in keys]
    stitched = firsts.join(previous, cond, "inner").select(
        *[firsts[k] for k in group_cols],
        *[F.col(f"_prev.s{i}").alias(f"prev_{c}") for i, c in enumerate(cols)],
        *[firsts[f"cur_{c}"] for c in cols],
    )
    return inner.unionByName(stitched.select(*out_cols))
