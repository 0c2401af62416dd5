"""Deterministic keyed de-duplication.

``dropDuplicates`` keeps an arbitrary row per key, so a rerun could pick a
different survivor, hash it differently and store it again.  These operators
pick the survivor by an explicit order instead.  ``earliest_per_key`` is an
aggregate (``min`` over a struct), so Spark combines partial results on the
map side before the shuffle: a hot key costs one row per map task, not one
row per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key (null is a key value): least ``order``, then least payload, nulls first.

    Output columns are ``keys`` followed by ``payload`` (default: every other
    column, in input order).
    """
    keys = list(keys)
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    fields = list(dict.fromkeys([*order, *payload]))
    fields = [c for c in fields if c not in keys]
    best = F.min(F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(fields)])).alias("_best")
    agg = df.groupBy(*keys).agg(best)
    index = {c: i for i, c in enumerate(fields)}
    return agg.select(*keys, *[F.col(f"_best.f{index[c]}").alias(c) for c in payload])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: greatest ``order``, then greatest payload, nulls first in ascending terms."""
    keys = list(keys)
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    fields = [c for c in dict.fromkeys([*order, *payload]) if c not in keys]
    best = F.max(F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(fields)])).alias("_best")
    agg = df.groupBy(*keys).agg(best)
    index = {c: i for i, c in enumerate(fields)}
    return agg.select(*keys, *[F.col(f"_best.f{index[c]}").alias(c) for c in payload])


def asc(c: Column | str, nulls_last: bool = False) -> list[Column]:
    """Sort-key parts for an ascending order (nulls first unless ``nulls_last``)."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNull(), col] if nulls_last else [col]


def desc_time(c: Column | str) -> list[Column]:
    """Sort-key part for a descending timestamp, nulls last (as an ascending key)."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNull(), -F.unix_micros(col)]


def desc_number(c: Column | str) -> list[Column]:
    """Sort-key part for a descending number, nulls last (as an ascending key)."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNull(), -col.cast("decimal(38,0)")]


def least_by(df: DataFrame, keys: Sequence[str], sort_key: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """One row per key: the row whose ``sort_key`` parts are least (ascending, nulls first).

    Descending or nulls-last orders are expressed through ``asc``,
    ``desc_time`` and ``desc_number``; the result stays a partial aggregate.
    """
    parts = [p.alias(f"k{i}") for i, p in enumerate(sort_key)]
    vals = [F.col(c).alias(f"v{i}") for i, c in enumerate(payload)]
    agg = df.groupBy(*keys).agg(F.min(F.struct(*parts, *vals)).alias("_best"))
    return agg.select(*keys, *[F.col(f"_best.v{i}").alias(c) for i, c in enumerate(payload)])
