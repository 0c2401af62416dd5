"""Row hashes used as table identities and surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator placed between values before hashing.
HASH_SEPARATOR = "||"
# Text written for a null in the null-safe hash.
NULL_TOKEN = "\\N"


def _as_text(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def row_hash(cols: Sequence[Column | str]) -> Column:
    """Lower-case hex SHA-256 of the non-null values joined by '||' in order.

    Nulls are skipped entirely, so (a, null, b) and (a, b, null) share a hash;
    this keeps ids compatible with tables already stored under this rule.
    """
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *[_as_text(c) for c in cols]), 256)


def null_safe_hash(cols: Sequence[Column | str]) -> Column:
    """SHA-256 where every value keeps its position: '\\' and '|' are escaped, null is '\\N'."""
    parts = []
    for c in cols:
        escaped = F.regexp_replace(_as_text(c), r"([\\|])", r"\\$1")
        parts.append(F.coalesce(escaped, F.lit(NULL_TOKEN)))
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *parts), 256)
