"""Lenient integer conversion of count text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign followed by ASCII decimal digits.
STRICT_INT_PATTERN = r"^-?[0-9]+$"


def strict_int(text: Column | str) -> Column:
    """Text to int when it is an optional minus and digits within 32-bit range, else null.

    '12.0', 'NaN', 'n/a', '' and values that overflow become null; this never raises,
    even with ANSI mode on.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(STRICT_INT_PATTERN), t.try_cast("int"))


def is_strict_int(text: Column | str) -> Column:
    """True when ``strict_int`` would convert the (non-null) text."""
    return strict_int(text).isNotNull()
