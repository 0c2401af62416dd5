"""Column expressions shared by the marts and reports."""

from feedlake.functions.casts import is_strict_int, strict_int
from feedlake.functions.hashing import null_safe_hash, row_hash
from feedlake.functions.times import calendar_columns, hour_key, iso_instant, snapshot_stamp

__all__ = [
    "calendar_columns",
    "hour_key",
    "is_strict_int",
    "iso_instant",
    "null_safe_hash",
    "row_hash",
    "snapshot_stamp",
    "strict_int",
]
