"""ISO-8601 time text, hour keys and calendar parts (all UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time text: date 'T' time, optional fraction, optional zone
# designator ('Z' or a numeric offset such as +01:00).
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$"

# Capture-time stamp in snapshot file names.
SNAPSHOT_STAMP_FORMAT = "yyyyMMdd_HHmmss"
SNAPSHOT_STAMP_PATTERN = r"(\d{8}_\d{6})"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(text: Column | str) -> Column:
    """Parse ISO-8601 text to a timestamp instant; offsets are honoured.

    Empty or malformed text gives null instead of an error.
    """
    t = _c(text)
    return F.when(t.rlike(ISO_DATETIME_PATTERN), t.try_cast("timestamp"))


def hour_key(ts: Column | str) -> Column:
    """The hour of a timestamp as integer ``yyyyMMddHH`` (null if it does not fit).

    It is computed with numbers: forming a text for each row and reading it again takes several times as long.
    """
    t = _c(ts)
    year = F.year(t).cast("long") * 1000000
    in_year = F.month(t) * 10000 + F.dayofmonth(t) * 100 + F.hour(t)
    return F.when(year < 0, year - in_year).otherwise(year + in_year).try_cast("int")


def calendar_columns(hour_ts: Column | str) -> dict[str, Column]:
    """Calendar parts of an hour: time_id, year, month, day, hour, date."""
    h = _c(hour_ts)
    return {
        "time_id": hour_key(h),
        "year": F.year(h),
        "month": F.month(h),
        "day": F.dayofmonth(h),
        "hour": F.hour(h),
        "date": F.to_date(h),
    }


def snapshot_stamp(path: Column | str) -> Column:
    """Capture time taken from the ``yyyyMMdd_HHmmss`` stamp anywhere in a path."""
    stamp = F.regexp_extract(_c(path), SNAPSHOT_STAMP_PATTERN, 1)
    return F.when(stamp != "", F.try_to_timestamp(stamp, F.lit(SNAPSHOT_STAMP_FORMAT)))
