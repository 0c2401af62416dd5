"""Hour keys at the ends of their range."""

from __future__ import annotations

from feedlake.functions.times import hour_key


def test_hour_keys_have_the_digits_of_the_hour(spark):
    hours = {
        "2026-03-05 23:59:59.9": 2026030523, "1969-12-31 23:30:00": 1969123123, "0001-01-01 00:00:00": 1010100, "0000-12-31 23:00:00": 123123,
        "-0005-03-01 10:00:00": -5030110, "2147-12-31 23:00:00": 2147123123, "2148-01-01 00:00:00": None, "9999-12-31 23:00:00": None,
    }
    found = spark.createDataFrame([(h,) for h in hours], "h string").selectExpr("h", "cast(h as timestamp) AS ts").select("h", hour_key("ts"))
    assert dict(map(tuple, found.collect())) == hours
