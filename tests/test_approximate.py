"""Approximate reports stay within their error bounds of a brute-force answer."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from feedlake.functions.times import iso_instant
from feedlake.plans import reports
from feedlake.sources.raw import read_feed


def test_vehicles_per_line_within_bound(spark, data_root):
    raw_dir = f"{data_root}/sf0.01"
    got = {(r.line_id, r.date): (r.vehicles, r.rows) for r in reports.arrivals_vehicles_per_line_approx(spark, raw_dir).collect()}
    raw = read_feed(spark, raw_dir, "arrivals")
    at = iso_instant("expectedArrival")
    exact = raw.filter(F.col("lineId").isNotNull() & F.col("vehicleId").isNotNull() & at.isNotNull()).groupBy(
        F.col("lineId").alias("line_id"), F.to_date(at).alias("date")
    ).agg(F.countDistinct("vehicleId").alias("v"), F.count("*").alias("n"))
    exact_rows = {(r.line_id, r.date): (r.v, r.n) for r in exact.collect()}
    assert set(got) == set(exact_rows)
    for k, (v, n) in exact_rows.items():
        est, rows = got[k]
        assert rows == n
        assert abs(est - v) <= (1 if v < 20 else 0.05 * v)


def test_wait_quantiles_within_rank_bound(spark, data_root):
    raw_dir = f"{data_root}/sf0.01"
    got = {r.naptan_id: r for r in reports.arrivals_wait_quantiles_approx(spark, raw_dir).collect()}
    raw = read_feed(spark, raw_dir, "arrivals").filter(F.col("naptanId").isNotNull() & F.col("timeToStation").isNotNull())
    values = {}
    for r in raw.select("naptanId", "timeToStation").collect():
        values.setdefault(r.naptanId, []).append(r.timeToStation)
    assert set(values) == set(got)
    for stop, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[stop]
        assert row.n == n
        for q, val in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == val]
            assert ranks, "returned value must occur"
            assert min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)
