"""Late files and the newer ones that overtook them, against a plain count over all pairs."""

from __future__ import annotations

import datetime as dt
import random

from feedlake.plans.inventory import inventory, overtaken_files


def test_backfill_that_lands_at_once_matches_a_plain_count(spark):
    start, rng = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), random.Random(5)
    files = []
    for i in range(400):  # made-up files: half land together, some before their capture, some share both times
        taken = start + dt.timedelta(minutes=15 * (i // 2))
        landed = start + dt.timedelta(days=6) if i % 4 < 2 else taken + dt.timedelta(minutes=rng.choice([-90, 1, 61, 61, 600]))
        files.append(("arrivals" if i % 3 else "bikepoint", f"raw/arrivals/S{i % 2}/f{i}.json", taken, landed))
    rows = spark.createDataFrame(files, "feed string, snapshot_file string, snapshot_ts timestamp, landed_at timestamp")
    got = {r.snapshot_file: r.overtaken_by for r in overtaken_files(inventory(rows)).collect()}

    def source(f):
        return f[0], f[1].split("/")[2] if f[0] == "arrivals" else None

    assert got == {
        f[1]: sum(source(g) == source(f) and g[2] > f[2] and g[3] < f[3] for g in files)
        for f in files if f[3] - f[2] > dt.timedelta(hours=1)
    }
