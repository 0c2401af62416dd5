"""Consecutive pairs against a brute-force sort, including gaps across empty buckets."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from feedlake.operators.sequences import consecutive_pairs


def test_pairs_match_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = []
    for g in ["a", "b", None]:
        for i in range(40):
            # made-up events: bursts, hours-long gaps and exact time ties
            t = base + dt.timedelta(seconds=rng.choice([0, 30, 3599, 3600, 7200, 86400]) * rng.randrange(1, 5) + i)
            rows.append((g, t, f"id{i:02d}", rng.randrange(5)))
    rows.append(("c", base, "only", 1))
    df = spark.createDataFrame(rows, "g string, t timestamp, tie string, v int")
    got = Counter(
        (r.g, r.prev_tie, r.cur_tie, r.prev_v, r.cur_v)
        for r in consecutive_pairs(df, ["g"], "t", "tie", ["v"], bucket_seconds=600).collect()
    )
    expected = Counter()
    for g in ["a", "b", None, "c"]:
        seq = sorted([r for r in rows if r[0] == g], key=lambda r: (r[1], r[2]))
        expected.update((g, p[2], c[2], p[3], c[3]) for p, c in zip(seq, seq[1:]))
    assert got == expected


def test_interval_merge_matches_brute_force(spark):
    from feedlake.operators.intervals import merge_closed_intervals

    rng = random.Random(11)
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = []
    for key in ["x", "y"]:
        for _ in range(120):
            # made-up periods: short, day-spanning and repeated ones, some touching
            s = base + dt.timedelta(hours=rng.randrange(0, 24 * 10))
            e = s + dt.timedelta(hours=rng.choice([0, 1, 3, 30, 70]))
            rows.append((key, s, e))
    rows += [("x", rows[0][1], rows[0][2])] * 3
    df = spark.createDataFrame(rows, "k string, s timestamp, e timestamp")
    got = sorted((r.k, r.episode_start, r.episode_end, r.periods) for r in merge_closed_intervals(df, ["k"], "s", "e").collect())
    expected = []
    for key in ["x", "y"]:
        pairs = sorted({(s, e) for k, s, e in rows if k == key})
        cur = None
        for s, e in pairs:
            if cur and s <= cur[1]:
                cur = [cur[0], max(cur[1], e), cur[2] + 1]
            else:
                if cur:
                    expected.append((key, cur[0], cur[1], cur[2]))
                cur = [s, e, 1]
        expected.append((key, cur[0], cur[1], cur[2]))
    norm = lambda t: (t[0], t[1].replace(tzinfo=None) if t[1].tzinfo else t[1], t[2].replace(tzinfo=None) if t[2].tzinfo else t[2], t[3])
    assert sorted(map(norm, got)) == sorted(map(norm, [(k, s.astimezone(dt.timezone.utc), e.astimezone(dt.timezone.utc), n) for k, s, e, n in expected]))
