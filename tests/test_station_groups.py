"""Groups of stations with similar days, against every possible grouping."""

from __future__ import annotations

import itertools

import numpy as np

from feedlake.plans.learning import group_profiles, station_profiles


def spread(profiles, groups):
    total = 0.0
    for g in set(groups):
        own = profiles[[i for i, x in enumerate(groups) if x == g]]
        total += ((own - own.mean(axis=0)) ** 2).sum()
    return total


def grouped(spark, profiles):
    frame = spark.createDataFrame([(f"s{i}", [float(x) for x in p]) for i, p in enumerate(profiles)], "station_id string, profile array<double>")
    return {r.station_id: r for r in group_profiles(frame).collect()}


def test_groups_are_near_the_best_ones(spark):
    dice = np.random.default_rng(5)
    profiles = dice.random((8, 24))
    profiles[7] = profiles[2]
    found = grouped(spark, profiles)
    least = min(spread(profiles, g) for g in itertools.product(range(4), repeat=8))
    assert sum(r.distance**2 for r in found.values()) <= 1.1 * least
    assert found["s7"].group_id == found["s2"].group_id
    assert sum(1 / r.stations for r in found.values()) - 4 < 1e-9


def test_few_profiles_are_groups_of_their_own(spark):
    profiles = np.repeat([[0.1] * 24, [0.5] * 24, [0.9] * 24], 2, axis=0)
    found = grouped(spark, profiles)
    assert len({r.group_id for r in found.values()}) == 3
    assert all(r.stations == 2 and r.distance < 1e-9 for r in found.values())


def test_profile_of_a_station(spark):
    rows = [("a", 2026030105, 1, 4), ("a", 2026030205, 3, 4), ("a", 2026030106, 4, 4), ("a", 2026030107, 4, 0), ("a", None, 0, 4), ("b", 2026030105, 1, 0)]
    fact = spark.createDataFrame(rows, "station_id string, time_id long, bikes int, total_docks int")
    (row,) = station_profiles(fact).collect()
    assert row.station_id == "a" and row.profile[5:7] == [0.5, 1.0] and abs(row.profile[0] - 2 / 3) < 1e-12
