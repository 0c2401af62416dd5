"""Merges into stored tables: the name history and the station upsert."""

from __future__ import annotations

import datetime as dt

import pytest

from feedlake.sinks.merge import merge_name_history, upsert_station_names


def _obs(spark, rows):
    return spark.createDataFrame(rows, "station_id string, snapshot_ts timestamp, station_name string")


def test_history_merged_in_two_runs_equals_one_run(spark, scratch):
    t = [dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(hours=6 * i) for i in range(12)]
    # made-up station names: A is renamed and later gets its old name back; B never changes; C appears late
    names = {"A": ["Alpha", "Alpha", "Alpha (renamed)", "Alpha (renamed)", "Alpha", "Alpha", "ALPHA", "ALPHA", "ALPHA", "Alpha", "Alpha", "Alpha"],
             "B": ["Bravo"] * 12}
    rows = [(s, t[i], n) for s, ns in names.items() for i, n in enumerate(ns)] + [("C", t[9], "Charlie"), ("C", t[10], "Charlie")]
    once = {tuple(r) for r in merge_name_history(spark, _obs(spark, rows), f"{scratch}/once").collect()}
    early = [r for r in rows if r[1] < t[5]]
    late = [r for r in rows if r[1] >= t[5]]
    merge_name_history(spark, _obs(spark, early), f"{scratch}/twice")
    twice = {tuple(r) for r in merge_name_history(spark, _obs(spark, late), f"{scratch}/twice").collect()}
    assert once == twice
    a = sorted((r[1], r[2], r[5]) for r in once if r[0] == "A")
    assert [n for _, n, _ in a] == ["Alpha", "Alpha (renamed)", "Alpha", "ALPHA", "Alpha"]
    assert [c for *_, c in a] == [False, False, False, False, True]
    assert sum(1 for r in once if r[0] == "B") == 1


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0], [1, 2, 0], [0, 2, 1]])
def test_history_does_not_depend_on_the_order_of_merges(spark, scratch, order):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # made-up station names
    names = ["Alpha", "Beta", "Beta", "Alpha", "Alpha", "Gamma", "Alpha", "Alpha", "Beta"]
    rows = [("A", start + dt.timedelta(hours=9 * i), n) for i, n in enumerate(names)]
    once = {tuple(r) for r in merge_name_history(spark, _obs(spark, rows), f"{scratch}/once").collect()}
    for part in order:
        merged = merge_name_history(spark, _obs(spark, rows[part::3]), f"{scratch}/parts")
    assert {tuple(r) for r in merged.collect()} == once


def test_upsert_updates_in_place_and_inserts(spark, scratch):
    path = f"{scratch}/stations"
    spark.createDataFrame([("s1", "One"), ("s2", "Two")], "station_id string, station_name string").write.parquet(path)
    ts = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    readings = spark.createDataFrame(
        [("s1", ts, "2026-03-05T00:00:00Z", "One (renamed)"), ("s3", ts, "2026-03-05T00:00:00Z", "Three"),
         ("s2", ts, "2026-03-05T00:00:00Z", "Two")],
        "station_id string, snapshot_ts timestamp, modified string, station_name string",
    )
    merged = {r.station_id: (r.station_name, r.changed) for r in upsert_station_names(spark, readings, path).collect()}
    assert merged == {"s1": ("One (renamed)", True), "s2": ("Two", False), "s3": ("Three", True)}
    stored = {r.station_id: r.station_name for r in spark.read.parquet(path).collect()}
    assert stored == {"s1": "One (renamed)", "s2": "Two", "s3": "Three"}
    again = upsert_station_names(spark, readings, path)
    assert again.filter("changed").count() == 0
