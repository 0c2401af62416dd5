"""Load semantics: idempotent appends, resumable loads, absent feeds and unreadable tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlake.marts import MART_TABLES
from feedlake.plans import loads
from feedlake.sinks.lake import append_unseen, distinct_ids, read_stored, table_location


def _audit(df):
    return {(r.feed, r.table_name): (r.batch_rows, r.new_rows) for r in df.collect()}


def test_second_load_inserts_nothing_and_writes_no_file(spark, data_root, scratch):
    raw_dir = f"{data_root}/sf0.001"
    first = _audit(loads.load_all_marts(spark, raw_dir, scratch))
    assert len(first) == 11
    assert all(b == n and b > 0 for b, n in first.values())
    import os

    files_before = sum(len(f) for _, _, f in os.walk(scratch))
    second = _audit(loads.load_all_marts(spark, raw_dir, scratch))
    assert {k: v[0] for k, v in second.items()} == {k: v[0] for k, v in first.items()}
    assert all(n == 0 for _, n in second.values())
    assert sum(len(f) for _, _, f in os.walk(scratch)) == files_before


def test_stored_tables_have_id_last_and_unique(spark, data_root, scratch):
    loads.load_all_marts(spark, f"{data_root}/sf0.001", scratch)
    for feed, tables in MART_TABLES.items():
        for t in tables:
            stored = spark.read.parquet(table_location(scratch, feed, t))
            assert stored.columns[-1] == "id"
            assert stored.count() == stored.select("id").distinct().count()


def test_resume_completes_missing_tables_only(spark, data_root, scratch):
    raw_dir = f"{data_root}/sf0.001"
    feeds = loads.read_raw_feeds(spark, raw_dir)
    dims = ["dim_station", "dim_time", "dim_vehicle", "dim_line"]
    loads.load_marts(spark, feeds, scratch, tables=dims)
    counts = {(c.feed, c.table_name): c for c in loads.load_marts(spark, feeds, scratch)}
    for (feed, table), c in counts.items():
        if table.startswith("fact"):
            assert c.new_rows == c.batch_rows > 0
        else:
            assert c.new_rows == 0


def test_absent_feed_is_skipped(spark, data_root, scratch):
    feeds = loads.read_raw_feeds(spark, f"{data_root}/sf0.001")
    feeds["arrivals"] = None
    counts = loads.load_marts(spark, feeds, scratch)
    assert {c.feed for c in counts} == {"bikepoint", "tubestatus"}


def test_missing_raw_folder_is_absent(spark, scratch):
    feeds = loads.read_raw_feeds(spark, scratch)
    assert all(v is None for v in feeds.values())


def test_stored_table_without_id_raises(spark, scratch):
    path = f"{scratch}/refined/bikepoint/dim_station"
    spark.createDataFrame([("s1", "Alpha")], "station_id string, station_name string").write.parquet(path)
    df = spark.createDataFrame([("s1", "Alpha")], "station_id string, station_name string")
    with pytest.raises(ValueError):
        append_unseen(spark, df, path, "bikepoint", "dim_station")


def test_unreadable_stored_table_raises(spark, scratch):
    path = f"{scratch}/refined/bikepoint/dim_station"
    import os

    os.makedirs(path)
    with open(f"{path}/part-0.parquet", "w") as f:
        f.write("this is not parquet")  # deliberately corrupt file, made up for the test
    df = spark.createDataFrame([("s1", "Alpha")], "station_id string, station_name string")
    with pytest.raises(Exception):
        append_unseen(spark, df, path, "bikepoint", "dim_station")


def test_input_with_id_is_rejected(spark):
    df = spark.createDataFrame([("x",)], "id string")
    with pytest.raises(ValueError):
        distinct_ids(df)


def test_row_hash_vectors(spark):
    from feedlake.functions.hashing import null_safe_hash, row_hash

    df = spark.createDataFrame(
        [("BikePoints_1", "Alpha", "red", 2026032510, 2026032513, "Minor Delays", None)],
        "a string, b string, l string, s int, e int, st string, n int",
    )
    got = df.select(
        row_hash(["a", "b"]).alias("station"),
        row_hash(["l", "s", "e", "st"]).alias("status"),
        row_hash(["l", "n", "s", "st"]).alias("skip_null"),
        null_safe_hash(["l", "n", "s"]).alias("ns1"),
        null_safe_hash(["l", "s", "n"]).alias("ns2"),
    ).first()
    assert got.station == "b61f4d591e0d3dc2166cffa16bcd89e77f0c61c8c239fbaa400d73c111393c1d"
    assert got.status == "b7652a7f15ee64b65734bf6b9819eddb4e46febe9d85a1f220d4ad07fcd5d979"
    assert got.ns1 != got.ns2


def test_views_answer_sql_after_load(spark, data_root, scratch):
    loads.load_all_marts(spark, f"{data_root}/sf0.001", scratch)
    n = spark.sql("SELECT count(*) AS n FROM arrivals_fact_arrival").first().n
    stored = read_stored(spark, table_location(scratch, "arrivals", "fact_arrival"))
    assert n == stored.count()
    assert spark.sql("SELECT count(*) AS n FROM tubestatus_dim_time WHERE time_id IS NOT NULL").first().n > 0


def test_rejects_and_valid_partition_the_pivoted_readings(spark, data_root, scratch):
    from feedlake.marts import bikes
    from feedlake.sources.raw import read_feed

    for scale in ("sf0.01", "odd"):
        pivoted = bikes.pivot_readings(bikes.explode_properties(read_feed(spark, f"{data_root}/{scale}", "bikepoint")))
        classified = bikes.classify_readings(pivoted)
        total = pivoted.count()
        valid = classified.filter(F.col("reason").isNull()).count()
        rejects = bikes.reading_rejects(pivoted)
        assert valid + rejects.count() == total
        assert set(r.reason for r in rejects.select("reason").distinct().collect()) <= set(bikes.REJECT_REASONS)


def test_bike_load_writes_rejects_beside_the_mart(spark, data_root, scratch):
    loads.load_all_marts(spark, f"{data_root}/sf0.001", scratch)
    rejects = spark.read.parquet(f"{scratch}/quarantine/bikepoint/reading_rejects")
    assert rejects.columns == ["station_id", "station_name", "modified", "snapshot_ts", "reason", "id"]
    assert rejects.count() > 0
