"""Refreshes from new files alone end in the tables that one load of all history stores."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlake.plans.loads import load_marts, read_raw_feeds
from feedlake.sinks.delta import DeltaCount, record_history, refresh_lake_delta, replace_table, withdraw_days
from feedlake.sinks.lake import append_unseen, read_stored
from tests.test_repair import stored_tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refreshes_equal_one_load(spark, data_root, scratch, scale):
    feeds = {f: raw for f, raw in read_raw_feeds(spark, f"{data_root}/{scale}").items() if raw is not None}

    def landed(first, end):
        return {f: raw.where(F.col("landed_at").between(F.to_timestamp(F.lit(first)), F.to_timestamp(F.lit(end)))) for f, raw in feeds.items()}

    # The last two of three parts come in the wrong order.
    parts = [landed("2000-01-01", "2026-03-05"), landed("2026-03-07", "2100-01-01"), landed("2026-03-05", "2026-03-07")]
    load_marts(spark, parts[0], f"{scratch}/lake")
    record_history(parts[0], f"{scratch}/lake")
    counts = [refresh_lake_delta(spark, part, f"{scratch}/lake") for part in parts[1:]]
    load_marts(spark, feeds, f"{scratch}/fresh")
    found, expected = stored_tables(spark, f"{scratch}/lake"), stored_tables(spark, f"{scratch}/fresh")
    assert found == expected
    for first, second in zip(*counts):
        assert first.added_rows + first.kept_rows == second.removed_rows + second.kept_rows
        assert second.added_rows + second.kept_rows == len(expected[second.feed, second.table_name])
    assert sum(c.removed_rows for c in counts[1]) > 0
    again = refresh_lake_delta(spark, parts[1], f"{scratch}/lake")
    assert all(c.added_rows == c.removed_rows == 0 for c in again)


def test_lake_without_history_is_refused(spark, data_root, scratch):
    feeds = read_raw_feeds(spark, f"{data_root}/sf0.001", ["tubestatus"])
    load_marts(spark, feeds, scratch)
    with pytest.raises(ValueError, match="no history"):
        refresh_lake_delta(spark, feeds, scratch)


def test_withdrawn_day_leaves_what_the_other_days_give(spark, data_root, scratch):
    feeds = read_raw_feeds(spark, f"{data_root}/sf0.01")
    load_marts(spark, feeds, f"{scratch}/lake")
    record_history(feeds, f"{scratch}/lake")
    day = dt.date(2026, 3, 5)
    counts = withdraw_days(spark, f"{scratch}/lake", [day])
    others = {f: raw.where(F.to_date("snapshot_ts") != F.lit(day)) for f, raw in feeds.items()}
    load_marts(spark, others, f"{scratch}/fresh")
    assert stored_tables(spark, f"{scratch}/lake") == stored_tables(spark, f"{scratch}/fresh")
    assert sum(c.removed_rows for c in counts) > 0 and sum(c.added_rows for c in counts) > 0
    assert all(c.added_rows == c.removed_rows == 0 for c in withdraw_days(spark, f"{scratch}/lake", [day]))
    # Neither a load of all rows nor a refresh brings the day back.
    assert all(c.new_rows == 0 for c in load_marts(spark, feeds, f"{scratch}/lake"))
    assert all(c.added_rows == c.removed_rows == 0 for c in refresh_lake_delta(spark, feeds, f"{scratch}/lake"))


def test_replaced_table_counts_rows_that_come_go_and_stay(spark, scratch):
    path, schema = f"{scratch}/t", "name string, n int"
    append_unseen(spark, spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], schema), path, "feed", "t")
    rows = spark.createDataFrame([("b", 2), ("b", 2), ("c", 3), ("d", 4), ("e", None)], schema)
    assert replace_table(spark, "feed", "t", rows, path) == DeltaCount("feed", "t", 2, 1, 2)
    files = read_stored(spark, path).inputFiles()
    assert replace_table(spark, "feed", "t", rows, path) == DeltaCount("feed", "t", 0, 0, 4)
    assert read_stored(spark, path).inputFiles() == files
