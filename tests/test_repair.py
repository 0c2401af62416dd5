"""Repair of a lake that late files have left with superseded rows, also when it stops midway."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlake.marts import MART_TABLES
from feedlake.plans.loads import load_marts, read_raw_feeds
from feedlake.sinks import replace
from feedlake.sinks.lake import read_stored, table_location
from feedlake.sinks.repair import repair_lake
from feedlake.sinks.replace import put_in_place, stage_table


def stored_tables(spark, lake):
    """Every stored table's rows, repeated ones included."""
    stored = {(f, t): read_stored(spark, table_location(lake, f, t)) for f, tables in MART_TABLES.items() for t in tables}
    return {k: sorted(map(str, df.collect())) for k, df in stored.items() if df is not None}


def test_repaired_lake_equals_one_load(spark, data_root, scratch):
    feeds = read_raw_feeds(spark, f"{data_root}/sf0.01")
    # The first load lacks what landed late, so that the second one brings other rows for some keys.
    early = {f: raw.where(F.col("landed_at") < F.to_timestamp(F.lit("2026-03-05"))) for f, raw in feeds.items()}
    load_marts(spark, early, f"{scratch}/lake")
    load_marts(spark, feeds, f"{scratch}/lake")
    load_marts(spark, feeds, f"{scratch}/fresh")
    counts = repair_lake(spark, feeds, f"{scratch}/lake")
    assert stored_tables(spark, f"{scratch}/lake") == stored_tables(spark, f"{scratch}/fresh")
    assert sum(c.removed_rows for c in counts) > 0 and all(c.stored_rows == c.removed_rows + c.kept_rows for c in counts)
    assert all(c.removed_rows == 0 for c in repair_lake(spark, feeds, f"{scratch}/lake"))
    assert all(c.new_rows == 0 for c in load_marts(spark, feeds, f"{scratch}/lake"))


@pytest.mark.parametrize("stops_at", [0, 1])
def test_a_stop_between_the_moves_loses_no_table(spark, scratch, monkeypatch, stops_at):
    path = f"{scratch}/refined/feed/table"
    spark.range(10).withColumnRenamed("id", "n").withColumn("id", F.col("n").cast("string")).write.parquet(path)
    staged = stage_table(read_stored(spark, path).where("n < 4"), path)
    moves, move = [], replace._Folders.move

    def stopping(self, source, target):
        if len(moves) == stops_at:
            raise KeyboardInterrupt
        moves.append(source)
        move(self, source, target)

    monkeypatch.setattr(replace._Folders, "move", stopping)
    with pytest.raises(KeyboardInterrupt):
        put_in_place(spark, staged, path)
    monkeypatch.undo()
    # Before the first move the old table is there; after it, the next read brings the new one.
    assert read_stored(spark, path).count() == (10, 4)[stops_at]
    put_in_place(spark, stage_table(read_stored(spark, path).where("n < 2"), path), path)
    assert read_stored(spark, path).count() == 2
    assert read_stored(spark, f"{scratch}/refined/feed/tab") is None
