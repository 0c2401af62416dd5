"""What travels between tasks when rows get their ids."""

from __future__ import annotations

import contextlib
import io
import re

from feedlake.sinks import repair
from feedlake.sinks.lake import append_unseen, distinct_ids, read_stored
from feedlake.sinks.replace import stage_table


def shuffled_columns(df) -> list[str]:
    """The columns that each shuffle of the plan gets."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", text.getvalue())


def test_row_hash_is_not_shuffled(spark):
    rows = distinct_ids(spark.createDataFrame([("a", 1), ("b", None)], "name string, n int"))
    assert [re.sub(r"#\d+L?", "", c) for c in shuffled_columns(rows)] == ["name, n, _start"]


def test_rows_that_share_an_id_are_stored_once(spark, scratch):
    schema = "a string, b string, c int"
    first = spark.createDataFrame([("x", None, 1), (None, "x", 1), ("y", "z", 2), ("y", "z", 2)], schema)
    count = append_unseen(spark, first, f"{scratch}/t", "feed", "t")
    assert (count.batch_rows, count.new_rows) == (2, 2)
    again = append_unseen(spark, first.union(spark.createDataFrame([(None, None, None)], schema)), f"{scratch}/t", "feed", "t")
    assert (again.batch_rows, again.new_rows) == (3, 1)
    stored = read_stored(spark, f"{scratch}/t").select("a", "b", "c").collect()
    assert sorted(map(tuple, stored), key=str) == sorted([(None, "x", 1), ("y", "z", 2), (None, None, None)], key=str)


def test_repair_shuffles_no_whole_ids(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "name string, n int")
    append_unseen(spark, rows, f"{scratch}/t", "feed", "t")
    staged = []

    def noting(df, *args, **kwargs):
        staged.append(df)
        return stage_table(df, *args, **kwargs)

    monkeypatch.setattr(repair, "stage_table", noting)
    assert repair.repair_table(spark, rows.where("n = 1"), f"{scratch}/t", "feed", "t").kept_rows == 1
    columns = [re.sub(r"#\d+L?", "", c).split(", ") for c in shuffled_columns(staged[0])]
    assert ["name", "n", "_start"] in columns and not any("id" in c for c in columns)
