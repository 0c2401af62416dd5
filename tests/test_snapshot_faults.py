"""Raw snapshot files with faults: a wrong type, cut-off text, white space, an empty folder; and nulls in records."""

from __future__ import annotations

import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from feedlake.plans.inventory import exact_values
from feedlake.sources.history import feed_history


def save(root: str, name: str, body: str) -> None:
    path = Path(root, "raw", "arrivals", "S1", name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(body)


def test_hashes_tell_nulls_apart(spark):
    df = spark.createDataFrame([("x", None, None), (None, "x", None), ("x", None, []), ("x", None, [(None, "y")]), ("x", None, [("y", None)])],
                               "a string, b string, c array<struct<k: string, v: string>>")
    assert df.select(F.xxhash64(*exact_values(df, df.columns)).alias("h")).distinct().count() == 5


def test_saved_files_are_read_once_for_records_and_corrupt_files(spark, scratch):
    save(scratch, "arrivals_20260302_100000.json", '[{"id": "a"}, {"id": "b"}]')
    save(scratch, "arrivals_20260302_101500.json", '[{"id": "c"')  # deliberately cut off
    save(scratch, "arrivals_20260302_103000.json", '{"id": "d"}')
    history, files = feed_history(spark, None, scratch, "arrivals")
    assert sorted(r.id for r in history.collect()) == ["a", "b", "d"]
    assert [(r.snapshot_file[-20:], r.chars) for r in files.corrupt_files.collect()] == [("20260302_101500.json", 11)]
    # Neither reads the snapshot files again.
    assert not [f for f in [*history.inputFiles(), *files.corrupt_files.inputFiles()] if f.endswith(".json")]
