"""Counts per stop and capture window over several micro-batches."""

from __future__ import annotations

from feedlake.streaming import windows


def test_new_ids_are_found_once_for_each_batch(spark, scratch, monkeypatch):
    found = spark.sparkContext.accumulator(0)
    unseen = windows.rows_with_unseen_keys

    def counted(rows, stored, keys):
        def count(batches):
            for pdf in batches:
                found.add(len(pdf))
                yield pdf

        new = unseen(rows, stored, keys)
        return new.mapInPandas(count, new.schema)

    monkeypatch.setattr(windows, "rows_with_unseen_keys", counted)
    writer = windows.WindowCountWriter(scratch)
    for epoch, ids in enumerate([("a", "b"), ("b", "c", "d")]):
        rows = [("S1", i) for i in ids]
        batch = spark.createDataFrame(rows, "naptanId string, id string").selectExpr("*", "timestamp'2026-03-02 10:05:00' AS snapshot_ts")
        writer(batch, epoch)
    assert found.value == 2  # c and d
    assert [(r.naptan_id, r.rows, r.predictions) for r in windows.window_counts(spark, scratch).collect()] == [("S1", 5, 4)]
