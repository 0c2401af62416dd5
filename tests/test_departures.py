"""The live departure board against a plain version, for several orders of the same snapshots."""

from __future__ import annotations

import itertools
from datetime import datetime, timedelta

from feedlake.streaming.departures import DeparturesBatchWriter, read_departures

T0 = datetime(2026, 3, 2, 10)
FORM = "naptanId string, snapshot_ts timestamp, id string, lineId string, vehicleId string, destinationName string, expectedArrival string"


def visit(stop, taken, name, due, line="1"):
    at = None if due is None else (T0 + timedelta(minutes=due)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stop, T0 + timedelta(minutes=taken), name, line, None, "Park", at


# Made-up snapshots; the newest one of stop B has nothing to come.
SNAPSHOTS = [
    [visit("A", 0, "a", 5), visit("A", 0, "b", 9), visit("B", 0, "x", 30), visit(None, 0, "n", 3)],
    [visit("A", 15, "b", 20), visit("A", 15, "b", 18, "2"), visit("A", 15, "c", 18), visit("A", 15, "d", 14), visit("A", 15, None, 40)],
    [visit("B", 15, "y", 2), visit("B", 15, "z", None), visit("C", 15, "w", 15)],
]
EXPECTED = [("A", 1, "b", "2", 180), ("A", 2, "c", "1", 180), ("C", 1, "w", "1", 0)]


def test_order_and_repeats_of_files_do_not_matter(spark, scratch):
    for n, order in enumerate(itertools.permutations(SNAPSHOTS)):
        write = DeparturesBatchWriter(f"{scratch}/{n}")
        for epoch, rows in enumerate([*order, order[0]]):
            write(spark.createDataFrame(rows, FORM), epoch)
        board = read_departures(spark, f"{scratch}/{n}")
        assert sorted((r.naptan_id, r.position, r.id, r.line_id, r.wait_seconds) for r in board.collect()) == EXPECTED
