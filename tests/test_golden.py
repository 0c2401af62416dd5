"""Hand-written snapshots pinning the marts' edge cases.

All records are made up for the test.  Times are on 2026-03-25, UTC.
"""

from __future__ import annotations

import json
import os

from feedlake.marts import arrivals_mart

KEYS = ["TerminalName", "NbBikes", "NbEmptyDocks", "NbDocks", "NbStandardBikes", "NbEBikes"]


def _station(n, name, counts, modified="2026-03-25T10:05:00Z", drop=None, docks_modified=None):
    values = dict(zip(KEYS, [f"{n:03d}", *counts], strict=True))
    props = []
    for k in KEYS:
        if k == drop:
            continue
        props.append({"key": k, "value": values[k], "modified": docks_modified if (k == "NbDocks" and docks_modified) else modified})
    props.append({"key": "Installed", "value": "true", "modified": modified})
    return {"id": f"BikePoints_{n}", "commonName": name, "additionalProperties": props}


def _save(root, rel, records):
    path = f"{root}/{rel}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        json.dump(records, f, indent=4)


def _bike_zone(root):
    first = [
        _station(1, "Alpha", ["6", "4", "10", "5", "1"]),                       # B1 kept
        _station(2, "Bravo", ["6", "3", "10", "5", "1"]),                       # B4 unbalanced
        _station(3, "Charlie", ["6", "4", "10", "7", "-1"]),                    # B5 negative e-bikes
        _station(4, "Delta", ["-1", "11", "10", "0", "0"]),                     # B6 kept: bikes not range-checked
        _station(5, "Echo", ["6", "4", "10", "1", "1"]),                        # B7 kept: kinds need not add up
        _station(6, "Foxtrot", ["n/a", "4", "10", "5", "1"]),                   # B8 not an integer
        _station(7, "Golf", ["6", "4", "10", "5", "1"], drop="TerminalName"),   # B9 missing key
        _station(8, "Hotel", ["6", "4", "10", "5", "1"], docks_modified="2026-03-25T10:06:00Z"),  # B10 splits
        {"id": "BikePoints_9", "commonName": "India", "additionalProperties": []},                   # B11 empty
    ]
    _save(root, "raw/bikepoint/bikepoint_20260325_100500.json", first)
    _save(root, "raw/bikepoint/bikepoint_20260325_102000.json",
          [_station(1, "Alpha", ["3", "7", "10", "3", "0"], modified="2026-03-25T10:20:00Z")])  # B2 loses to B1
    _save(root, "raw/bikepoint/bikepoint_20260325_110500.json",
          [_station(1, "Alpha", ["2", "8", "10", "2", "0"], modified="2026-03-25T11:05:00Z")])  # B3 kept at 11
    with open(f"{root}/raw/bikepoint/bikepoint_20260325_111500.json", "w") as f:
        f.write('[{"id": "BikePoints_1", "commonName": "Al')  # deliberately truncated file


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from feedlake.plans import mart_tables

    raw_dir = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, mart_tables.bike_fact_row_ids(spark, raw_dir).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = sorted(map(tuple, mart_tables.bike_fact_row_ids(spark, raw_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven
