"""The lake refreshed from a manifest of landed files: groupings, restarts and repeated announcements change nothing."""

from __future__ import annotations

from datetime import datetime, timedelta
from feedlake.streaming.manifest import announce_files, rows_of_listed_files

T0 = datetime(2026, 3, 2, 10)


def land(spark, rows, work, name):
    rows.write.parquet(f"{work}/landing/{name}")
    announce_files(spark.read.parquet(f"{work}/landing/{name}"), work, "arrivals")


def test_rows_of_listed_files_are_not_shuffled(spark):
    rows = spark.range(20_000).selectExpr("if(id = 5, null, concat('f', id)) AS snapshot_file", "id AS n")
    listed = rows.where("n <> 7 AND n <> 5").select("snapshot_file")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        found = rows_of_listed_files(rows, listed)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert found.count() == 19_998 and found.where("n IN (5, 7)").isEmpty()
