"""The raw archive: partitions per feed and capture date, rewritten in place."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlake.plans.inventory import archive_raw
from feedlake.sources.raw import read_feed


def test_archive_counts_and_rewrite(spark, data_root, scratch):
    raw_dir = f"{data_root}/odd"
    first = {(r.feed, r.capture_date): (r.files, r.records) for r in archive_raw(spark, raw_dir, scratch).collect()}
    again = {(r.feed, r.capture_date): (r.files, r.records) for r in archive_raw(spark, raw_dir, scratch).collect()}
    assert first == again
    for feed in ("bikepoint", "arrivals", "tubestatus"):
        raw = read_feed(spark, raw_dir, feed)
        expected = {
            (feed, r.d): (r.files, r.records)
            for r in raw.groupBy(F.to_date("snapshot_ts").alias("d"))
            .agg(F.countDistinct("snapshot_file").alias("files"), F.count("*").alias("records")).collect()
        }
        assert {k: v for k, v in first.items() if k[0] == feed} == expected
