"""Refresh of the refined tables from new files alone, late ones included.

Refined rows don't say which snapshot they come from, so a late file can't be
judged by them.  The lake therefore keeps a compact history under
``history/<feed>``: of each capture day's rows that agree on everything that matters to a table, the earliest.  It
is small beside the raw zone and only ever appended to.

New files touch some keys of each table.  Only the history of these keys is
read, once as it was and once with the new rows, and the two results tell
which refined rows come and go.  Where none goes, the table is appended to;
where one does, the table is derived again from its history and replaced.  The
new rows join the history last, so a run that stops midway is completed by running it again.

Capture days that prove faulty can be withdrawn: ``withdrawn`` lists them, and
neither the history nor a later load looks at their rows any more.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.times import hour_key, iso_instant
from feedlake.marts import MART_TABLES, arrivals, bikes, status
from feedlake.operators.dedupe import earliest_per_key
from feedlake.session import ensure_utc
from feedlake.sinks.lake import (
    WITHDRAWN, distinct_by_start, distinct_ids, flag_unseen, read_if_exists, read_stored, table_location, unseen_rows, without_ids, without_withdrawn_days,
)
from feedlake.sinks.replace import discard_staged, put_in_place, stage_table

log = logging.getLogger(__name__)

DELTA_SCHEMA = "feed string, table_name string, added_rows bigint, removed_rows bigint, kept_rows bigint"


@dataclass(frozen=True)
class DeltaCount:
    feed: str
    table_name: str
    added_rows: int
    removed_rows: int
    kept_rows: int


@dataclass(frozen=True)
class Derivation:
    """A refined table: the history it comes from, the columns whose values its rows depend on together, and the step between.

    Where the tables of a history have their first steps in common, ``base`` does these and ``table`` the rest.
    """

    history: str
    keys: list[str]
    table: Callable[[DataFrame], DataFrame]
    base: Callable[[DataFrame], DataFrame] | None = None

    def refine(self, history: DataFrame) -> DataFrame:
        return self.table(history if self.base is None else self.base(history))


def _valid(properties: DataFrame) -> DataFrame:
    return bikes.valid_readings(bikes.pivot_readings(properties))


DERIVATIONS = {
    "bikepoint": {
        "dim_station": Derivation("properties", ["station_id"], bikes.dim_station, _valid),
        "dim_time": Derivation("properties", ["hour"], bikes.dim_time, _valid),
        "fact_bike": Derivation("properties", ["station_id", "time_id"], bikes.fact_bike, _valid),
    },
    "arrivals": {
        "dim_vehicle": Derivation("vehicles", ["vehicle_id"], arrivals.dim_vehicle),
        "dim_line": Derivation("lines", ["line_id"], arrivals.dim_line),
        "dim_station": Derivation("stations", ["station_id"], arrivals.dim_station),
        "dim_time": Derivation("hours", ["hour"], arrivals.dim_time),
        "fact_arrival": Derivation("predictions", ["fact_arrival_id"], arrivals.fact_arrival),
    },
    "tubestatus": {
        "dim_line": Derivation("periods", ["line_id"], status.dim_line),
        "dim_time": Derivation("periods", ["start_hour", "end_hour"], status.dim_time),
        "fact_status": Derivation("periods", ["line_id", "start_time_id", "end_time_id", "status"], status.fact_status),
    },
}


def _hour(text: str) -> F.Column:
    return F.date_trunc("hour", iso_instant(text))


def history_rows(feed: str, raw: DataFrame) -> dict[str, DataFrame]:
    """The rows of ``raw`` that the feed's histories keep, by history."""
    day = F.to_date("snapshot_ts").alias("capture_day")
    if feed == "bikepoint":
        # Other properties matter only as the first sight of a reading.
        counted = F.col("key").isin(bikes.PROPERTY_KEYS)
        rows = bikes.explode_properties(raw).withColumns({"key": F.when(counted, F.col("key")), "value": F.when(counted, F.col("value"))})
        same = [day, "station_id", "station_name", "modified", "key", "value"]
        earliest = rows.groupBy(*same).agg(F.min("snapshot_ts").alias("snapshot_ts"))
        return {"properties": earliest.withColumns({"hour": _hour("modified"), "time_id": hour_key(iso_instant("modified"))})}
    if feed == "tubestatus":
        rows = status.status_periods(raw).drop("snapshot_file")
        earliest = rows.groupBy(day, *[c for c in rows.columns if c != "snapshot_ts"]).agg(F.min("snapshot_ts").alias("snapshot_ts"))
        ends = {f"{end}_hour": _hour(f"{end}_time") for end in ("start", "end")}
        return {"periods": earliest.withColumns(ends | {f"{end}_time_id": hour_key(iso_instant(f"{end}_time")) for end in ("start", "end")})}
    rows = arrivals.predictions(raw).withColumns({"hour": _hour("expected_arrival"), "capture_day": day})

    def earliest_of(key: str, *payload: str) -> DataFrame:
        order = ["snapshot_ts", "expected_arrival", *payload]
        return earliest_per_key(rows.select("capture_day", key, *order), ["capture_day", key], order, payload=order)

    return {
        "vehicles": rows.select("capture_day", "vehicle_id").distinct(),
        "lines": earliest_of("line_id", "line_name", "mode"),
        "stations": earliest_of("station_id", "station_name"),
        "hours": rows.groupBy("capture_day", "hour").agg(F.min("expected_arrival").alias("expected_arrival")),
        "predictions": earliest_of("fact_arrival_id", "station_id", "vehicle_id", "time_to_station", "line_id"),
    }


def history_location(lake_root: str, feed: str, history: str) -> str:
    return f"{lake_root.rstrip('/')}/history/{feed}/{history}"


def record_history(raw_feeds: Mapping[str, DataFrame | None], lake_root: str) -> None:
    """Start the histories of a lake that was loaded from these feeds."""
    for feed, raw in raw_feeds.items():
        for name, rows in (history_rows(feed, raw) if raw is not None else {}).items():
            rows.write.mode("append").parquet(history_location(lake_root, feed, name))


def read_history(spark: SparkSession, lake_root: str, feed: str, history: str) -> DataFrame | None:
    """The rows of a history, without withdrawn days; None if the lake has none."""
    rows = read_if_exists(spark, history_location(lake_root, feed, history))
    return None if rows is None else without_withdrawn_days(rows, lake_root, F.col("capture_day"))


def touched_rows(history: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """History rows whose keys the new rows have, persisted.

    The new keys are found first.  Knowing their size, Spark sends few keys to
    the history; else it would begin by shuffling the history.
    """
    touched = new.select(*keys).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched.count()
        found = history.join(touched, [history[k].eqNullSafe(touched[k]) for k in keys], "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
        found.count()
    finally:
        touched.unpersist()
    return found


def refresh_table(spark: SparkSession, feed: str, table: str, new: DataFrame, history: DataFrame | None, path: str) -> DeltaCount:
    """Bring one refined table up to date with the new history rows."""
    derive = DERIVATIONS[feed][table]
    stored = read_stored(spark, path)
    if stored is not None and history is None:
        raise ValueError(f"{path} is stored but the lake has no history of {feed}; record it from the raw feed first")
    # Both results below start from these rows, and finding them reads the whole history.
    before = None if history is None else touched_rows(history, new, derive.keys)
    after = distinct_ids(derive.refine(new if before is None else before.unionByName(new))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        gone = None if before is None else without_ids(distinct_ids(derive.refine(before)), after)
        had = 0 if stored is None else stored.count()
        if gone is None or gone.isEmpty():
            # One count of the rows while they are written: nothing is computed twice.
            added = unseen_rows(spark, after, path).persist(StorageLevel.MEMORY_AND_DISK)
            n = added.count()
            if n:
                added.write.mode("append").option("compression", "snappy").parquet(path)
            added.unpersist()
            return DeltaCount(feed, table, n, 0, had)
    finally:
        after.unpersist()
        if before is not None:
            before.unpersist()
    return replace_table(spark, feed, table, derive.refine(history.unionByName(new)), path)


def replace_table(spark: SparkSession, feed: str, table: str, rows: DataFrame, path: str) -> DeltaCount:
    """Replace a stored table with these rows, which its whole history gives, unless that is what it holds.

    The rows that stay are counted while they are written, so the new ids aren't shuffled for it.
    """
    stored = read_stored(spark, path)
    seen = Observation()
    flagged = flag_unseen(spark, distinct_by_start(rows), path).observe(seen, F.count_if(~F.col("_new")).alias("kept"))
    staged = stage_table(flagged.select(*rows.columns, "id"), path, deal=False)
    had, total, kept = stored.count(), spark.read.schema(stored.schema).parquet(staged).count(), seen.get["kept"]
    if had == total == kept:
        discard_staged(spark, staged)
    else:
        put_in_place(spark, staged, path)
    return DeltaCount(feed, table, total - kept, had - kept, kept)


def withdraw_days(spark: SparkSession, lake_root: str, days: Iterable[dt.date]) -> list[DeltaCount]:
    """Take the snapshots captured on these days (UTC) out of every table, and restore what the others say.

    Added rows are those restored.  The days are listed before any table
    changes, so a run that stops midway is completed by running it again.
    """
    ensure_utc(spark)
    spark.createDataFrame([(d,) for d in days], "capture_day date").write.mode("append").parquet(f"{lake_root}/{WITHDRAWN}")
    return [count for feed in MART_TABLES for count in _replace_feed(spark, feed, lake_root)]


def _replace_feed(spark: SparkSession, feed: str, lake_root: str) -> list[DeltaCount]:
    """Derive a feed's stored tables again; what they have in common is computed once."""
    counts, bases = [], {}
    try:
        for table in MART_TABLES[feed]:
            derive, path = DERIVATIONS[feed][table], table_location(lake_root, feed, table)
            history = read_history(spark, lake_root, feed, derive.history)
            if history is None or read_stored(spark, path) is None:
                continue
            if derive.base is not None and derive.history not in bases:
                bases[derive.history] = derive.base(history).persist(StorageLevel.MEMORY_AND_DISK)
            rows = derive.table(bases.get(derive.history, history))
            counts.append(replace_table(spark, feed, table, rows, path))
    finally:
        for base in bases.values():
            base.unpersist()
    return counts


def _refresh_feed(spark: SparkSession, feed: str, raw: DataFrame, lake_root: str) -> list[DeltaCount]:
    raw = without_withdrawn_days(raw, lake_root, F.to_date("snapshot_ts"))
    new = {name: rows.persist(StorageLevel.MEMORY_AND_DISK) for name, rows in history_rows(feed, raw).items()}
    histories = {name: read_history(spark, lake_root, feed, name) for name in new}

    def refresh(table: str) -> DeltaCount:
        name = DERIVATIONS[feed][table].history
        return refresh_table(spark, feed, table, new[name], histories[name], table_location(lake_root, feed, table))

    try:
        with ThreadPoolExecutor(max_workers=len(MART_TABLES[feed])) as pool:
            dimensions = list(pool.map(refresh, [t for t in MART_TABLES[feed] if not t.startswith("fact")]))
        counts = dimensions + [refresh(t) for t in MART_TABLES[feed] if t.startswith("fact")]
        for name, rows in new.items():
            rows.write.mode("append").parquet(history_location(lake_root, feed, name))
    finally:
        for rows in new.values():
            rows.unpersist()
    return counts


def refresh_lake_delta(spark: SparkSession, new_feeds: Mapping[str, DataFrame | None], lake_root: str) -> list[DeltaCount]:
    """Bring every table up to what one load of all history would store, reading only the new raw rows.

    ``new_feeds`` holds each feed's rows of the files landed since the last
    refresh, in any order and split over any number of refreshes; an absent feed is skipped.
    """
    ensure_utc(spark)
    present = [(feed, new_feeds[feed]) for feed in MART_TABLES if new_feeds.get(feed) is not None]
    with ThreadPoolExecutor(max_workers=max(1, len(present))) as pool:
        done = pool.map(lambda one: _refresh_feed(spark, *one, lake_root), present)
        return [count for counts in done for count in counts]
