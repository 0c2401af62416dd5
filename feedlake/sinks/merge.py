"""Merges into stored tables: an in-place upsert and a slowly changing history.

Parquet has no MERGE, so a merge reads the stored table, computes the new
contents, cuts the lineage with ``checkpoint()`` (into the session's shared
checkpoint folder) and overwrites the table.  Both merges are idempotent:
running them again with the same source changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.operators.dedupe import latest_per_key
from feedlake.operators.sequences import consecutive_pairs
from feedlake.session import materialise
from feedlake.sinks.lake import read_if_exists

# Time bucket for ordering a station's snapshots (one window holds at most one day).
DAY_SECONDS = 86400
HISTORY_COLUMNS = ["station_id", "version", "station_name", "valid_from", "valid_to", "is_current"]


def upsert_station_names(spark: SparkSession, valid_readings: DataFrame, path: str) -> DataFrame:
    """Merge each station's latest name into the station table at ``path``.

    The latest name is that of the valid reading with the greatest
    snapshot_ts, then modified text, then name.  Renamed stations are updated
    in place, new ones inserted, none deleted.  Returns the merged table with
    ``changed`` (inserted, or name changed).
    """
    latest = latest_per_key(
        valid_readings.select("station_id", "snapshot_ts", "modified", "station_name"),
        ["station_id"], ["snapshot_ts", "modified", "station_name"], payload=["station_name"],
    ).withColumnRenamed("station_name", "_new")
    stored = read_if_exists(spark, path)
    if stored is None:
        merged = latest.select("station_id", F.col("_new").alias("station_name"), F.lit(True).alias("changed"))
    else:
        s = stored.select("station_id", F.col("station_name").alias("_old"))
        joined = s.join(latest, "station_id", "full_outer")
        changed = F.col("_old").isNull() & F.col("_new").isNotNull() | (
            F.col("_new").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new"))
        )
        merged = joined.select(
            "station_id",
            F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col("_old")).alias("station_name"),
            changed.alias("changed"),
        )
    merged = materialise(merged)
    merged.select("station_id", "station_name").write.mode("overwrite").parquet(path)
    return merged


def name_observations(raw: DataFrame) -> DataFrame:
    """(station_id, snapshot_ts, station_name): the least non-null name per station and snapshot."""
    return raw.filter(F.col("id").isNotNull() & F.col("commonName").isNotNull()).groupBy(
        F.col("id").alias("station_id"), "snapshot_ts"
    ).agg(F.min("commonName").alias("station_name"))


def versions_of(observations: DataFrame, base_versions: DataFrame | None = None) -> DataFrame:
    """Versions: a new one at a station's first snapshot and wherever the name differs from the previous snapshot's.

    Change points come from ``consecutive_pairs`` (bucketed, so one station's
    long history is not ordered in a single task); only the few version starts
    are then numbered per station.  ``base_versions`` (station_id, _base)
    offsets the numbering of stations that already have versions.
    """
    pairs = consecutive_pairs(observations, ["station_id"], "snapshot_ts", None, ["station_name"], bucket_seconds=DAY_SECONDS)
    changes = pairs.filter(F.col("prev_station_name") != F.col("cur_station_name")).select(
        "station_id", F.col("cur_snapshot_ts").alias("snapshot_ts"), F.col("cur_station_name").alias("station_name")
    )
    firsts = observations.groupBy("station_id").agg(F.min(F.struct("snapshot_ts", "station_name")).alias("_f")).select(
        "station_id", F.col("_f.snapshot_ts").alias("snapshot_ts"), F.col("_f.station_name").alias("station_name")
    )
    starts = firsts.unionByName(changes)
    if base_versions is not None:
        starts = starts.join(base_versions, "station_id", "left")
        offset = F.coalesce(F.col("_base"), F.lit(0))
    else:
        offset = F.lit(0)
    w = Window.partitionBy("station_id").orderBy("snapshot_ts")
    return starts.select(
        "station_id",
        (F.row_number().over(w) + offset).cast("int").alias("version"),
        "station_name",
        F.col("snapshot_ts").alias("valid_from"),
        F.lead("snapshot_ts").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_name_history(spark: SparkSession, observations: DataFrame, path: str) -> DataFrame:
    """Merge name observations into the history table at ``path`` and return the new history.

    The order of merges makes no difference.  All observations are kept beside
    the history, in ``<path>_observations``.  Where a station's new ones follow
    all that it has, its closed versions stay as stored and its current one is
    re-opened; a station with late ones is rebuilt from all its observations.
    These are stored last, so a run that stopped midway is completed by
    running it again.
    """
    seen_path = f"{path.rstrip('/')}_observations"
    columns = ["station_id", "snapshot_ts", "station_name"]
    stored = read_if_exists(spark, path)
    if stored is None:
        new = materialise(observations.select(columns))
        history = versions_of(new)
    else:
        starts = stored.select("station_id", F.col("valid_from").alias("snapshot_ts"), "station_name")
        seen = read_if_exists(spark, seen_path)
        known = starts if seen is None else seen.select(columns)
        new = materialise(observations.select(columns).join(known, columns, "left_anti"))
        last = known.groupBy("station_id").agg(F.max("snapshot_ts").alias("_last"))
        late = materialise(
            new.join(last, "station_id").filter(F.col("snapshot_ts") <= F.col("_last")).select("station_id").distinct()
        )
        of_late = known.unionByName(new).join(late, "station_id", "left_semi")
        rebuilt = versions_of(of_late.groupBy("station_id", "snapshot_ts").agg(F.min("station_name").alias("station_name")))
        kept = stored.join(late, "station_id", "left_anti")
        current = kept.filter(F.col("is_current"))
        closed = kept.filter(~F.col("is_current")).select(*HISTORY_COLUMNS)
        seeds = current.select("station_id", F.col("valid_from").alias("snapshot_ts"), "station_name")
        bases = current.select("station_id", (F.col("version") - 1).alias("_base"))
        reopened = versions_of(seeds.unionByName(new.join(late, "station_id", "left_anti")), bases)
        history = closed.unionByName(reopened.select(*HISTORY_COLUMNS)).unionByName(rebuilt.select(*HISTORY_COLUMNS))
    history = materialise(history.select(*HISTORY_COLUMNS))
    history.write.mode("overwrite").parquet(path)
    new.write.mode("append").parquet(seen_path)
    return history

