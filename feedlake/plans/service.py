"""Service reports that set the arrivals feed against the line status and against later snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.graph import least_costs
from feedlake.operators.intervals import covered_hours
from feedlake.operators.sequences import consecutive_pairs
from feedlake.plans.reports import latest_predictions, status_episodes
from feedlake.session import ensure_utc, materialise
from feedlake.sources.raw import read_feed

DAY_SECONDS = 86400
# A vehicle that is longer on its way from one stop to the next has paused or missed stops.
LONGEST_RUN_SECONDS = 3600
# Predicted times before this year are placeholders, not predictions.
FIRST_USABLE_YEAR = 2000


def _snapshot_hours(raw: DataFrame) -> DataFrame:
    return raw.select(F.date_trunc("hour", "snapshot_ts").alias("hour_start")).distinct()


def service_impact(visits: DataFrame, episodes: DataFrame, hours: DataFrame) -> DataFrame:
    """Visits of each line in the hours that a status disrupts, against its clear hours at the same time of day.

    ``visits`` has ``line_id`` and ``expected_arrival``, ``episodes`` the line's
    disruptions, and ``hours`` the clock hours to look at.  A line's clear hours
    are never listed: what they hold is what all of its hours hold less what the disrupted ones do.
    """
    hour_of_day = F.hour("hour_start").alias("hour_of_day")
    counts = materialise(
        visits.select("line_id", F.date_trunc("hour", "expected_arrival").alias("hour_start")).join(hours, "hour_start", "left_semi")
        .where("line_id IS NOT NULL").groupBy("line_id", "hour_start").agg(F.count("*").alias("visits"))
    )
    lines = counts.select("line_id").distinct()
    # An episode that ends far in the future is cut to the hours looked at before it becomes hours.
    first, last = hours.select(F.min("hour_start")).scalar(), hours.select(F.max("hour_start")).scalar()
    spans = episodes.join(lines, "line_id", "left_semi").select(
        "line_id", "status", F.greatest("episode_start", first).alias("_start"),
        F.least("episode_end", last + F.expr("INTERVAL 1 HOUR")).alias("_end"),
    ).where("_start < _end")
    disrupted = covered_hours(spans, "_start", "_end").select("line_id", "status", "hour_start").distinct()
    disrupted = materialise(
        disrupted.join(hours, "hour_start", "left_semi").join(counts, ["line_id", "hour_start"], "left")
        .select("line_id", "status", "hour_start", hour_of_day, F.coalesce("visits", F.lit(0)).alias("visits"))
    )
    # An hour that several statuses disrupt counts once.
    not_clear = disrupted.select("line_id", "hour_start", "hour_of_day", "visits").distinct().groupBy("line_id", "hour_of_day").agg(
        F.count("*").alias("_hours"), F.sum("visits").alias("_visits")
    )
    all_hours = hours.groupBy(hour_of_day).agg(F.count("*").alias("_all_hours"))
    all_visits = counts.groupBy("line_id", hour_of_day).agg(F.sum("visits").alias("_all_visits"))
    clear_hours = F.col("_all_hours") - F.col("_hours")
    usual = not_clear.join(all_hours, "hour_of_day").join(all_visits, ["line_id", "hour_of_day"], "left").where(clear_hours > 0).select(
        "line_id", "hour_of_day", ((F.coalesce("_all_visits", F.lit(0)) - F.col("_visits")) / clear_hours).alias("usual")
    )
    compared = disrupted.join(usual, ["line_id", "hour_of_day"], "left")
    report = compared.groupBy("line_id", "status").agg(
        F.count("*").alias("disrupted_hours"), F.count("usual").alias("compared_hours"),
        F.avg(F.when(F.col("usual").isNotNull(), F.col("visits"))).alias("mean_visits"), F.avg("usual").alias("usual_visits"),
    )
    return report.withColumn("change", F.try_divide("mean_visits", "usual_visits") - 1)


def disruption_service_impact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How many fewer visits each line has while a status disrupts it, in the hours that both feeds were captured."""
    ensure_utc(spark)
    arrivals = read_feed(spark, raw_dir, "arrivals")
    hours = materialise(_snapshot_hours(arrivals).join(_snapshot_hours(read_feed(spark, raw_dir, "tubestatus")), "hour_start", "left_semi"))
    episodes = status_episodes(spark, raw_dir).where("lower(trim(status)) <> 'good service'")
    return service_impact(latest_predictions(arrivals), episodes, hours)


def vanished_visits(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predicted visits that are gone from their stop's next snapshot although they were not due by then.

    A visit's last snapshot is one of its stop's, so the stop's next one is
    found once for each pair of snapshots and joined on both.
    """
    ensure_utc(spark)
    raw = read_feed(spark, raw_dir, "arrivals")
    captures = raw.where("naptanId IS NOT NULL").select(F.col("naptanId").alias("naptan_id"), "snapshot_ts").distinct()
    following = consecutive_pairs(captures, ["naptan_id"], "snapshot_ts", None, [], bucket_seconds=DAY_SECONDS).select(
        "naptan_id", F.col("prev_snapshot_ts").alias("last_seen"), F.col("cur_snapshot_ts").alias("missing_at")
    )
    visits = latest_predictions(raw).withColumnRenamed("snapshot_ts", "last_seen").join(following, ["naptan_id", "last_seen"])
    left = F.floor((F.unix_micros("expected_arrival") - F.unix_micros("missing_at")) / F.lit(1_000_000)).cast("long")
    return visits.where("missing_at < expected_arrival").select(
        "id", "naptan_id", "line_id", "vehicle_id", "last_seen", "missing_at", "expected_arrival", left.alias("due_in_seconds")
    )


def link_times(visits: DataFrame) -> DataFrame:
    """(from_stop, to_stop, seconds): mean time that vehicles take from one stop to the next one they call at."""
    usable = visits.where("naptan_id IS NOT NULL AND line_id IS NOT NULL AND vehicle_id IS NOT NULL").where(
        F.year("expected_arrival") >= FIRST_USABLE_YEAR)
    pairs = consecutive_pairs(usable, ["vehicle_id", "line_id"], "expected_arrival", "id", ["naptan_id"])
    seconds = (F.unix_micros("cur_expected_arrival") - F.unix_micros("prev_expected_arrival")) / 1e6
    runs = pairs.select(F.col("prev_naptan_id").alias("from_stop"), F.col("cur_naptan_id").alias("to_stop"), seconds.alias("seconds"))
    return runs.where((F.col("from_stop") != F.col("to_stop")) & (F.col("seconds") <= LONGEST_RUN_SECONDS)).groupBy(
        "from_stop", "to_stop").agg(F.avg("seconds").alias("seconds"))


def stop_journey_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The quickest journey between every two stops, changing vehicles and lines on the way, beside the direct link's time."""
    ensure_utc(spark)
    links = materialise(link_times(latest_predictions(read_feed(spark, raw_dir, "arrivals"))))
    journeys = least_costs(links, "from_stop", "to_stop", "seconds").toDF("from_stop", "to_stop", "seconds")
    return journeys.join(links.withColumnRenamed("seconds", "direct_seconds"), ["from_stop", "to_stop"], "left")
