"""Analytical reports over the raw feeds and the star schemas.

Aggregations are written so Spark can combine partial results before the
shuffle; global figures (totals, time spans) come in as scalar subqueries
rather than joins; ordered comparisons use windows whose partitions are
bounded by a time bucket or a small key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions.casts import is_strict_int
from feedlake.functions.times import iso_instant
from feedlake.marts import arrivals as arr
from feedlake.marts import bikes
from feedlake.marts import status as st
from feedlake.operators.dedupe import asc, desc_time, least_by
from feedlake.operators.graph import connected_components
from feedlake.operators.intervals import DAY_SECONDS, covered_hours, merge_closed_intervals
from feedlake.operators.sequences import consecutive_pairs
from feedlake.session import ensure_utc, materialise, new_work_dir
from feedlake.sinks.merge import merge_name_history, name_observations
from feedlake.sources.raw import read_feed

# Greatest gap, in seconds, between two consecutive predicted visits of a
# vehicle that still counts as a link between their stops.
LINK_MAX_GAP_SECONDS = 3600
# A snapshot whose reported time lags it by more than this is stale.
STALE_LAG_SECONDS = 3600
# Number of stops in the busiest-stops report.
BUSIEST_STOPS = 10


def _raw(spark: SparkSession, raw_dir: str, feed: str) -> DataFrame:
    ensure_utc(spark)
    return read_feed(spark, raw_dir, feed)


def _hour_of_key(time_id: str) -> F.Column:
    """The hour timestamp of an integer ``yyyyMMddHH`` key (years before 1000 are zero-padded)."""
    return F.try_to_timestamp(F.lpad(F.col(time_id).cast("string"), 10, "0"), F.lit("yyyyMMddHH"))


def _whole_seconds(later: F.Column, earlier: F.Column) -> F.Column:
    """Whole seconds from ``earlier`` to ``later`` (floored)."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("long")


# ---------------------------------------------------------------- arrivals


def arrivals_busiest_stops(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten stops with the most raw prediction rows and their share of all rows."""
    raw = _raw(spark, raw_dir, "arrivals")
    total = raw.select(F.count("*")).scalar()
    per_stop = raw.filter(F.col("naptanId").isNotNull()).groupBy(F.col("naptanId").alias("naptan_id")).agg(
        F.count("*").alias("rows")
    )
    top = per_stop.orderBy(F.desc("rows"), F.asc("naptan_id")).limit(BUSIEST_STOPS)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("naptan_id"))))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "naptan_id", "rows", (F.col("rows") / total).cast("double").alias("share")
    )


def arrivals_line_hourly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predicted visits per line and hour of expected arrival, with distinct stops and vehicles."""
    pred = arr.predictions(_raw(spark, raw_dir, "arrivals"))
    fact = arr.fact_arrival(pred)
    per_hour = fact.groupBy("line_id", "time_id").agg(
        F.count("*").alias("visits"),
        F.countDistinct("station_id").alias("stops"),
        F.countDistinct("vehicle_id").alias("vehicles"),
    )
    lines = arr.dim_line(pred)
    joined = per_hour.join(lines, per_hour["line_id"].eqNullSafe(lines["line_id"]), "left")
    return joined.select(
        per_hour["line_id"], lines["line_name"], lines["mode"], per_hour["time_id"], "visits", "stops", "vehicles"
    )


def _parsed_predictions(raw: DataFrame) -> DataFrame:
    return raw.select(
        "id", "snapshot_ts", "expectedArrival", iso_instant("expectedArrival").alias("expected")
    ).filter(F.col("id").isNotNull() & F.col("expected").isNotNull())


def arrivals_prediction_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How far each visit's predicted arrival moved between its first and last snapshot."""
    rows = _parsed_predictions(_raw(spark, raw_dir, "arrivals"))
    first = F.min(F.struct("snapshot_ts", "expectedArrival", "expected")).alias("_first")
    last = F.min(F.struct(*[p.alias(f"k{i}") for i, p in enumerate(desc_time("snapshot_ts"))],
                          F.col("expectedArrival").alias("t"), F.col("expected").alias("e"))).alias("_last")
    agg = rows.groupBy("id").agg(F.countDistinct("snapshot_ts").alias("snapshots"), first, last)
    return agg.select(
        "id", "snapshots",
        F.col("_first.expected").alias("first_expected"),
        F.col("_last.e").alias("last_expected"),
        _whole_seconds(F.col("_last.e"), F.col("_first.expected")).alias("drift_seconds"),
    )


def latest_predictions(raw: DataFrame) -> DataFrame:
    """The latest snapshot's prediction per non-null id.

    Order: greatest snapshot_ts, greatest landed_at, then least expectedArrival
    text, timeToStation, stop, vehicle and line, nulls last.
    """
    rows = raw.filter(F.col("id").isNotNull())
    sort_key = [
        *desc_time("snapshot_ts"), *desc_time("landed_at"),
        *asc("expectedArrival", nulls_last=True), *asc("timeToStation", nulls_last=True),
        *asc("naptanId", nulls_last=True), *asc("vehicleId", nulls_last=True), *asc("lineId", nulls_last=True),
    ]
    payload = ["naptanId", "vehicleId", "lineId", "snapshot_ts", "timeToStation", "expectedArrival"]
    best = least_by(rows, ["id"], sort_key, payload)
    return best.select(
        "id",
        F.col("naptanId").alias("naptan_id"),
        F.col("vehicleId").alias("vehicle_id"),
        F.col("lineId").alias("line_id"),
        "snapshot_ts",
        F.col("timeToStation").alias("time_to_station"),
        iso_instant("expectedArrival").alias("expected_arrival"),
    )


def arrivals_prediction_latest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current view of each predicted arrival: the latest snapshot's prediction per id."""
    return latest_predictions(_raw(spark, raw_dir, "arrivals"))


def arrivals_stop_headways(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gaps between consecutive predicted visits per stop and line, from each visit's latest prediction.

    Visits are ordered by expected arrival, then id, within each stop, line and
    UTC day; pairs come from ``consecutive_pairs`` so a busy stop-line-day is
    split into hourly pieces.
    """
    latest = latest_predictions(_raw(spark, raw_dir, "arrivals")).filter(
        F.col("naptan_id").isNotNull() & F.col("line_id").isNotNull() & F.col("expected_arrival").isNotNull()
    ).withColumn("_date", F.to_date("expected_arrival"))
    visits = latest.groupBy("naptan_id", "line_id").agg(F.count("*").alias("visits"))
    pairs = consecutive_pairs(latest, ["naptan_id", "line_id", "_date"], "expected_arrival", "id")
    gap = F.unix_seconds("cur_expected_arrival") - F.unix_seconds("prev_expected_arrival")
    gaps = pairs.groupBy("naptan_id", "line_id").agg(
        F.count("*").alias("headways"), F.avg(gap).alias("mean_headway_seconds"), F.max(gap).alias("max_headway_seconds"),
    )
    return visits.join(gaps, ["naptan_id", "line_id"], "left").select(
        "naptan_id", "line_id", "visits", F.coalesce("headways", F.lit(0)).cast("long").alias("headways"),
        "mean_headway_seconds", "max_headway_seconds",
    )


def arrivals_stop_wait_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count, minimum, maximum and mean time to arrival per stop and line, from the fact."""
    pred = arr.predictions(_raw(spark, raw_dir, "arrivals"))
    fact = arr.fact_arrival(pred).filter(
        F.col("station_id").isNotNull() & F.col("line_id").isNotNull() & F.col("time_to_station").isNotNull()
    )
    stats = fact.groupBy("station_id", "line_id").agg(
        F.count("*").alias("predictions"),
        F.min("time_to_station").alias("min_seconds"),
        F.max("time_to_station").alias("max_seconds"),
        F.avg("time_to_station").alias("mean_seconds"),
    )
    names = arr.dim_station(pred)
    return stats.join(names, "station_id", "left").select(
        "station_id", "station_name", "line_id", "predictions", "min_seconds", "max_seconds", "mean_seconds"
    )


def vehicle_links(raw: DataFrame) -> DataFrame:
    """Stop-to-stop links: consecutive stops a vehicle is predicted to reach on a line."""
    chosen = arr.earliest_predictions(arr.predictions(raw)).withColumn("_at", iso_instant("expected_arrival"))
    usable = chosen.filter(
        F.col("vehicle_id").isNotNull() & F.col("line_id").isNotNull() & F.col("station_id").isNotNull()
        & F.col("fact_arrival_id").isNotNull() & F.col("_at").isNotNull()
    )
    pairs = consecutive_pairs(usable, ["vehicle_id", "line_id"], "_at", "fact_arrival_id", ["station_id"])
    gap = F.unix_micros("cur__at") - F.unix_micros("prev__at")
    links = pairs.filter((F.col("prev_station_id") != F.col("cur_station_id")) & (gap <= LINK_MAX_GAP_SECONDS * 1_000_000))
    return links.groupBy("line_id", F.col("prev_station_id").alias("from_stop"), F.col("cur_station_id").alias("to_stop")).agg(
        F.count("*").alias("links")
    )


def arrivals_vehicle_stop_links(spark: SparkSession, raw_dir: str) -> DataFrame:
    return vehicle_links(_raw(spark, raw_dir, "arrivals"))


def stop_network_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Connected groups of stops joined by vehicle links, each labelled by its least stop id."""
    links = vehicle_links(_raw(spark, raw_dir, "arrivals"))
    comps = connected_components(links, "from_stop", "to_stop")
    return comps.select(F.col("node").alias("stop_id"), "component")


def arrivals_vehicles_per_line_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate distinct vehicles per line and day (HyperLogLog++), with exact row counts."""
    raw = _raw(spark, raw_dir, "arrivals")
    at = iso_instant("expectedArrival")
    rows = raw.filter(F.col("lineId").isNotNull() & F.col("vehicleId").isNotNull() & at.isNotNull())
    return rows.groupBy(F.col("lineId").alias("line_id"), F.to_date(at).alias("date")).agg(
        F.approx_count_distinct("vehicleId", rsd=0.01).alias("vehicles"), F.count("*").alias("rows")
    )


def arrivals_wait_quantiles_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of time to arrival per stop (values that occur)."""
    raw = _raw(spark, raw_dir, "arrivals")
    rows = raw.filter(F.col("naptanId").isNotNull() & F.col("timeToStation").isNotNull())
    q = F.percentile_approx("timeToStation", [0.5, 0.9], 10000)
    agg = rows.groupBy(F.col("naptanId").alias("naptan_id")).agg(F.count("*").alias("n"), q.alias("_q"))
    return agg.select("naptan_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def arrivals_field_quality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per stop: missing vehicle and line, unusable, offset and early times, negative waits."""
    raw = _raw(spark, raw_dir, "arrivals")
    text = F.col("expectedArrival")
    at = iso_instant(text)
    ok = at.isNotNull()

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return raw.groupBy(F.col("naptanId").alias("naptan_id")).agg(
        F.count("*").alias("rows"),
        n(F.col("vehicleId").isNull()).alias("null_vehicle"),
        n(F.col("lineId").isNull()).alias("null_line"),
        n(~ok).alias("bad_time"),
        n(ok & text.rlike(r"[+-]\d{2}:?\d{2}$")).alias("offset_time"),
        n(ok & (F.year(at) < 2000)).alias("early_time"),
        n(F.col("timeToStation") < 0).alias("negative_wait"),
    )


def vehicle_daily_service(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per vehicle and day: visits, distinct stops, the lines served, first and last hour."""
    fact = arr.fact_arrival(arr.predictions(_raw(spark, raw_dir, "arrivals")))
    rows = fact.filter(F.col("vehicle_id").isNotNull() & F.col("time_id").isNotNull())
    return rows.groupBy("vehicle_id", F.to_date(_hour_of_key("time_id")).alias("date")).agg(
        F.count("*").alias("visits"),
        F.countDistinct("station_id").alias("stops"),
        F.sort_array(F.collect_set("line_id")).alias("lines"),
        F.min("time_id").alias("first_time_id"),
        F.max("time_id").alias("last_time_id"),
    )


# ---------------------------------------------------------------- bikes


def _bike_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    return bikes.fact_bike(bikes.bike_readings(_raw(spark, raw_dir, "bikepoint")))


def bike_network_hourly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Network-wide stations reporting, bikes, e-bikes and docks per hour."""
    fact = _bike_fact(spark, raw_dir).filter(F.col("time_id").isNotNull())
    return fact.groupBy("time_id").agg(
        F.count("*").alias("stations"),
        F.sum("bikes").cast("long").alias("bikes"),
        F.sum("ebikes").cast("long").alias("ebikes"),
        F.sum("empty_docks").cast("long").alias("empty_docks"),
        F.sum("total_docks").cast("long").alias("total_docks"),
    )


def bike_station_stockouts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per station and day: hours sampled, hours with no bike, hours with no free dock."""
    fact = _bike_fact(spark, raw_dir).filter(F.col("time_id").isNotNull())
    return fact.groupBy("station_id", F.to_date(_hour_of_key("time_id")).alias("date")).agg(
        F.count("*").alias("hours"),
        F.sum(F.when(F.col("bikes") <= 0, 1).otherwise(0)).cast("long").alias("empty_hours"),
        F.sum(F.when(F.col("empty_docks") == 0, 1).otherwise(0)).cast("long").alias("full_hours"),
    )


def bike_station_daily_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily bike availability per station over every valid reading."""
    valid = bikes.bike_readings(_raw(spark, raw_dir, "bikepoint"))
    at = iso_instant("modified")
    rows = valid.filter(at.isNotNull())
    share = F.when(F.col("bikes") > 0, F.col("ebikes") / F.col("bikes"))
    return rows.groupBy("station_id", F.to_date(at).alias("date")).agg(
        F.count("*").alias("readings"),
        F.min("bikes").alias("min_bikes"),
        F.max("bikes").alias("max_bikes"),
        F.avg("bikes").alias("mean_bikes"),
        F.avg(share).alias("mean_ebike_share"),
    )


def bike_property_key_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per property key: elements, stations, null values and values that are not integers."""
    props = bikes.explode_properties(_raw(spark, raw_dir, "bikepoint"))
    value = F.col("value")
    return props.groupBy("key").agg(
        F.count("*").alias("elements"),
        F.countDistinct("station_id").alias("stations"),
        F.sum(F.when(value.isNull(), 1).otherwise(0)).cast("long").alias("null_values"),
        F.sum(F.when(value.isNotNull() & ~is_strict_int(value), 1).otherwise(0)).cast("long").alias("non_integer_values"),
    )


def bike_station_staleness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How far each station's reported time lags the snapshots carrying it."""
    props = bikes.explode_properties(_raw(spark, raw_dir, "bikepoint"))
    at = iso_instant("modified")
    rows = props.filter((F.col("key") == "NbBikes") & at.isNotNull()).withColumn(
        "lag", _whole_seconds(F.col("snapshot_ts"), at)
    )
    return rows.groupBy("station_id").agg(
        F.countDistinct("snapshot_ts").alias("snapshots"),
        F.countDistinct(F.when(F.col("lag") > STALE_LAG_SECONDS, F.col("snapshot_ts"))).alias("stale_snapshots"),
        F.max("lag").alias("max_lag_seconds"),
    )


def bike_station_missing_hours(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hours of the observed span with no hourly fact row per station, and the longest run of them."""
    raw = _raw(spark, raw_dir, "bikepoint")
    valid = materialise(bikes.bike_readings(raw))
    span_first = raw.select(F.floor(F.unix_seconds(F.min("snapshot_ts")) / 3600)).scalar()
    span_last = raw.select(F.floor(F.unix_seconds(F.max("snapshot_ts")) / 3600)).scalar()
    span = (span_last - span_first + 1).cast("int")
    hours = bikes.fact_bike(valid).filter(F.col("time_id").isNotNull()).select(
        "station_id", F.floor(F.unix_seconds(_hour_of_key("time_id")) / 3600).alias("h")
    ).filter((F.col("h") >= span_first) & (F.col("h") <= span_last))
    w = Window.partitionBy("station_id").orderBy("h")
    gaps = hours.withColumn("_gap", F.col("h") - F.lag("h").over(w) - 1)
    per_station = gaps.groupBy("station_id").agg(
        F.count("*").alias("_present"), F.min("h").alias("_first"), F.max("h").alias("_last"),
        F.max("_gap").alias("_inner"),
    )
    stations = bikes.dim_station(valid).select("station_id")
    joined = stations.join(per_station, "station_id", "left")
    longest = F.when(F.col("_present").isNull(), span).otherwise(
        F.greatest(F.coalesce(F.col("_inner"), F.lit(0)), F.col("_first") - span_first, span_last - F.col("_last"))
    )
    return joined.select(
        "station_id",
        span.alias("span_hours"),
        (span - F.coalesce(F.col("_present"), F.lit(0))).cast("int").alias("missing_hours"),
        longest.cast("int").alias("longest_gap_hours"),
    )


def bike_station_turnover(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per station and day, how much the bike count moved between consecutive valid readings.

    A station's readings are ordered by their parsed report time;
    ``bikes_taken`` and ``bikes_returned`` sum the decreases and increases of
    the bike count, a proxy for rentals and returns.  A change belongs to the
    UTC day of the later reading, so overnight changes count too.
    """
    valid = bikes.bike_readings(_raw(spark, raw_dir, "bikepoint"))
    readings = materialise(
        valid.select("station_id", iso_instant("modified").alias("at"), "modified", F.col("bikes").cast("long").alias("bikes"))
        .filter(F.col("at").isNotNull())
    )
    changes = consecutive_pairs(readings, ["station_id"], "at", "modified", ["bikes"], bucket_seconds=DAY_SECONDS).select(
        "station_id", F.to_date("cur_at").alias("date"), F.lit(0).alias("reading"),
        (F.col("cur_bikes") - F.col("prev_bikes")).alias("change"),
    )
    each = readings.select("station_id", F.to_date("at").alias("date"), F.lit(1).alias("reading"), F.lit(0).cast("long").alias("change"))
    return each.unionByName(changes).groupBy("station_id", "date").agg(
        F.sum("reading").alias("readings"),
        F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("bikes_taken"),
        F.sum(F.greatest(F.col("change"), F.lit(0))).alias("bikes_returned"),
    )


# ---------------------------------------------------------------- status


def _periods(spark: SparkSession, raw_dir: str) -> DataFrame:
    return st.status_periods(_raw(spark, raw_dir, "tubestatus"))


def status_dropped_statuses(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Line statuses the status mart loses: no line id, or no validity period."""
    raw = _raw(spark, raw_dir, "tubestatus")
    elems = raw.select("id", "snapshot_ts", F.explode("lineStatuses").alias("s"))
    cause = (
        F.when(F.col("s.lineId").isNull(), F.lit("no_line_id"))
        .when(F.col("s.validityPeriods").isNull() | (F.size("s.validityPeriods") == 0), F.lit("no_period"))
    )
    rows = elems.select(
        F.col("id").alias("line"), F.col("s.statusSeverityDescription").alias("status"), cause.alias("cause"), "snapshot_ts"
    ).filter(F.col("cause").isNotNull())
    return rows.groupBy("line", "status", "cause").agg(
        F.count("*").alias("elements"), F.countDistinct("snapshot_ts").alias("snapshots")
    )


def _status_sets(raw: DataFrame) -> DataFrame:
    """Per line and snapshot: name, sorted distinct descriptions and worst severity."""
    rows = raw.filter(F.col("id").isNotNull()).select(
        "id", "snapshot_ts", "name", F.explode_outer("lineStatuses").alias("s")
    )
    return rows.groupBy("id", "snapshot_ts").agg(
        F.min("name").alias("line_name"),
        F.sort_array(F.collect_set("s.statusSeverityDescription")).alias("statuses"),
        F.min("s.statusSeverity").alias("worst_severity"),
    )


def status_latest_by_line(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each line's statuses in its most recent snapshot."""
    sets = _status_sets(_raw(spark, raw_dir, "tubestatus"))
    latest = least_by(sets, ["id"], desc_time("snapshot_ts"), ["line_name", "snapshot_ts", "statuses", "worst_severity"])
    return latest.select(F.col("id").alias("line_id"), "line_name", "snapshot_ts", "statuses", "worst_severity")


def status_transitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A row each time a line's set of status descriptions differs from its previous snapshot.

    Change points come from bucketed consecutive pairs, so a line's whole
    snapshot history is never ordered in one task.
    """
    sets = _status_sets(_raw(spark, raw_dir, "tubestatus"))
    pairs = consecutive_pairs(sets, ["id"], "snapshot_ts", None, ["statuses"], bucket_seconds=86400)
    changes = pairs.filter(F.col("prev_statuses") != F.col("cur_statuses")).select(
        F.col("id").alias("line_id"), F.col("cur_snapshot_ts").alias("snapshot_ts"),
        F.col("prev_statuses").alias("from_statuses"), F.col("cur_statuses").alias("to_statuses"),
    )
    firsts = sets.groupBy("id").agg(F.min(F.struct("snapshot_ts", "statuses")).alias("_f")).select(
        F.col("id").alias("line_id"), F.col("_f.snapshot_ts").alias("snapshot_ts"),
        F.lit(None).cast("array<string>").alias("from_statuses"), F.col("_f.statuses").alias("to_statuses"),
    )
    return firsts.unionByName(changes)


def _parsed_periods(periods: DataFrame) -> DataFrame:
    return periods.select(
        "line_id", "status", iso_instant("start_time").alias("_start"), iso_instant("end_time").alias("_end")
    ).filter(F.col("_start").isNotNull() & F.col("_end").isNotNull())


def status_episodes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge the repeated, drifting validity periods of each line and status into maximal intervals."""
    rows = _parsed_periods(_periods(spark, raw_dir)).filter(F.col("_start") <= F.col("_end"))
    merged = merge_closed_intervals(rows, ["line_id", "status"], "_start", "_end")
    return merged.select("line_id", "status", "episode_start", "episode_end", "periods")


def status_disruption_hours(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per line and day, clock hours covered by any period of a status other than Good Service.

    Each (line, status)'s periods are merged into episodes first - a long
    closure repeated with a drifting end in every snapshot becomes one interval
    - and only the episodes are expanded into hours.
    """
    rows = _parsed_periods(_periods(spark, raw_dir)).filter(
        (F.lower(F.trim(F.col("status"))) != "good service") & (F.col("_start") < F.col("_end"))
    )
    episodes = merge_closed_intervals(rows, ["line_id", "status"], "_start", "_end")
    hours = covered_hours(episodes, "episode_start", "episode_end")
    return hours.groupBy("line_id", F.to_date("hour_start").alias("date")).agg(
        F.countDistinct("hour_start").cast("int").alias("hours"),
        F.sort_array(F.collect_set("status")).alias("statuses"),
    )


def status_line_availability(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of each line's clock hours with a disruption, per day and per week from Monday.

    Hours run from that of the first snapshot to that of the last.  Episodes are
    cut to this span before they are expanded into hours, so an end date far in
    the future costs nothing.
    """
    raw = _raw(spark, raw_dir, "tubestatus")
    first = raw.select(F.date_trunc("hour", F.min("snapshot_ts"))).scalar()
    last = raw.select(F.date_trunc("hour", F.max("snapshot_ts"))).scalar()
    end = last + F.expr("INTERVAL 1 HOUR")
    lines = raw.select(F.explode("lineStatuses.lineId").alias("line_id")).filter(F.col("line_id").isNotNull()).distinct()
    days = lines.select("line_id", F.explode(F.sequence(F.to_date(first), F.to_date(last), F.expr("INTERVAL 1 DAY"))).alias("date"))
    midnight = F.col("date").cast("timestamp")
    seconds = F.unix_seconds(F.least(end, midnight + F.expr("INTERVAL 1 DAY"))) - F.unix_seconds(F.greatest(first, midnight))
    disruptions = status_episodes(spark, raw_dir).filter(F.lower(F.trim("status")) != "good service").select(
        "line_id", F.greatest("episode_start", first).alias("_start"), F.least("episode_end", end).alias("_end")
    ).filter(F.col("_start") < F.col("_end"))
    disrupted = covered_hours(disruptions, "_start", "_end").groupBy("line_id", F.to_date("hour_start").alias("date")).agg(
        F.countDistinct("hour_start").alias("_disrupted")
    )
    periods = F.array(
        F.struct(F.lit("day").alias("period"), F.col("date").alias("period_start")),
        F.struct(F.lit("week").alias("period"), F.to_date(F.date_trunc("week", "date")).alias("period_start")),
    )
    return days.withColumn("_hours", (seconds / 3600).cast("int")).join(disrupted, ["line_id", "date"], "left").select(
        "line_id", "_hours", F.coalesce("_disrupted", F.lit(0)).alias("_disrupted"), F.inline(periods)
    ).groupBy("line_id", "period", "period_start").agg(
        F.sum("_hours").cast("int").alias("hours"),
        F.sum("_disrupted").cast("int").alias("disrupted_hours"),
        (F.sum("_disrupted") / F.sum("_hours")).alias("disrupted_share"),
    )


# ---------------------------------------------------------------- history


def station_name_history(spark: SparkSession, raw_dir: str, history_path: str | None = None) -> DataFrame:
    """Slowly changing history of bike station names, merged into a stored history table."""
    path = history_path or f"{new_work_dir(spark, 'history')}/station_name_history"
    return merge_name_history(spark, name_observations(_raw(spark, raw_dir, "bikepoint")), path)
