"""Learning jobs over the marts: a one-hour-ahead bike forecast, an arrival-time correction and groups of bike stations.

The first two hold out the last day of the data for scoring and train on the rest.
Training and scoring are distributed Spark jobs: features are built with
joins and windows, the forecast is a ``pyspark.ml`` linear regression, and
the correction model is a grouped median.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions.times import iso_instant
from feedlake.marts import bikes
from feedlake.session import ensure_utc, materialise
from feedlake.sources.raw import read_feed

# Lead-time buckets (seconds before the predicted arrival) for the correction table.
LEAD_EDGES = [0, 120, 300, 600, 1200, 1800, 3600]
STATION_GROUPS = 4
# k-means may end in a poor grouping, so it starts from this many random choices and the best result counts.
GROUPING_STARTS = 12
# Predicted times before this year are placeholders, not predictions.
FIRST_USABLE_YEAR = 2000


def _hour_of_key(c: str) -> F.Column:
    return F.try_to_timestamp(F.lpad(F.col(c).cast("string"), 10, "0"), F.lit("yyyyMMddHH"))


def forecast_pairs(fact: DataFrame) -> DataFrame:
    """Hourly station readings paired with the same station's bikes one hour later."""
    hourly = fact.filter(F.col("time_id").isNotNull()).select(
        "station_id", _hour_of_key("time_id").alias("hour_ts"), "bikes", "total_docks", "ebikes"
    ).filter(F.col("hour_ts").isNotNull())
    later = hourly.select(
        "station_id", (F.col("hour_ts") - F.expr("INTERVAL 1 HOUR")).alias("hour_ts"), F.col("bikes").alias("bikes_next")
    )
    pairs = hourly.join(later, ["station_id", "hour_ts"])
    two_pi = 2 * math.pi
    hod = F.hour("hour_ts")
    return pairs.select(
        "station_id", "hour_ts", "bikes", "total_docks", "ebikes", "bikes_next",
        F.to_date(F.col("hour_ts") + F.expr("INTERVAL 1 HOUR")).alias("target_date"),
        hod.alias("hour_of_day"),
        F.sin(hod * two_pi / 24).alias("hod_sin"), F.cos(hod * two_pi / 24).alias("hod_cos"),
        (F.dayofweek("hour_ts") - 1).cast("double").alias("dow"),
        F.when(F.col("total_docks") > 0, F.col("bikes") / F.col("total_docks")).otherwise(0.0).alias("fill"),
    )


def score_forecast(pairs: DataFrame) -> DataFrame:
    """Train on every day but the last, score the last: per-station errors against persistence.

    A row's averages (of its station, and of its station at that hour of day)
    cover earlier days alone, in training as in scoring, so no row's label is
    among its own features.  ``beats_persistence`` says whether the model's mean
    error is below that of assuming no change.  The feature table is
    checkpointed once, as fitting makes several passes over it.
    """
    earlier = Window.orderBy(F.datediff("target_date", F.lit("1970-01-01"))).rangeBetween(Window.unboundedPreceding, -1)
    station_mean = F.avg("bikes_next").over(earlier.partitionBy("station_id"))
    profile = F.avg("bikes_next").over(earlier.partitionBy("station_id", "hour_of_day"))
    features = materialise(
        pairs.withColumn("station_mean", F.coalesce(station_mean, "bikes"))
        .withColumn("profile", F.coalesce(profile, "station_mean"))
    )
    last_day = features.select(F.max("target_date")).scalar()
    model = Pipeline(stages=[
        OneHotEncoder(inputCols=["dow"], outputCols=["dow_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["bikes", "total_docks", "ebikes", "fill", "hod_sin", "hod_cos", "dow_vec", "profile",
                                   "station_mean"], outputCol="features", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol="bikes_next", regParam=0.01),
    ]).fit(features.filter(F.col("target_date") < last_day))
    scored = model.transform(features.filter(F.col("target_date") == last_day))
    err = F.col("prediction") - F.col("bikes_next")
    return scored.groupBy("station_id").agg(
        F.count("*").alias("test_hours"),
        F.avg(F.abs(err)).alias("model_mae"),
        F.sqrt(F.avg(err * err)).alias("model_rmse"),
        F.avg(F.abs(F.col("bikes") - F.col("bikes_next"))).alias("persistence_mae"),
        F.avg(F.abs(F.col("profile") - F.col("bikes_next"))).alias("profile_mae"),
    ).withColumn("beats_persistence", F.col("model_mae") < F.col("persistence_mae")).withColumn("scored_date", F.lit(last_day))


def bike_availability_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One-hour-ahead bike forecast per station, scored on the held-out last day."""
    ensure_utc(spark)
    fact = bikes.fact_bike(bikes.bike_readings(read_feed(spark, raw_dir, "bikepoint")))
    return score_forecast(forecast_pairs(fact))


def _lead_bucket(lead: F.Column) -> F.Column:
    expr = F.lit(f"{LEAD_EDGES[-1]}+")
    for lo, hi in reversed(list(zip(LEAD_EDGES, LEAD_EDGES[1:]))):
        expr = F.when((lead >= lo) & (lead < hi), F.lit(f"{lo}-{hi}")).otherwise(expr)
    return F.when(lead < 0, F.lit("past")).otherwise(expr)


def prediction_errors(raw: DataFrame, with_stop: bool = False) -> DataFrame:
    """Every earlier prediction of a visit with its error against the visit's last prediction."""
    stop = [F.col("naptanId").alias("naptan_id")] if with_stop else []
    rows = raw.select(
        "id", "lineId", *stop, "snapshot_ts", iso_instant("expectedArrival").alias("expected")
    ).filter(
        F.col("id").isNotNull() & F.col("lineId").isNotNull() & (F.year("expected") >= FIRST_USABLE_YEAR)
    ).distinct()
    final = rows.groupBy("id").agg(F.max(F.struct("snapshot_ts", "expected")).alias("_last")).select(
        "id", F.col("_last.snapshot_ts").alias("final_snapshot"), F.col("_last.expected").alias("final_expected")
    )
    earlier = rows.join(final, "id").filter(F.col("snapshot_ts") < F.col("final_snapshot"))
    lead = F.unix_seconds("expected") - F.unix_seconds("snapshot_ts")
    return earlier.select(
        *(["naptan_id"] if with_stop else []),
        F.col("lineId").alias("line_id"),
        _lead_bucket(lead).alias("lead_bucket"),
        F.to_date("snapshot_ts").alias("snapshot_date"),
        (F.unix_seconds("final_expected") - F.unix_seconds("expected")).alias("error_seconds"),
    )


def score_correction(errors: DataFrame) -> DataFrame:
    """Median error per line and lead bucket learned before the last day, scored on the last day."""
    last_day = errors.select(F.max("snapshot_date")).scalar()
    train = errors.filter(F.col("snapshot_date") < last_day)
    test = errors.filter(F.col("snapshot_date") == last_day)
    table = train.groupBy("line_id", "lead_bucket").agg(
        F.count("*").alias("train_predictions"),
        F.percentile_approx("error_seconds", 0.5, 10000).alias("correction_seconds"),
    )
    scored = test.join(table, ["line_id", "lead_bucket"], "left").withColumn(
        "residual", F.col("error_seconds") - F.coalesce(F.col("correction_seconds"), F.lit(0))
    )
    metrics = scored.groupBy("line_id", "lead_bucket").agg(
        F.count("*").alias("test_predictions"),
        F.avg(F.abs("error_seconds")).alias("raw_mae_seconds"),
        F.avg(F.abs("residual")).alias("corrected_mae_seconds"),
    )
    return table.join(metrics, ["line_id", "lead_bucket"], "full_outer").select(
        "line_id", "lead_bucket",
        F.coalesce("train_predictions", F.lit(0)).alias("train_predictions"),
        "correction_seconds",
        F.coalesce("test_predictions", F.lit(0)).alias("test_predictions"),
        "raw_mae_seconds", "corrected_mae_seconds",
    )


def arrival_time_correction(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per line and lead time, how far early predictions miss the last one, and the corrected error."""
    ensure_utc(spark)
    return score_correction(prediction_errors(read_feed(spark, raw_dir, "arrivals")))


def arrivals_prediction_accuracy(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How far earlier predictions miss each visit's last prediction, per stop, line and lead time."""
    ensure_utc(spark)
    errors = prediction_errors(read_feed(spark, raw_dir, "arrivals"), with_stop=True)
    return errors.groupBy("naptan_id", "line_id", "lead_bucket").agg(
        F.count("*").alias("predictions"),
        F.avg(F.abs("error_seconds")).alias("mae_seconds"),
        F.avg("error_seconds").alias("mean_error_seconds"),
        F.max(F.abs("error_seconds")).alias("max_abs_error_seconds"),
    )


def station_profiles(fact: DataFrame) -> DataFrame:
    """(station_id, profile): mean share of docks with a bike at each UTC hour of day; an hour without rows takes the station's mean."""
    full = fact.where("time_id IS NOT NULL AND total_docks > 0").select(
        "station_id", (F.col("time_id") % 100).alias("hour"), (F.col("bikes") / F.col("total_docks")).alias("fullness"))
    by_hour = [F.coalesce(F.avg(F.when(F.col("hour") == h, F.col("fullness"))), F.avg("fullness")) for h in range(24)]
    return full.groupBy("station_id").agg(F.array(*by_hour).alias("profile")).where("profile[0] IS NOT NULL")


def group_profiles(profiles: DataFrame, groups: int = STATION_GROUPS) -> DataFrame:
    """Group stations by k-means over their profiles; with fewer distinct profiles than groups, each is a group."""
    profiles = materialise(profiles)
    # Each distinct profile takes part once, with its number of stations as weight: k-means can't start from equal centres.
    distinct = materialise(profiles.groupBy("profile").agg(F.count("*").alias("weight")).withColumn("features", array_to_vector("profile")))
    if distinct.limit(groups + 1).count() <= groups:
        numbered = distinct.withColumn("group_id", F.row_number().over(Window.orderBy("profile")))
    else:
        models = [
            KMeans(k=groups, seed=seed, initMode="random", maxIter=100, tol=0.0, weightCol="weight").fit(distinct) for seed in range(GROUPING_STARTS)
        ]
        best = min(models, key=lambda m: m.summary.trainingCost)
        numbered = best.transform(distinct).withColumn("group_id", F.col("prediction") + 1)
    grouped = profiles.join(numbered.select("profile", "group_id"), "profile")
    means = grouped.groupBy("group_id").agg(F.count("*").alias("stations"), F.array(*[F.avg(F.col("profile")[h]) for h in range(24)]).alias("mean"))
    apart = F.zip_with("profile", "mean", lambda x, y: (x - y) * (x - y))

    def total(values):
        return F.aggregate(values, F.lit(0.0), lambda s, x: s + x)

    return grouped.join(means, "group_id").select(
        "station_id", "group_id", "stations", F.sqrt(total(apart)).alias("distance"), (total(F.col("profile")) / 24).alias("mean_fullness"))


def bike_station_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Groups of bike stations that fill and empty alike through the day."""
    ensure_utc(spark)
    fact = bikes.fact_bike(bikes.bike_readings(read_feed(spark, raw_dir, "bikepoint")))
    return group_profiles(station_profiles(fact))
