"""Learning jobs on small built inputs whose answer is known."""

from __future__ import annotations

import datetime as dt

from feedlake.plans import learning


def test_correction_learns_a_constant_bias(spark):
    # made-up predictions: every early prediction of line L is 90 s before the final one
    rows = []
    base = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)
    for day in range(4):
        for visit in range(30):
            vid = f"v{day}-{visit}"
            snap0 = base + dt.timedelta(days=day, minutes=visit)
            final = snap0 + dt.timedelta(minutes=25)
            early = final - dt.timedelta(seconds=90)
            rows.append((vid, "L", snap0, early.strftime("%Y-%m-%dT%H:%M:%SZ")))
            rows.append((vid, "L", snap0 + dt.timedelta(minutes=15), final.strftime("%Y-%m-%dT%H:%M:%SZ")))
    rows.append(("junk", "L", base, "0001-01-01T00:00:00Z"))
    raw = spark.createDataFrame(rows, "id string, lineId string, snapshot_ts timestamp, expectedArrival string")
    out = learning.score_correction(learning.prediction_errors(raw)).collect()
    assert len(out) == 1
    r = out[0]
    assert r.lead_bucket == "1200-1800"
    assert r.correction_seconds == 90
    assert r.test_predictions == 30 and r.train_predictions == 90
    assert r.raw_mae_seconds == 90 and r.corrected_mae_seconds == 0


def test_forecast_scores_held_out_day(spark):
    # made-up station whose bikes follow the hour of day exactly
    rows = []
    for day in range(6):
        for h in range(24):
            bikes = 5 + (h % 6)
            rows.append(("S1", bikes, 20 - bikes, 20, bikes, 0, 2026030200 + day * 100 + h))
    fact = spark.createDataFrame(
        rows, "station_id string, bikes int, empty_docks int, total_docks int, standard_bikes int, ebikes int, time_id int"
    )
    out = learning.score_forecast(learning.forecast_pairs(fact)).collect()
    assert len(out) == 1
    r = out[0]
    assert r.scored_date == dt.date(2026, 3, 7)
    assert r.test_hours == 24
    assert r.profile_mae < 1e-9
    assert r.model_mae < r.persistence_mae


def test_prediction_accuracy_per_stop(spark):
    # made-up visits: stop A's early predictions miss by 60 s, stop B's by 120 s
    base = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)
    rows = []
    for stop, miss in (("A", 60), ("B", 120)):
        for visit in range(5):
            final = base + dt.timedelta(minutes=30 + visit)
            rows.append((f"{stop}{visit}", "L", stop, base, (final - dt.timedelta(seconds=miss)).strftime("%Y-%m-%dT%H:%M:%SZ")))
            rows.append((f"{stop}{visit}", "L", stop, base + dt.timedelta(minutes=20), final.strftime("%Y-%m-%dT%H:%M:%SZ")))
    raw = spark.createDataFrame(rows, "id string, lineId string, naptanId string, snapshot_ts timestamp, expectedArrival string")
    errors = learning.prediction_errors(raw, with_stop=True)
    got = {r.naptan_id: r for r in errors.groupBy("naptan_id").agg({"error_seconds": "avg", "*": "count"}).collect()}
    assert got["A"]["avg(error_seconds)"] == 60 and got["B"]["avg(error_seconds)"] == 120
    assert got["A"]["count(1)"] == 5
