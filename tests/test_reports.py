"""Reports on small rows made up for these tests, and the learned risk model on labels that it was not trained on."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from orbitguard.operators import scoring
from orbitguard.operators import summaries as summ
from orbitguard.plans import feeds, screening
from orbitguard.plans.scoring import risk_model_scores, risk_model_train
from orbitguard.sources.tables import SCHEMAS

D1, D2 = dt.date(2026, 4, 1), dt.date(2026, 4, 2)
CONJUNCTION = "run_date date, target_number string, threat_number string, target_sat string, threat_sat string, distance_km double, risk_level string"


@pytest.fixture(scope="module")
def night(spark):
    pairs = [("a", "b", 0.5, "CRITICAL"), ("a", "c", 7.25, "CRITICAL"), ("b", "c", 12.0, "CAUTION"), ("a", "d", 45.0, "SAFE")]
    rows = [(D1, x, y, f"SAT {x}", f"SAT {y}", km, level) for a, b, km, level in pairs for x, y in ((a, b), (b, a))]
    return spark.createDataFrame(rows, CONJUNCTION), spark.createDataFrame([(D1,), (D2,)], "run_date date")


def test_alerts_name_the_counts_and_the_closest_pairs(night):
    (alert,) = summ.critical_alerts(summ.nightly_risk_digest(*night)).collect()
    assert (alert.run_date, alert.critical_count, alert.caution_count, alert.safe_count) == (D1, 4, 2, 2)
    assert alert.subject == "[CONJUNCTION ALERT] 2026-04-01: 4 critical conjunction(s)"
    assert alert.body.split("\n")[-4:] == ["  SAT a <-> SAT b : 0.5 km", "  SAT b <-> SAT a : 0.5 km", "  SAT a <-> SAT c : 7.25 km", "  SAT c <-> SAT a : 7.25 km"]


def test_distance_quantiles_of_a_night(night):
    rows = {r.run_date: (r.p10_km, r.p50_km, r.p90_km) for r in summ.distance_quantiles_approx(*night).collect()}
    assert rows == {D1: (0.5, 7.25, 45.0), D2: (None, None, None)}


def test_pair_features(spark, night):
    usable = spark.createDataFrame([(D1, "a", 50.0, 0.1, 15.0, 7000.0, 0.0, 0.0), (D1, "b", 53.5, None, 14.0, 7000.5, 0.0, 0.0)],
                                   "run_date date, satellite_number string, inclination double, eccentricity double, mean_motion double, x_km double, y_km double, z_km double")
    (r,) = scoring.pair_features(night[0].where("target_number = 'a' AND threat_number = 'b'"), usable).collect()
    speed = [(398600 * n * 2 * math.pi / 86400) ** (1 / 3) for n in (15.0, 14.0)]
    assert (r.miss_distance_km, r.inclination_delta_deg, r.altitude_band, r.target_eccentricity, r.threat_eccentricity) == (0.5, 3.5, "600-800", 0.1, None)
    assert r.relative_velocity_kms == pytest.approx(speed[0] - speed[1])


def _document(day, objects):
    return {day: [(i, f"Rock {i}", risky, ((10.0, 20.0),), [(day, ("1000",), (km,), "Earth")] if km else []) for i, risky, km in objects]}


L1 = "1 00005U 58002B   00179.78495062  .00000023  00000-0  28098-4 0  4753"
L2 = "2 00005  34.2682 348.7242 1859667 331.7664  19.3264 10.82419157413667"


def test_ingest_counts_per_feed_and_day(spark, tmp_path):
    rows = {"catalog_text": [(1, D1, dt.datetime(2026, 4, 1), "m", f"A\n{L1}\n{L2}\nB\n{L1}\n{L2}")], "tle_records": [("A", "00005", "U", L1, L2, "", "", "", D2)],
            "neo_feed": [(1, D1, "", "", _document("2026-04-01", [("1", True, "100")]))], "xray_feed": [("2026-04-01T00:00:00Z", 16, 1e-6, "x", "short", D1)] * 3}
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = {(r.feed, r.fetched_date): r.record_count for r in feeds.ingest_counts(spark, str(tmp_path)).collect()}
    assert found == {("catalogue", D1): 2, ("bronze_satellites", D2): 1, ("asteroids", D1): 1, ("weather", D1): 3}


def test_risk_model_ranks_held_out_labels(spark, sf001):
    summary = risk_model_train(spark, sf001).first()
    assert summary.held_out_labels > 100 and summary.held_out_auc >= 0.8
    scores = risk_model_scores(spark, sf001).where("run_date = '2026-04-14'").collect()
    by_pair = {(r.target_number, r.threat_number): r.pc for r in scores}
    assert scores and all(0 <= pc <= 1 and by_pair[b, a] == pc for (a, b), pc in by_pair.items())


def test_crowding_of_shells_looks_no_position_up_again(spark, close_objects):
    rates = screening.band_conjunction_rate(spark, close_objects)
    assert sorted((r.run_date.day, r.altitude_band, r.satellite_count, r.conjunction_count, r.objects_in_conjunction) for r in rates.collect()) == [
        (day, *shell) for day in (1, 2) for shell in (("1400-1600", 1, 0, 0), ("600-800", 3, 6, 3))]
    assert rates._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 3       # the current rows for the density, and for both sides of the screen
