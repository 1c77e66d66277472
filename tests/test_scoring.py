"""Risk model jobs screen once, and features made from a screen that carries elements equal looked-up ones."""

from __future__ import annotations

import datetime as dt

import pytest

from orbitguard.operators import positions as pos
from orbitguard.operators import scoring as sc
from orbitguard.operators.screening import conjunction_screen
from orbitguard.plans import scoring
from orbitguard.sources.tables import SCHEMAS, read_table


@pytest.fixture
def tables(spark, tmp_path):
    """Three objects that meet on two nights, and a label for one pair on the first; made up for the test."""
    rows = [(n, n, "U", 50.0 + k, None if n == "c" else 0.1, 15.0 + k, 7000.0 + k, 0.0, 0.0, day, dt.datetime(2026, day.month, day.day, 1))
            for day in (dt.date(2026, 3, 30), dt.date(2026, 4, 2)) for k, n in enumerate("abc")]
    spark.createDataFrame(rows, SCHEMAS["sat_positions"]).write.parquet(str(tmp_path / "sat_positions.parquet"))
    labels = [(1, dt.date(2026, 3, 30), "b", "a", 1, dt.datetime(2026, 3, 31), "r")]
    spark.createDataFrame(labels, SCHEMAS["pair_labels"]).write.parquet(str(tmp_path / "pair_labels.parquet"))
    return str(tmp_path)


class Stop(Exception):
    pass


@pytest.mark.parametrize("job", [scoring.risk_model_scores, scoring.risk_model_train])
def test_training_reads_stored_features(spark, tables, monkeypatch, job):
    given = []

    def train(rows):
        given.append(rows)
        raise Stop

    monkeypatch.setattr(sc, "train_risk_model", train)
    with pytest.raises(Stop):
        job(spark, tables)
    assert [(r.target_number, r.threat_number, r.outcome) for r in given[0].collect()] == [("a", "b", 1)]
    assert not [f for f in given[0].inputFiles() if "sat_positions" in f]


def test_training_screens_only_labelled_objects(spark, tables, monkeypatch):
    given = []

    def join(features, labels):
        given.append(features)
        raise Stop

    monkeypatch.setattr(sc, "labelled_features", join)
    with pytest.raises(Stop):
        scoring.risk_model_train(spark, tables)
    assert sorted((r.run_date.day, r.target_number, r.threat_number) for r in given[0].collect()) == [(30, "a", "b"), (30, "b", "a")]


def test_carried_elements_equal_those_looked_up(spark, tables):
    positions = read_table(spark, tables, "sat_positions")
    looked_up = sc.pair_features(conjunction_screen(positions), pos.usable_positions(positions)).drop("target_altitude_km")
    features = scoring.pair_features(spark, tables)
    assert features.columns == looked_up.columns
    assert sorted(map(repr, features.collect())) == sorted(map(repr, looked_up.collect())) and features.count() == 12
    joins = features._jdf.queryExecution().optimizedPlan().toString().count("Join Inner")
    assert joins == 1
