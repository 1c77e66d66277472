"""Scoring jobs: pair features, Gaussian probability and the learned risk model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitguard.operators import scoring as sc
from orbitguard.operators.positions import usable_positions
from orbitguard.operators.screening import conjunction_screen, screen_points
from orbitguard.plans.screening import positions, screened
from orbitguard.session import new_run_dir
from orbitguard.sources.tables import read_table

# Labels of run dates before this day train the model; later days are scored.
TRAIN_CUTOFF = dt.date(2026, 4, 1)


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.pair_features(conjunction_screen(positions(spark, tables_dir), carried=sc.ELEMENTS))


def pair_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir).drop("target_altitude_km")


def probability_calibration(spark: SparkSession, tables_dir: str, sigma_km: float = 1.0) -> DataFrame:
    """How often pairs in each range of the Gaussian collision probability were confirmed as high-risk."""
    conj, _ = screened(spark, tables_dir)
    return sc.probability_calibration(sc.collision_probability(conj, sigma_km), read_table(spark, tables_dir, "pair_labels"))


def _features_among_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of the conjunctions between objects that a label of the night names: no other pair can have a label."""
    landed = positions(spark, tables_dir)
    named = landed.join(sc.labelled_objects(read_table(spark, tables_dir, "pair_labels")), ["satellite_number", "run_date"], "left_semi")
    return sc.pair_features(screen_points(usable_positions(named), counted=landed, carried=sc.ELEMENTS))


def _labelled(spark: SparkSession, tables_dir: str, features: DataFrame) -> DataFrame:
    """Features of the labelled pairs, stored: training and evaluation read them many times, and each time would screen again."""
    rows, path = sc.labelled_features(features, read_table(spark, tables_dir, "pair_labels")), new_run_dir(spark, "labelled_pairs")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def risk_model_train(spark: SparkSession, tables_dir: str, cutoff: dt.date = TRAIN_CUTOFF) -> DataFrame:
    """Train on labels before the cutoff; report the training summary as one row."""
    labelled = _labelled(spark, tables_dir, _features_among_labelled(spark, tables_dir))
    train, held_out = labelled.where(F.col("run_date") < F.lit(cutoff)), labelled.where(F.col("run_date") >= F.lit(cutoff))
    model = sc.train_risk_model(train)
    scored = sc.score_pairs(model, held_out.drop("outcome")).join(
        held_out.select("run_date", "target_number", "threat_number", "outcome"),
        ["run_date", "target_number", "threat_number"])
    auc = sc.roc_auc(scored)
    n_train = train.count()
    n_held = held_out.count()
    return spark.createDataFrame(
        [(str(cutoff), n_train, n_held, float(auc), model.getNumTrees)],
        "train_cutoff string, train_labels long, held_out_labels long, held_out_auc double, "
        "trees int").withColumn("train_cutoff", F.col("train_cutoff").cast("date"))


def risk_model_scores(spark: SparkSession, tables_dir: str, cutoff: dt.date = TRAIN_CUTOFF) -> DataFrame:
    """Learned probability for every conjunction on or after the cutoff."""
    feats = _features(spark, tables_dir)
    model = sc.train_risk_model(_labelled(spark, tables_dir, feats.where(F.col("run_date") < F.lit(cutoff))))
    return sc.score_pairs(model, feats.where(F.col("run_date") >= F.lit(cutoff)))
