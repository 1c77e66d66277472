"""Risk scoring: model features per conjunction, a Gaussian miss-distance
probability, and a gradient-boosted classifier trained on analyst labels."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitguard.functions.geometry import MU_KM3_S2, altitude_band

FEATURES = ["miss_distance_km", "relative_velocity_kms", "inclination_delta_deg",
            "target_eccentricity", "threat_eccentricity", "target_altitude_km"]
ELEMENTS = ("inclination", "eccentricity", "mean_motion", "x_km", "y_km", "z_km")     # of both objects, from which features are made


def circular_speed(mean_motion_rev_day: F.Column) -> F.Column:
    """cbrt(mu * n) km/s, with n the mean motion in rad/s."""
    n = mean_motion_rev_day * F.lit(2.0 * math.pi / 86400.0)
    return F.cbrt(F.lit(MU_KM3_S2) * n)


def _with_elements(conjunctions: DataFrame, usable: DataFrame) -> DataFrame:
    """Look up ELEMENTS of both objects by run_date and number."""
    for end in ("target", "threat"):
        found = usable.select("run_date", F.col("satellite_number").alias(f"{end}_number"), *[F.col(c).alias(f"{end}_{c}") for c in ELEMENTS])
        conjunctions = conjunctions.join(found, ["run_date", f"{end}_number"], "left")
    return conjunctions


def pair_features(conjunctions: DataFrame, usable: DataFrame | None = None, width_km: int = 200) -> DataFrame:
    """Features of every conjunction from both objects' current rows.

    Elements are looked up in ``usable``. Without it, the conjunctions must hold
    them: a screen that carries ELEMENTS saves both lookups. Elements NULL in
    the current row give NULL features and keep the row.
    """
    j = conjunctions if usable is None else _with_elements(conjunctions, usable)
    at = x, y, z = [F.col(f"target_{c}_km") for c in "xyz"]
    return j.select(
        "run_date", "target_number", "threat_number",
        F.col("distance_km").alias("miss_distance_km"),
        F.abs(circular_speed(F.col("target_mean_motion")) - circular_speed(F.col("threat_mean_motion"))).alias("relative_velocity_kms"),
        F.abs(F.col("target_inclination") - F.col("threat_inclination")).alias("inclination_delta_deg"),
        altitude_band(*at, width_km).alias("altitude_band"),
        "target_eccentricity", "threat_eccentricity",
        (F.sqrt(x * x + y * y + z * z) - 6371.0).alias("target_altitude_km"))


def collision_probability(conjunctions: DataFrame, sigma_km: float = 1.0) -> DataFrame:
    """pc = exp(-d^2 / (2 sigma^2)): 1 at distance 0, falling with distance, in [0, 1]."""
    d = F.col("distance_km")
    pc = F.exp(-(d * d) / F.lit(2.0 * sigma_km * sigma_km))
    return conjunctions.select("run_date", "target_number", "threat_number", "distance_km",
                               pc.alias("pc"))


def latest_labels(labels: DataFrame) -> DataFrame:
    """Per run date and unordered pair, the latest label (then the largest label_id)."""
    lo = F.least("target_number", "threat_number")
    hi = F.greatest("target_number", "threat_number")
    best = F.max(F.struct(F.col("labelled_at").alias("t"), F.col("label_id").alias("i"),
                          F.col("outcome").alias("outcome")))
    return (labels.groupBy("run_date", lo.alias("number_a"), hi.alias("number_b"))
            .agg(best.alias("b"))
            .select("run_date", "number_a", "number_b", F.col("b.outcome").alias("outcome")))


def probability_calibration(probabilities: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled pairs per tenth of the collision probability, and the share of them that analysts confirmed.

    Range r holds probabilities from r/10 to below (r+1)/10; the last one also
    holds 1. Labels of pairs without a conjunction are left out.
    """
    pairs = probabilities.select("run_date", F.col("target_number").alias("number_a"), F.col("threat_number").alias("number_b"), "pc")
    pc_range = sum((F.col("pc") >= F.lit(r / 10)).cast("int") for r in range(1, 10))
    return (latest_labels(labels).join(pairs, ["run_date", "number_a", "number_b"])
            .groupBy(pc_range.alias("pc_range"))
            .agg(F.count(F.lit(1)).alias("labelled_pairs"), F.count_if(F.col("outcome") == 1).alias("confirmed"),
                 F.avg("pc").alias("mean_pc"))
            .withColumn("confirmed_share", F.col("confirmed") / F.col("labelled_pairs")))


def labelled_objects(labels: DataFrame) -> DataFrame:
    """(satellite_number, run_date) of both objects of every label."""
    return labels.select(F.explode(F.array("target_number", "threat_number")).alias("satellite_number"), "run_date")


def labelled_features(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Features of the unordered pair (lower number as target) joined to its label."""
    lab = latest_labels(labels)
    f = features.where(F.col("target_number") < F.col("threat_number"))
    return f.join(lab.withColumnRenamed("number_a", "target_number")
                  .withColumnRenamed("number_b", "threat_number"),
                  ["run_date", "target_number", "threat_number"])


def _assembled(df: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    filled = df.fillna(0.0, subset=FEATURES)
    return VectorAssembler(inputCols=FEATURES, outputCol="features",
                           handleInvalid="keep").transform(filled)


def train_risk_model(train: DataFrame, seed: int = 7, max_iter: int = 40, max_depth: int = 4):
    """Gradient-boosted trees on labelled pair features (MLlib, distributed)."""
    from pyspark.ml.classification import GBTClassifier
    data = _assembled(train).withColumn("label", F.col("outcome").cast("double"))
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter,
                        maxDepth=max_depth, seed=seed)
    return gbt.fit(data)


def score_pairs(model, features: DataFrame) -> DataFrame:
    """Score each unordered pair once and copy the score to both directions."""
    from pyspark.ml.functions import vector_to_array
    lo = features.where(F.col("target_number") < F.col("threat_number"))
    scored = model.transform(_assembled(lo)).select(
        "run_date", "target_number", "threat_number",
        vector_to_array(F.col("probability"))[1].alias("pc"))
    mirrored = scored.select("run_date", F.col("threat_number").alias("target_number"),
                             F.col("target_number").alias("threat_number"), "pc")
    return scored.unionByName(mirrored)


def roc_auc(scored: DataFrame, label_col: str = "outcome", score_col: str = "pc") -> float:
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col,
                                       metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn(label_col, F.col(label_col).cast("double")))
