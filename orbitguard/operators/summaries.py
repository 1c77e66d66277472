"""Gold summaries over the conjunction fact table.

Every summary groups by run_date (so one job serves many nights) and is a
hash aggregate with map-side combine. Per-day top-k uses
``row_number() <= k`` over a day window, which Spark plans as a partial
WindowGroupLimit before the shuffle: each map task forwards at most k rows per
day, so a day with billions of pairs never lands whole in one task.

Summaries that must show a row for every run date (also nights without a
pair) start from the distinct run dates of the positions, one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitguard.functions.classify import NO_DISTANCE
from orbitguard.functions.geometry import altitude_band, altitude_km, shell_index, shell_label
from orbitguard.operators.screening import unique_pairs


def run_dates(positions: DataFrame) -> DataFrame:
    """Distinct run dates of the positions: one row per night, a calendar-sized table."""
    return positions.select("run_date").distinct()


def _level_counts() -> list[Column]:
    lvl = F.col("risk_level")
    return [F.count_if(lvl == "CRITICAL").alias("critical_count"),
            F.count_if(lvl == "CAUTION").alias("caution_count"),
            F.count_if(lvl == "SAFE").alias("safe_count")]


def _per_day(days: DataFrame, stats: DataFrame, zero_cols: list[str]) -> DataFrame:
    """Left-join per-day stats to every run date; missing counts become 0."""
    out = days.join(stats, "run_date", "left")
    for c in zero_cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out


def risk_summary(conjunctions: DataFrame, days: DataFrame) -> DataFrame:
    stats = (conjunctions.groupBy("run_date")
             .agg(F.count(F.lit(1)).alias("total_conjunctions"), *_level_counts(),
                  F.min("distance_km").alias("closest_km"),
                  F.avg("distance_km").alias("avg_distance_km")))
    counts = ["total_conjunctions", "critical_count", "caution_count", "safe_count"]
    return _per_day(days, stats, counts).select(
        "run_date", *counts, "closest_km", "avg_distance_km")


def conjunction_trends(conjunctions: DataFrame, days: DataFrame) -> DataFrame:
    stats = (conjunctions.groupBy("run_date")
             .agg(F.count(F.lit(1)).alias("conjunction_count"), *_level_counts(),
                  F.min("distance_km").alias("closest_km")))
    counts = ["conjunction_count", "critical_count", "caution_count", "safe_count"]
    return _per_day(days, stats, counts).select("run_date", *counts, "closest_km")


def orbital_density(usable: DataFrame, width_km: int = 200) -> DataFrame:
    """Objects per altitude shell of ``width_km``; usable current rows, one per object."""
    idx = shell_index(altitude_km(F.col("x_km"), F.col("y_km"), F.col("z_km")), width_km)
    return (usable.select("run_date", "satellite_number", idx.alias("band_index"))
            .groupBy("run_date", "band_index")
            .agg(F.count_distinct("satellite_number").alias("satellite_count"))
            .select("run_date", shell_label(F.col("band_index"), width_km).alias("altitude_band"),
                    "satellite_count", "band_index"))


def distance_distribution(conjunctions: DataFrame, width_km: float = 10.0) -> DataFrame:
    """Histogram of distances in buckets ``[w*i, w*(i+1))``, each with its risk level."""
    idx = F.floor(F.col("distance_km") / F.lit(float(width_km)))
    w = int(width_km)
    label = F.concat((F.col("b") * w).cast("string"), F.lit("-"), ((F.col("b") + 1) * w).cast("string"))
    level = (F.when(F.col("b") == 0, "CRITICAL").when(F.col("b") <= 2, "CAUTION").otherwise("SAFE"))
    return (conjunctions.select("run_date", idx.alias("b"))
            .groupBy("run_date", "b").agg(F.count(F.lit(1)).alias("pair_count"))
            .select("run_date", label.alias("distance_bucket"), "pair_count",
                    level.alias("risk_level"), F.col("b").alias("bucket_index")))


def most_dangerous_satellites(conjunctions: DataFrame, k: int = 100) -> DataFrame:
    """Per day, the k objects with the most conjunctions (ties by number)."""
    per_object = (conjunctions.groupBy("run_date", "target_number")
                  .agg(F.count(F.lit(1)).alias("conjunction_count"),
                       F.min("distance_km").alias("closest_approach_km"),
                       F.count_if(F.col("risk_level") == "CRITICAL").alias("critical_events"),
                       F.min("target_sat").alias("satellite")))
    w = Window.partitionBy("run_date").orderBy(F.col("conjunction_count").desc(),
                                               F.col("target_number").asc())
    return (per_object.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("run_date", F.col("target_number").alias("satellite_number"), "satellite",
                    "conjunction_count", "closest_approach_km", "critical_events", "rank"))


def ranked_critical(conjunctions: DataFrame, k: int) -> DataFrame:
    """Per day, the k closest CRITICAL conjunctions, ties by target then threat number."""
    w = Window.partitionBy("run_date").orderBy("distance_km", "target_number", "threat_number")
    return (conjunctions.where(F.col("risk_level") == "CRITICAL")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


def top_critical_pairs(conjunctions: DataFrame, k: int = 5) -> DataFrame:
    return ranked_critical(conjunctions, k).select(
        "run_date", "rank", "target_number", "threat_number", "target_sat", "threat_sat",
        "distance_km")


def nightly_risk_digest(conjunctions: DataFrame, days: DataFrame, k: int = 5) -> DataFrame:
    """One digest row per night: level counts, closest critical distance, top pairs."""
    stats = conjunctions.groupBy("run_date").agg(
        *_level_counts(), F.min(F.when(F.col("risk_level") == "CRITICAL", F.col("distance_km"))).alias("closest_critical"))
    top = (ranked_critical(conjunctions, k)
           .groupBy("run_date")
           .agg(F.array_sort(F.collect_list(F.struct(
               "rank", F.col("target_sat").alias("target"), F.col("threat_sat").alias("threat"),
               "distance_km"))).alias("ranked")))
    pair_type = "array<struct<target:string,threat:string,distance_km:double>>"
    top_pairs = F.transform(F.col("ranked"), lambda e: F.struct(
        e["target"].alias("target"), e["threat"].alias("threat"), e["distance_km"].alias("distance_km")))
    counts = ["critical_count", "caution_count", "safe_count"]
    return (_per_day(days, stats, counts)
            .join(top, "run_date", "left")
            .select("run_date", *counts,
                    F.coalesce(F.round(F.col("closest_critical"), 4), F.lit(NO_DISTANCE)).alias("distance_km"),
                    F.coalesce(top_pairs, F.array().cast(pair_type)).alias("top_pairs"),
                    (F.col("critical_count") > 0).alias("alert_fired")))


def critical_alerts(digest: DataFrame) -> DataFrame:
    """Outbox rows for nights with at least one CRITICAL pair."""
    pair_lines = F.transform(F.col("top_pairs"), lambda e: F.format_string(
        "  %s <-> %s : %s km", e["target"], e["threat"], e["distance_km"].cast("string")))
    subject = F.format_string("[CONJUNCTION ALERT] %s: %d critical conjunction(s)",
                              F.col("run_date").cast("string"), F.col("critical_count"))
    body = F.concat_ws(
        "\n",
        F.format_string("Conjunction screening for run date %s", F.col("run_date").cast("string")),
        F.format_string("Critical: %d", F.col("critical_count")),
        F.format_string("Caution: %d", F.col("caution_count")),
        F.format_string("Safe: %d", F.col("safe_count")),
        F.lit("Closest critical pairs:"),
        F.array_join(pair_lines, "\n"))
    return (digest.where(F.col("critical_count") > 0)
            .select("run_date", "critical_count", "caution_count", "safe_count", "top_pairs",
                    subject.alias("subject"), body.alias("body")))


def distance_quantiles_approx(conjunctions: DataFrame, days: DataFrame,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th/50th/90th percentile distance per night (GK sketch, mergeable)."""
    q = (conjunctions.groupBy("run_date")
         .agg(F.percentile_approx("distance_km", [0.1, 0.5, 0.9], accuracy).alias("q")))
    return (days.join(q, "run_date", "left")
            .select("run_date", F.col("q")[0].alias("p10_km"), F.col("q")[1].alias("p50_km"),
                    F.col("q")[2].alias("p90_km")))


def object_conjunction_history(conjunctions: DataFrame) -> DataFrame:
    """Per object, its conjunction record over all nights.

    The name is the target_sat of the object's latest night (smallest if that
    night shows several), taken with ``min(struct(-day, name))`` in the same
    aggregate instead of a second pass.
    """
    per_day = (conjunctions.groupBy("target_number", "run_date")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col("risk_level") == "CRITICAL").alias("crit"),
                    F.min("distance_km").alias("closest"),
                    F.min("target_sat").alias("name")))
    return (per_day.groupBy("target_number")
            .agg(F.min(F.struct((-F.unix_date(F.col("run_date"))).alias("d"),
                                F.col("name").alias("n")))["n"].alias("satellite_name"),
                 F.count(F.lit(1)).alias("days_involved"),
                 F.sum("n").cast("bigint").alias("total_conjunctions"),
                 F.sum("crit").cast("bigint").alias("critical_events"),
                 F.min("closest").alias("closest_km"),
                 F.min("run_date").alias("first_run_date"),
                 F.max("run_date").alias("last_run_date"))
            .withColumnRenamed("target_number", "satellite_number")
            .select("satellite_number", "satellite_name", "days_involved", "total_conjunctions",
                    "critical_events", "closest_km", "first_run_date", "last_run_date"))


def persistent_pairs(conjunctions: DataFrame, min_days: int = 3) -> DataFrame:
    """Unordered pairs in conjunction on at least ``min_days`` nights."""
    return (unique_pairs(conjunctions)
            .groupBy(F.col("target_number").alias("number_a"), F.col("threat_number").alias("number_b"))
            .agg(F.count_distinct("run_date").alias("days_count"),
                 F.min("run_date").alias("first_run_date"),
                 F.max("run_date").alias("last_run_date"),
                 F.min("distance_km").alias("min_distance_km"),
                 F.max("distance_km").alias("max_distance_km"))
            .where(F.col("days_count") >= min_days))


def conjunction_churn(conjunctions: DataFrame, days: DataFrame) -> DataFrame:
    """New, persisting and ended unordered pairs between consecutive run dates.

    Each pair counts for its own night and for the next one (a lookup in the
    small table of nights); one aggregate by night and pair tells in which of
    the two it was, without a join of the pairs with themselves.
    """
    nxt = days.withColumn("next_date", F.lead("run_date").over(Window.orderBy("run_date")))
    pairs = unique_pairs(conjunctions).select("run_date", "target_number", "threat_number").join(F.broadcast(nxt), "run_date")
    nights = F.array(F.struct(F.col("run_date"), F.lit(True).alias("is"), F.lit(None).cast("boolean").alias("was")),
                     F.struct(F.col("next_date").alias("run_date"), F.lit(None).cast("boolean").alias("is"), F.lit(True).alias("was")))
    both = (pairs.select("target_number", "threat_number", F.explode(nights).alias("n")).where(F.col("n.run_date").isNotNull())
            .groupBy(F.col("n.run_date").alias("run_date"), "target_number", "threat_number").agg(F.max("n.is").alias("is"), F.max("n.was").alias("was")))
    stats = (both.groupBy("run_date")
             .agg(F.count_if(F.col("is") & F.col("was").isNull()).alias("new_pairs"),
                  F.count_if(F.col("is") & F.col("was")).alias("persisting_pairs"),
                  F.count_if(F.col("is").isNull() & F.col("was")).alias("ended_pairs")))
    counts = ["new_pairs", "persisting_pairs", "ended_pairs"]
    return _per_day(days, stats, counts).select("run_date", *counts)


def band_conjunction_rate(density: DataFrame, conjunctions: DataFrame, width_km: int = 200) -> DataFrame:
    """Per night and altitude shell: objects next to conjunction activity.

    The conjunctions must hold their target's position, which a screen that
    carries x_km, y_km and z_km adds; so no position is looked up again.
    """
    band = altitude_band(*[F.col(f"target_{c}_km") for c in "xyz"], width_km)
    per_target = (conjunctions.groupBy("run_date", "target_number", band.alias("altitude_band"))
                  .agg(F.count(F.lit(1)).alias("n")))
    activity = (per_target.groupBy("run_date", "altitude_band")
                .agg(F.sum("n").cast("bigint").alias("conjunction_count"),
                     F.count(F.lit(1)).alias("objects_in_conjunction")))
    return (density.select("run_date", "altitude_band", "satellite_count")
            .join(activity, ["run_date", "altitude_band"], "left")
            .select("run_date", "altitude_band", "satellite_count",
                    F.coalesce("conjunction_count", F.lit(0)).cast("bigint").alias("conjunction_count"),
                    F.coalesce("objects_in_conjunction", F.lit(0)).cast("bigint")
                    .alias("objects_in_conjunction"),
                    (F.coalesce("conjunction_count", F.lit(0)) / F.col("satellite_count"))
                    .cast("double").alias("conjunctions_per_object")))
