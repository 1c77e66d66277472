"""Read routes: each dashboard route as a DataFrame over the latest run date.

The latest date is the greatest run_date that has a conjunction. Routes screen
the newest night and step back only while a night has none, so they read one
night of the positions, and they write nothing. ``recent_trends`` alone reads
as many nights as it lists.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbitguard.functions.classify import NO_DISTANCE
from orbitguard.operators import forecast as fc
from orbitguard.operators import positions as pos
from orbitguard.operators import screening as scr
from orbitguard.operators import summaries as summ
from orbitguard.plans.screening import calendar, positions
from orbitguard.sources.store import days_of, upsert_by_key
from orbitguard.sources.tables import read_table


class Night(NamedTuple):
    positions: DataFrame
    conjunctions: DataFrame
    days: DataFrame          # its run_date, or no row if no night has a conjunction


def latest_night(spark: SparkSession, tables_dir: str) -> Night:
    """The newest night with a conjunction."""
    landed = earlier = positions(spark, tables_dir)
    while (day := earlier.agg(F.max("run_date")).first()[0]) is not None:
        night = landed.where(F.col("run_date") == F.lit(day))
        found = scr.conjunction_screen(night)
        if not found.isEmpty():
            return Night(night, found, calendar(spark, [day]))
        earlier = landed.where(F.col("run_date") < F.lit(day))
    none = landed.where(F.lit(False))
    return Night(none, scr.conjunction_screen(none), calendar(spark, []))


def _ranked(df: DataFrame, order: list, k: int | None = None) -> DataFrame:
    """Number rows from 1 in a total order; keep the first k.

    The input is already limited to one day; ``orderBy(...).limit(k)`` is a
    distributed top-k (TakeOrderedAndProject), and the final ranking runs on
    those k rows only.
    """
    if k is not None:
        df = df.orderBy(*order).limit(k)
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def latest_run_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_night(spark, tables_dir).days.withColumnRenamed("run_date", "latest_run_date")


def closest_conjunctions(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    night = latest_night(spark, tables_dir)
    out = _ranked(night.conjunctions, [F.col("distance_km"), F.col("target_number"), F.col("threat_number")], k)
    return out.select("rank", "run_date", "target_number", "threat_number", "target_sat",
                      "threat_sat", "distance_km", "risk_level")


def density_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    dens = summ.orbital_density(pos.usable_positions(latest_night(spark, tables_dir).positions))
    out = _ranked(dens, [F.col("satellite_count").desc(), F.col("band_index").asc()])
    return out.select("rank", "altitude_band", "satellite_count")


def distribution_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    dist = summ.distance_distribution(latest_night(spark, tables_dir).conjunctions)
    out = _ranked(dist, [F.col("pair_count").desc(), F.col("bucket_index").asc()])
    return out.select("rank", "distance_bucket", "pair_count", "risk_level")


def dangerous_top(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    top100 = summ.most_dangerous_satellites(latest_night(spark, tables_dir).conjunctions).drop("rank")
    out = _ranked(top100, [F.col("critical_events").desc(), F.col("conjunction_count").desc(),
                           F.col("satellite_number").asc()], k)
    return out.select("rank", "satellite_number", "satellite", "conjunction_count",
                      "closest_approach_km", "critical_events")


def recent_trends(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    landed = positions(spark, tables_dir)
    days = days_of(landed)[-k:]
    recent = landed.where(F.col("run_date").isin(days))
    out = _ranked(summ.conjunction_trends(scr.conjunction_screen(recent), calendar(spark, days)), [F.col("run_date").desc()], k)
    return out.select("rank", "run_date", "conjunction_count", "critical_count",
                      "caution_count", "safe_count", "closest_km")


def latest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    night = latest_night(spark, tables_dir)
    return summ.risk_summary(night.conjunctions, night.days)


def top_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The night's forecast merged with what the recommendation store holds of that night."""
    night = latest_night(spark, tables_dir)
    made = fc.avoidance_forecast(fc.forecast_candidates(night.conjunctions), pos.usable_positions(night.positions))
    stored = read_table(spark, tables_dir, "recommendation_store").join(F.broadcast(night.days), "run_date", "left_semi")
    order = [F.coalesce(F.col("closest_km"), F.lit(NO_DISTANCE)), F.col("target_number"), F.col("threat_number")]
    out = _ranked(upsert_by_key(stored, fc.recommendation_rows(made), ["item_key"]), order, k)
    return out.select("rank", "run_date", "target_number", "threat_number", "target_sat",
                      "threat_sat", "recommendation", "maneuver_hour", "closest_km")
