"""Jobs over the propagated positions: the silver split, the conjunction
screen and the gold summaries. Each job takes the session and the folder
that holds the landed tables and returns a DataFrame.

A job stores its own result, by day. What it is made from is planned with it
and not stored, so that each job reads the positions and writes one table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orbitguard.operators import clusters
from orbitguard.operators import positions as pos
from orbitguard.operators import screening as scr
from orbitguard.operators import summaries as summ
from orbitguard.session import ensure_utc
from orbitguard.sources.store import TableStore, days_of
from orbitguard.sources.tables import read_table


def positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "sat_positions")


def keep_conjunctions(store: TableStore, positions: DataFrame, days: list[dt.date]) -> DataFrame:
    """Screen the positions and replace their nights in the conjunction table, closest pairs first."""
    return store.replace("conjunctions", scr.conjunction_screen(positions), days, order=("distance_km", "target_number", "threat_number"))


def calendar(spark: SparkSession, days: list[dt.date]) -> DataFrame:
    """One row (run_date) per day."""
    return spark.createDataFrame([(d,) for d in days], "run_date date")


def screened(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(conjunctions, positions) of all nights."""
    p = positions(spark, tables_dir)
    return scr.conjunction_screen(p), p


def _kept(spark: SparkSession, tables_dir: str, name: str, summary: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Store what ``summary`` makes of the conjunctions and the calendar of nights."""
    conj, p = screened(spark, tables_dir)
    days = days_of(p)
    return TableStore(spark, tables_dir).replace(name, summary(conj, calendar(spark, days)), days)


def positions_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos.positions_current(positions(spark, tables_dir))


def valid_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = positions(spark, tables_dir)
    return TableStore(spark, tables_dir).replace("positions", pos.valid_positions(p), days_of(p))


def position_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = positions(spark, tables_dir)
    return TableStore(spark, tables_dir).replace("position_quarantine", pos.position_quarantine(p), days_of(p))


def quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos.quality_counts(positions(spark, tables_dir))


def late_recomputations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos.late_recomputations(positions(spark, tables_dir))


def name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos.name_collisions(positions(spark, tables_dir))


def distinct_objects_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos.distinct_objects_approx(positions(spark, tables_dir))


def conjunction_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = positions(spark, tables_dir)
    return keep_conjunctions(TableStore(spark, tables_dir), p, days_of(p))


def conjunction_pairs_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scr.unique_pairs(screened(spark, tables_dir)[0])


def risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kept(spark, tables_dir, "risk_summary", summ.risk_summary)


def conjunction_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kept(spark, tables_dir, "conjunction_trends", summ.conjunction_trends)


def orbital_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = positions(spark, tables_dir)
    density = summ.orbital_density(pos.usable_positions(p)).drop("band_index")
    return TableStore(spark, tables_dir).replace("orbital_density", density, days_of(p))


def distance_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kept(spark, tables_dir, "distance_distribution", lambda conj, _: summ.distance_distribution(conj).drop("bucket_index"))


def most_dangerous_satellites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kept(spark, tables_dir, "most_dangerous_satellites", lambda conj, _: summ.most_dangerous_satellites(conj))


def top_critical_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.top_critical_pairs(screened(spark, tables_dir)[0])


def nightly_risk_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kept(spark, tables_dir, "risk_digest", summ.nightly_risk_digest)


def critical_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    digest = nightly_risk_digest(spark, tables_dir)
    return TableStore(spark, tables_dir).replace("alert_outbox", summ.critical_alerts(digest), days_of(digest))


def distance_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    conj, p = screened(spark, tables_dir)
    return summ.distance_quantiles_approx(conj, summ.run_dates(p))


def object_conjunction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.object_conjunction_history(screened(spark, tables_dir)[0])


def conjunction_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters.conjunction_clusters(screened(spark, tables_dir)[0])


def persistent_pairs(spark: SparkSession, tables_dir: str, min_days: int = 3) -> DataFrame:
    return summ.persistent_pairs(screened(spark, tables_dir)[0], min_days)


def conjunction_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    conj, p = screened(spark, tables_dir)
    return summ.conjunction_churn(conj, summ.run_dates(p))


def band_conjunction_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = positions(spark, tables_dir)
    density = summ.orbital_density(pos.usable_positions(p))
    return summ.band_conjunction_rate(density, scr.conjunction_screen(p, carried=("x_km", "y_km", "z_km")))


def collision_probability(spark: SparkSession, tables_dir: str, sigma_km: float = 1.0) -> DataFrame:
    from orbitguard.operators.scoring import collision_probability as pc
    return pc(screened(spark, tables_dir)[0], sigma_km)
