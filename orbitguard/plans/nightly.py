"""The nightly flow and the trend-history maintenance job.

Both keep their tables in the shared work folder. Every stage reads its input
back from the table the previous stage wrote, which cuts lineage and lets a
lost executor recompute only the current stage; a rerun replaces its night.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitguard.operators import catalog as cat
from orbitguard.operators import forecast as fc
from orbitguard.operators import neo
from orbitguard.operators import positions as pos
from orbitguard.operators import screening as scr
from orbitguard.operators import summaries as summ
from orbitguard.operators import xray
from orbitguard.plans.forecast import keep_candidates, keep_forecasts, keep_recommendations
from orbitguard.plans.screening import calendar, keep_conjunctions
from orbitguard.session import ensure_utc
from orbitguard.sources.store import TableStore, days_of
from orbitguard.sources.tables import read_readings, read_table

log = logging.getLogger(__name__)


def trend_history_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the history night by night, then rerun the latest and earliest night.

    Each night is its own write, so a stop between nights loses nothing and a
    rerun doubles nothing. The list of nights is the calendar of run dates.
    """
    ensure_utc(spark)
    positions, store = read_table(spark, tables_dir, "sat_positions"), TableStore(spark, tables_dir)
    days = days_of(positions)
    for day in days + days[-1:] + days[:1]:
        night = positions.where(F.col("run_date") == F.lit(day))
        store.replace("trend_history", summ.conjunction_trends(scr.conjunction_screen(night), calendar(spark, [day])), [day])
    return store.read("trend_history") if days else summ.conjunction_trends(scr.conjunction_screen(positions), calendar(spark, days))


def keep_screening(store: TableStore, positions: DataFrame, days: list[dt.date]) -> dict[str, DataFrame]:
    """Replace the nights ``days`` in every table that derives from positions; returns the rows as written, by table."""
    for row in pos.quality_counts(positions).orderBy("run_date").toLocalIterator():
        log.info("%s: %d good positions, %d quarantined", row.run_date, row.good_count, row.quarantined_count)

    def keep(name: str, rows: DataFrame) -> DataFrame:
        return store.replace(name, rows, days)

    nights = calendar(store.spark, days)
    conj = keep_conjunctions(store, positions, days)
    candidates = keep_candidates(store, conj, days)
    digest = keep("risk_digest", summ.nightly_risk_digest(conj, nights))
    return {
        "positions": keep("positions", pos.valid_positions(positions)),
        "position_quarantine": keep("position_quarantine", pos.position_quarantine(positions)),
        "conjunctions": conj,
        "risk_summary": keep("risk_summary", summ.risk_summary(conj, nights)),
        "orbital_density": keep("orbital_density", summ.orbital_density(pos.usable_positions(positions)).drop("band_index")),
        "distance_distribution": keep("distance_distribution", summ.distance_distribution(conj).drop("bucket_index")),
        "most_dangerous_satellites": keep("most_dangerous_satellites", summ.most_dangerous_satellites(conj)),
        "conjunction_trends": keep("conjunction_trends", summ.conjunction_trends(conj, nights)),
        "risk_digest": digest,
        "alert_outbox": keep("alert_outbox", summ.critical_alerts(digest)),
        "avoidance": keep_forecasts(store, candidates, pos.usable_positions(positions, fc.pair_objects(candidates)), days),
    }


# Reports name these tables by the job that makes them.
REPORTED = {"positions": "valid_positions", "conjunctions": "conjunction_screen", "risk_digest": "nightly_risk_digest",
            "alert_outbox": "critical_alerts", "avoidance": "avoidance_forecast"}


def history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the stored tables for all nights, then the earliest and the latest night once more.

    Returns what storage then holds: table_name, run_date, row_count (0 for a
    night without rows). Nights processed twice, in one run or in two, count once.
    """
    ensure_utc(spark)
    positions, store = read_table(spark, tables_dir, "sat_positions"), TableStore(spark, tables_dir)
    days = days_of(positions)
    written = keep_screening(store, positions, days)
    ends = sorted({*days[:1], *days[-1:]})
    keep_screening(store, positions.where(F.col("run_date").isin(ends)), ends)
    counts = [calendar(spark, days).join(store.read(name).groupBy("run_date").agg(F.count(F.lit(1)).alias("n")), "run_date", "left")
              .select(F.lit(REPORTED.get(name, name)).alias("table_name"), "run_date", F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count"))
              for name in written]
    return reduce(DataFrame.unionByName, counts)


def nightly_run(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The whole flow for one night, the latest by default; returns one row per table with the night's row count.

    Land the catalogue text, NEO and X-ray feeds; split and screen the night's
    positions; refresh summaries, digest, alert outbox and forecasts; merge the
    forecast into the recommendation store. Running a night again replaces it.
    """
    ensure_utc(spark)
    landed = read_table(spark, tables_dir, "sat_positions")
    if run_date is None:
        run_date = landed.agg(F.max("run_date")).first()[0]
    day, store = F.lit(run_date).cast("date"), TableStore(spark, tables_dir)
    dates = [run_date] if run_date else []
    written: dict[str, DataFrame] = {}

    def keep(name: str, rows: DataFrame) -> DataFrame:
        written[name] = store.replace(name, rows, dates, "fetched_date" if "fetched_date" in rows.columns else "run_date")
        return written[name]

    def feed(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name).where(F.col("fetched_date") == day)

    keep("catalogue", cat.catalog_extract(feed("catalog_text")))
    keep("asteroids", neo.neo_extract(feed("neo_feed")))
    readings = read_readings(spark, tables_dir).where(F.col("fetched_date") == day)
    keep("weather_readings", xray.weather_envelope(readings))
    keep("weather", xray.xray_extract(readings))

    night = landed.where(F.col("run_date") == day)
    written |= keep_screening(store, night, dates)
    candidates = store.read("forecast_candidates").where(F.col("run_date") == day)
    keep("trajectories", fc.trajectory_72h(candidates, pos.usable_positions(night, fc.pair_objects(candidates))))
    merged = keep_recommendations(store, read_table(spark, tables_dir, "recommendation_store"), written["avoidance"])
    written["recommendations"] = merged.where(F.col("run_date") == day)

    counts = [rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), day.alias("run_date"), "rows")
              for name, rows in written.items()]
    return reduce(DataFrame.unionByName, counts)
