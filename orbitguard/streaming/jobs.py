"""Structured Streaming versions of the incremental jobs.

Each stream reads a landed table as a file stream with its declared schema and
keeps its result in tables of its own (see ``sources.store``) under a root
folder in the shared work folder. The checkpoint lies there too, so a restart
with the same root goes on where it stopped. A batch that Spark replays merges
the same rows again, which changes nothing.

* "Latest value" and "de-duplicate and count" results are streaming
  aggregations in update mode: a batch hands on the keys that it changed, and
  only their buckets are written again.
* Screening and hourly peaks depend on other rows of the same day, so a batch
  reads, recomputes and writes the days that it touches, and no others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitguard.functions.classify import flare_class, peak_flux
from orbitguard.functions.tle import decode_elements
from orbitguard.operators import neo
from orbitguard.operators import screening as scr
from orbitguard.operators.positions import has_position
from orbitguard.operators.xray import observed_readings
from orbitguard.session import ensure_utc, new_run_dir
from orbitguard.sources.store import TableStore, days_of
from orbitguard.sources.tables import SCHEMAS, stream_table


def _run(stream: DataFrame, root: str, handler: Callable[[DataFrame, int], None],
         mode: str = "append") -> None:
    q = (stream.writeStream.outputMode(mode)
         .option("checkpointLocation", f"{root}/_checkpoint")
         .foreachBatch(handler)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def _keyed(rows: DataFrame, root: str, table: str, keys: list[str]) -> DataFrame:
    """Run a streaming aggregation and keep its rows by key."""
    store = TableStore(rows.sparkSession, root)
    _run(rows, root, lambda batch, _: store.merge(table, batch, keys, keys[0]), mode="update")
    return store.read(table).select(*rows.columns) if store.has(table) else rows.sparkSession.createDataFrame([], rows.schema)


def _with_earlier(store: TableStore, table: str, rows: DataFrame, days: list, by: str) -> DataFrame:
    """The batch's rows and those that the table has of the same days."""
    return rows.unionByName(store.read(table).where(F.col(by).isin(days)).select(*rows.columns)) if store.has(table) else rows


# ---------------------------------------------------------------- latest elements

_LATEST_COLS = ["satellite_name", "classification", "raw_line_1", "raw_line_2", "inclination",
                "eccentricity", "mean_motion", "fetched_date", "epoch"]


def catalog_latest_stream(spark: SparkSession, tables_dir: str, root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Current element set per object, maintained from the bronze record stream."""
    ensure_utc(spark)
    recs = stream_table(spark, tables_dir, "tle_records", max_files_per_trigger)
    dec = decode_elements(F.col("raw_line_1"), F.col("raw_line_2"), F.col("fetched_date"))
    best = F.max(F.struct(
        F.col("fetched_date").alias("fetched_date"), dec["epoch"].alias("epoch"),
        F.col("raw_line_1").alias("raw_line_1"), F.col("raw_line_2").alias("raw_line_2"),
        *[F.col(c).alias(c) for c in ("satellite_name", "classification", "inclination",
                                       "eccentricity", "mean_motion")]))
    agg = (recs.groupBy("satellite_number").agg(best.alias("b"))
           .select("satellite_number", *[F.col(f"b.{c}").alias(c) for c in _LATEST_COLS]))
    return _keyed(agg, root, "latest_elements", ["satellite_number"])


def catalog_stream_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_latest_stream(spark, tables_dir, new_run_dir(spark, "catalog_stream_latest"))


# ---------------------------------------------------------------- asteroid approaches

def neo_dedup_stream(spark: SparkSession, tables_dir: str, root: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Unique close approaches, maintained as feed documents stream in."""
    ensure_utc(spark)
    rows = neo.neo_extract(stream_table(spark, tables_dir, "neo_feed", max_files_per_trigger))
    return _keyed(neo.neo_unique_approaches(rows), root, "approaches", ["id", "close_approach_date"])


def neo_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neo_dedup_stream(spark, tables_dir, new_run_dir(spark, "neo_stream_dedup"))


# ---------------------------------------------------------------- conjunction screen

# What screening reads; the rest of a position is not kept from batch to batch.
_SCREENED_COLS = ["satellite_number", "run_date", "computed_at", "satellite_name", "x_km", "y_km", "z_km"]


def positions_screen_stream(spark: SparkSession, tables_dir: str, root: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Conjunctions kept current as position rows (and late recomputations) arrive.

    Per batch: merge the batch into the current rows of its run dates (latest
    computed_at per number and day), then screen these dates again.
    """
    ensure_utc(spark)
    stream, store = stream_table(spark, tables_dir, "sat_positions", max_files_per_trigger), TableStore(spark, root)

    def handle(batch: DataFrame, _: int) -> None:
        days = days_of(batch)
        rows = _with_earlier(store, "current", batch.select(*_SCREENED_COLS), days, "run_date")
        fresh = store.replace("current", _latest_rows(rows), days)
        store.replace("conjunctions", scr.screen_points(fresh.where(has_position(fresh))), days)

    _run(stream, root, handle)
    none = scr.conjunction_screen(spark.createDataFrame([], SCHEMAS["sat_positions"]))
    return store.read("conjunctions").select(*none.columns) if store.has("conjunctions") else none


def _latest_rows(rows: DataFrame) -> DataFrame:
    best = F.max(F.struct(F.col("computed_at").alias("computed_at"),
                          *[F.col(c).alias(c) for c in _SCREENED_COLS[3:]]))
    return (rows.groupBy("satellite_number", "run_date").agg(best.alias("b"))
            .select(*_SCREENED_COLS[:2], *[F.col(f"b.{c}").alias(c) for c in _SCREENED_COLS[2:]]))


def positions_stream_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positions_screen_stream(spark, tables_dir, new_run_dir(spark, "positions_stream_screen"))


# ---------------------------------------------------------------- hourly flux peaks

def xray_peaks_stream(spark: SparkSession, tables_dir: str, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly peak flux over de-duplicated readings, kept current from the flux stream.

    Per batch: merge the batch into the readings of its observation days, ranked
    as in ``xray.observed_readings``, then sum up these days' hours again.
    """
    ensure_utc(spark)
    stream, store = stream_table(spark, tables_dir, "xray_feed", max_files_per_trigger), TableStore(spark, root)

    def hourly(readings: DataFrame) -> DataFrame:
        return (readings.groupBy("obs_date", F.date_trunc("hour", "instant").alias("hour_start"))
                .agg(F.count(F.lit(1)).alias("reading_count"), peak_flux(F.col("flux")).alias("peak_flux"))
                .withColumn("flare_class", flare_class(F.col("peak_flux"))))

    def handle(batch: DataFrame, _: int) -> None:
        fresh = observed_readings(batch)
        days = days_of(fresh, "obs_date")
        rows = _with_earlier(store, "readings", fresh, days, "obs_date")
        store.replace("hours", hourly(store.replace("readings", observed_readings(rows), days, "obs_date")), days, "obs_date")

    _run(stream, root, handle)
    hours = store.read("hours") if store.has("hours") else hourly(observed_readings(spark.createDataFrame([], SCHEMAS["xray_feed"])))
    return hours.select("hour_start", "reading_count", "peak_flux", "flare_class")


def xray_stream_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xray_peaks_stream(spark, tables_dir, new_run_dir(spark, "xray_stream_peaks"))
