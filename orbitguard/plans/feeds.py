"""Jobs over the landed catalogue text, bronze records, NEO and X-ray feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitguard.operators import catalog as cat
from orbitguard.operators import neo
from orbitguard.operators import positions as pos
from orbitguard.operators import xray
from orbitguard.session import ensure_utc
from orbitguard.sources.store import TableStore, days_of
from orbitguard.sources.tables import read_readings, read_table


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, name)


def catalog_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _read(spark, tables_dir, "catalog_text")
    return TableStore(spark, tables_dir).replace("catalogue", cat.catalog_extract(docs), days_of(docs, "fetched_date"), "fetched_date")


def tle_rejected_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.tle_rejected_triples(_read(spark, tables_dir, "catalog_text"))


def tle_element_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.tle_element_decode(_read(spark, tables_dir, "tle_records"))


def object_latest_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.object_latest_elements(_read(spark, tables_dir, "tle_records"))


def stale_elements(spark: SparkSession, tables_dir: str, max_age_days: float = 7.0) -> DataFrame:
    return cat.stale_elements(_read(spark, tables_dir, "tle_records"), max_age_days)


def catalog_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_changes(_read(spark, tables_dir, "tle_records"))


def neo_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = _read(spark, tables_dir, "neo_feed")
    return TableStore(spark, tables_dir).replace("asteroids", neo.neo_extract(feed), days_of(feed, "fetched_date"), "fetched_date")


def neo_unique_approaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neo.neo_unique_approaches(neo_extract(spark, tables_dir))


def neo_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neo.neo_daily_summary(neo_unique_approaches(spark, tables_dir))


def neo_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = _read(spark, tables_dir, "neo_feed")
    return neo.neo_monitor(neo.neo_extract(feed), feed)


def xray_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily envelopes; their readings are stored beside them."""
    envelope = ["fetched_date", "record_count", "peak_flux", "flare_class"]
    days = weather_envelope(spark, tables_dir).select(*envelope).distinct()
    return TableStore(spark, tables_dir).replace("weather", days, days_of(days, "fetched_date"), "fetched_date")


def weather_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its fetch day's envelope, as stored."""
    ensure_utc(spark)
    readings = read_readings(spark, tables_dir)
    return TableStore(spark, tables_dir).replace("weather_readings", xray.weather_envelope(readings), days_of(readings, "fetched_date"), "fetched_date")


def solar_drag_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = pos.positions_current(_read(spark, tables_dir, "sat_positions"))
    return xray.solar_drag_correlation(_read(spark, tables_dir, "xray_feed"), current)


def flux_instrument_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xray.flux_instrument_health(_read(spark, tables_dir, "xray_feed"))


def xray_observed_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xray.xray_observed_daily(_read(spark, tables_dir, "xray_feed"))


def xray_flare_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xray.xray_flare_episodes(_read(spark, tables_dir, "xray_feed"))


def xray_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xray.xray_coverage_gaps(_read(spark, tables_dir, "xray_feed"))


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per landed feed and fetch date, as each extraction defines its rows."""
    catalogue = cat.ingest_record_counts(catalog_extract(spark, tables_dir), "catalogue")
    bronze = cat.ingest_record_counts(_read(spark, tables_dir, "tle_records"), "bronze_satellites")
    asteroids = cat.ingest_record_counts(neo_extract(spark, tables_dir), "asteroids")
    weather = cat.ingest_record_counts(_read(spark, tables_dir, "xray_feed"), "weather")
    return catalogue.unionByName(bronze).unionByName(asteroids).unionByName(weather)
