"""Declared schemas of the landed tables and their readers.

Every reader takes the folder that holds the tables as an argument and reads
``{tables_dir}/{name}.parquet`` with an explicit schema, so a job never depends
on inference and a missing column fails fast at analysis time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CATALOG_TEXT = _struct(
    ("doc_id", T.LongType()), ("fetched_date", T.DateType()),
    ("fetched_at", T.TimestampType()), ("source", _S), ("body", _S))

TLE_RECORDS = _struct(
    ("satellite_name", _S), ("satellite_number", _S), ("classification", _S),
    ("raw_line_1", _S), ("raw_line_2", _S), ("inclination", _S),
    ("eccentricity", _S), ("mean_motion", _S), ("fetched_date", T.DateType()))

SAT_POSITIONS = _struct(
    ("satellite_number", _S), ("satellite_name", _S), ("classification", _S),
    ("inclination", _D), ("eccentricity", _D), ("mean_motion", _D),
    ("x_km", _D), ("y_km", _D), ("z_km", _D), ("run_date", T.DateType()),
    ("computed_at", T.TimestampType()))

NEO_APPROACH = _struct(
    ("close_approach_date", _S),
    ("relative_velocity", _struct(("kilometers_per_hour", _S))),
    ("miss_distance", _struct(("kilometers", _S))),
    ("orbiting_body", _S))

NEO_OBJECT = _struct(
    ("id", _S), ("name", _S), ("is_potentially_hazardous_asteroid", T.BooleanType()),
    ("estimated_diameter", _struct(("meters", _struct(
        ("estimated_diameter_min", _D), ("estimated_diameter_max", _D))))),
    ("close_approach_data", T.ArrayType(NEO_APPROACH)))

NEO_FEED = _struct(
    ("doc_id", T.LongType()), ("fetched_date", T.DateType()),
    ("start_date", _S), ("end_date", _S),
    ("near_earth_objects", T.MapType(_S, T.ArrayType(NEO_OBJECT))))

XRAY_FEED = _struct(
    ("time_tag", _S), ("satellite", T.IntegerType()), ("flux", _D),
    ("energy", _S), ("band", _S), ("fetched_date", T.DateType()))

PAIR_LABELS = _struct(
    ("label_id", T.LongType()), ("run_date", T.DateType()),
    ("target_number", _S), ("threat_number", _S), ("outcome", T.IntegerType()),
    ("labelled_at", T.TimestampType()), ("reviewer", _S))

RECOMMENDATION_STORE = _struct(
    ("item_key", _S), ("run_date", T.DateType()), ("target_number", _S),
    ("threat_number", _S), ("target_sat", _S), ("threat_sat", _S),
    ("recommendation", _S), ("maneuver_hour", T.IntegerType()),
    ("closest_km", _D), ("written_at", T.TimestampType()))

SCHEMAS: dict[str, T.StructType] = {
    "catalog_text": CATALOG_TEXT,
    "tle_records": TLE_RECORDS,
    "sat_positions": SAT_POSITIONS,
    "neo_feed": NEO_FEED,
    "xray_feed": XRAY_FEED,
    "pair_labels": PAIR_LABELS,
    "recommendation_store": RECOMMENDATION_STORE,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The X-ray readings of all feeds; a feed file that can't be read is skipped, so that the other feed still counts."""
    reader = spark.read.schema(XRAY_FEED).option("ignoreCorruptFiles", True)
    return reader.parquet(table_path(tables_dir, "xray_feed"))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table as a file stream with its declared schema.

    The path is given as a one-character glob so that the file source lists
    it as a set of files (a table may be one file or a folder of parts).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
