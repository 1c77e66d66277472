"""Tables that jobs keep, in the session's catalogue, in a database for each folder of input tables.

A table has a partition for each day, or for each bucket of its keys. A write
puts its rows into a new folder and then points the partitions that it
processed there, so that a rerun replaces exactly these: the others keep their
files, a write that stops half-way is never seen, and a table can be read while
a rerun writes it. Nothing is deleted; removing old folders is left to whoever
runs the store.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import time
from collections.abc import Iterable
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orbitguard.session import make_folder, shared_work_dir, subfolders

BUCKETS = 32      # partitions of a table that is kept by key


def upsert_by_key(existing: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Existing rows whose key has no new row, unchanged, plus every new row.

    A left-anti join on the keys (a shuffle on the key, or a broadcast when
    the new side is small at runtime) followed by a union: merging the same
    new rows twice gives the same table.
    """
    cols = existing.columns
    kept = existing.join(new.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(new.select(*cols))


def days_of(rows: DataFrame, by: str = "run_date") -> list[dt.date]:
    """The days of a table, earliest first: as many as the calendar has."""
    return sorted(r[0] for r in rows.select(by).where(F.col(by).isNotNull()).distinct().collect())


class TableStore:
    """The tables kept for one folder of input tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        path = tables_dir.rstrip("/")
        leaf = re.sub(r"[^a-z0-9]+", "_", path.rsplit("/", 1)[-1].lower())
        self.spark, self.database = spark, f"tables_{leaf}_{hashlib.sha256(path.encode()).hexdigest()[:8]}"
        self.root = f"{shared_work_dir(spark)}/{self.database}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")

    def name(self, table: str) -> str:
        """The table's name in the catalogue, for spark.table() or SQL."""
        return f"{self.database}.{table}"

    def has(self, table: str, schema: StructType | None = None) -> bool:
        """Whether the table is there; one that an earlier application stored is entered into the catalogue again.

        For that, ``schema`` may be given; it is read from the files otherwise.
        """
        if self.spark.catalog.tableExists(self.name(table)):
            return True
        newest: dict[str, str] = {}
        versions = sorted(subfolders(self.spark, f"{self.root}/{table}", "_SUCCESS"))
        for version in versions:
            newest |= {folder: f"{self.root}/{table}/{version}/{folder}" for folder in subfolders(self.spark, f"{self.root}/{table}/{version}")}
        if not newest:
            return False
        source, by = versions[-1].split("-")[1], next(iter(newest)).split("=")[0]
        for version in reversed(versions):
            with suppress(AnalysisException):       # a version without rows has no schema
                schema = schema or self.spark.read.format(source).load(f"{self.root}/{table}/{version}").schema
        if schema is None:
            return False
        self._create(table, schema, by, source)
        self._point(table, by, {folder.split("=", 1)[1]: path for folder, path in newest.items()})
        return True

    def read(self, table: str) -> DataFrame:
        """The table's current rows."""
        if not self.has(table):
            raise LookupError(f"no job has written the table {table} yet")
        return self.spark.table(self.name(table))

    def replace(self, table: str, rows: DataFrame, parts: Iterable[dt.date | int], by: str = "run_date",
                order: tuple[str, ...] = (), source: str = "parquet") -> DataFrame:
        """Make the table hold exactly ``rows`` for each of ``parts``, values of the column ``by``; returns them as stored.

        A part that yields no rows is emptied. With ``order``, the files of a
        part hold rows in that order and don't overlap. Rows of other parts
        must not occur.
        """
        if not self.has(table, rows.schema):
            self._create(table, rows.schema, by, source)
        parts, path = sorted(set(parts)), f"{self.root}/{table}/{time.time_ns()}-{source}"
        dealt = rows.repartitionByRange(by, *order).sortWithinPartitions(by, *order) if order else rows.hint("rebalance", by)
        dealt.write.partitionBy(by).format(source).save(path)
        there = set(subfolders(self.spark, path))
        for part in parts:
            if f"{by}={part}" not in there:
                make_folder(self.spark, f"{path}/{by}={part}")
        self._point(table, by, {str(part): f"{path}/{by}={part}" for part in parts})
        return self.read(table).where(F.col(by).isin(parts)).select(*rows.columns)

    def merge(self, table: str, rows: DataFrame, keys: list[str], hashed: str) -> DataFrame:
        """Add ``rows``, each in the place of the one with the same ``keys``; returns the whole table.

        The table is kept in BUCKETS buckets by the hash of ``hashed``, a column
        that follows from the keys. Only buckets that get new rows are written again.
        """
        placed = rows.withColumn("bucket", F.pmod(F.xxhash64(hashed), F.lit(BUCKETS)).cast("int"))
        touched = [r[0] for r in placed.select("bucket").distinct().collect()]      # BUCKETS at most
        if self.has(table):
            placed = upsert_by_key(self.read(table).where(F.col("bucket").isin(touched)), placed, keys)
        self.replace(table, placed, touched, "bucket")
        return self.read(table).select(*rows.columns)

    def _create(self, table: str, schema: StructType, by: str, source: str) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({columns}) USING {source} PARTITIONED BY (`{by}`) LOCATION '{self.root}/{table}/unpartitioned'")

    def _point(self, table: str, by: str, folders: dict[str, str]) -> None:
        known = {r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()}
        for part in sorted(known & set(folders)):
            self.spark.sql(f"ALTER TABLE {self.name(table)} PARTITION (`{by}` = '{part}') SET LOCATION '{folders[part]}'")
        if new := sorted(set(folders) - known):
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD " + " ".join(f"PARTITION (`{by}` = '{part}') LOCATION '{folders[part]}'" for part in new))
