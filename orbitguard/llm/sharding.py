"""Shards of bounded size by extendible hashing.

A shard is a beginning of the bits of the documents' hashes. Only shards over
the limit are split on one more bit, so that growing input changes few shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitguard.session import new_run_dir

LIMIT = 64 << 20   # bytes of text in a shard
BITS = 63


def _prefix(depth: Column) -> Column:
    """The first ``depth`` bits of the hash, in text form, so that shards of different depths differ."""
    return F.substring(F.lpad(F.bin(F.col("hash")), BITS, "0"), F.lit(1), depth)


def shard_documents(documents: DataFrame, limit: int = LIMIT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, shard, n_bytes, shard_bytes, shard_rows) of every document.

    Texts are measured in UTF-8 bytes; a null text has none. A shard exceeds
    ``limit`` only if it holds a single id. Rows that share an id share a shard,
    rows with a null id too.
    """
    spark = documents.sparkSession
    root = new_run_dir(spark, "shards")
    (documents.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
     .withColumn("hash", F.shiftrightunsigned(F.xxhash64("id"), 1)).write.parquet(f"{root}/rows"))
    rows = spark.read.parquet(f"{root}/rows")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth = first = min(BITS, max(0, math.ceil(math.log2(max(total, 1) / limit))))
    held, depths = rows, []
    while True:
        (held.withColumn("shard", _prefix(F.lit(depth))).groupBy("shard")
         .agg(F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_rows"), (F.min("hash") < F.max("hash")).alias("divisible"))
         .write.parquet(f"{root}/directory/{depth}"))
        level = spark.read.parquet(f"{root}/directory/{depth}").withColumn("split", F.col("divisible") & (F.col("shard_bytes") > limit) & F.lit(depth < BITS))
        depths.append(level.where("NOT split").select("shard", "shard_bytes", "shard_rows"))
        if not level.where("split").head(1):
            break
        held = held.withColumn("shard", _prefix(F.lit(depth))).join(level.where("split").select("shard"), "shard", "left_semi").drop("shard")
        depth += 1
    directory = depths[0]
    for level in depths[1:]:
        directory = directory.unionByName(level)
    placed = rows.withColumn("depth", F.explode(F.sequence(F.lit(first), F.lit(depth)))).withColumn("shard", _prefix(F.col("depth"))).join(directory, "shard")
    return placed.select(F.col("id").alias(id_col), "shard", "n_bytes", "shard_bytes", "shard_rows")


def write_shards(documents: DataFrame, path: str, limit: int = LIMIT, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the documents under ``path``, one folder for each shard.

    Folders are called after the shard's bits with a ``b`` in front, or readers would take them for numbers.
    """
    shards = shard_documents(documents, limit, id_col, text_col).select(F.col(id_col).alias("_id"), "shard").distinct()
    placed = documents.join(shards, documents[id_col].eqNullSafe(shards["_id"])).drop("_id")
    placed.withColumn("shard", F.concat(F.lit("b"), "shard")).repartition("shard").write.partitionBy("shard").parquet(path)
