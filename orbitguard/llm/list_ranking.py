"""Prefix sums along a linked list that no single machine holds.

A random half of the items each take in the item behind them, if that one is of
the other half, so that every round leaves about three quarters of the list. A
short list is summed up in one task; then the rounds are undone, last one first.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitguard.session import new_run_dir

SHORT = 100_000      # items that one task sums up


def _sum_up(weights: list[str], names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = {row["id"]: row for batch in batches for row in batch.to_pylist()}
        followers = {row["next"] for row in items.values()}
        out = []
        for at in [i for i in items if i not in followers]:
            sums = [0] * len(weights)
            while at is not None:
                out.append([at, *sums])
                sums = [s + items[at][w] for s, w in zip(sums, weights, strict=True)]
                at = items[at]["next"]
        columns = list(zip(*out, strict=True)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if k == 0 else pa.int64()) for k, c in enumerate(columns)], names=names)
    return run


def sums_before(items: DataFrame, weights: list[str], short: int = SHORT) -> DataFrame:
    """(id, and for each of ``weights`` the sum over all items before it) of the items (id string, next string, weights long).

    ``next`` is the id of the item behind, null for the last one. Ids are
    distinct; each is the next of one item at most. Several lists may lie in one
    table; a table without items gives none.
    """
    spark, root = items.sparkSession, new_run_dir(items.sparkSession, "list")
    schema = T.StructType([T.StructField("id", T.StringType()), *[T.StructField(w, T.LongType()) for w in weights]])

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    def picked(item: Column, k: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(k), item), F.lit(2)) == 0

    rounds, now = [], written(items.select("id", "next", *[F.col(w).cast("long").alias(w) for w in weights]), "0")
    while now.count() > short:
        k = len(rounds) + 1
        takes = F.col("next").isNotNull() & picked(F.col("id"), k) & ~picked(F.col("next"), k)
        before = now.where(takes).select(F.col("next").alias("id"), F.col("id").alias("by"), *[F.col(w).alias(f"ahead_{w}") for w in weights])
        joined = now.where(~takes).join(before, "id", "left").select(
            F.coalesce("by", "id").alias("id"), "next", *[(F.col(w) + F.coalesce(f"ahead_{w}", F.lit(0))).alias(w) for w in weights],
            F.when(F.col("by").isNotNull(), F.col("id")).alias("taken"), *[f"ahead_{w}" for w in weights])
        rounds.append(written(joined, str(k)))
        now = rounds[-1].select("id", "next", *weights)
    found = now.coalesce(1).mapInArrow(_sum_up(weights, schema.names), schema)      # SHORT rows at most
    for k in range(len(rounds), 0, -1):
        taken = rounds[k - 1].select("id", "taken", *[f"ahead_{w}" for w in weights])
        both = F.array(F.struct("id", *weights), F.struct(F.col("taken").alias("id"), *[(F.col(w) + F.col(f"ahead_{w}")).alias(w) for w in weights]))
        found = written(found.join(taken, "id").select(F.inline(both)).where("id IS NOT NULL"), f"{k}-undone")
    return found
