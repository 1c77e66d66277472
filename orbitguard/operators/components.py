"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitguard.session import new_run_dir


def _to_least(edges: DataFrame, among: DataFrame) -> DataFrame:
    """Point both ends' neighbours at the least id next to each node ``u`` of ``among`` (u, v)."""
    least = among.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return edges.join(least.hint("merge"), "u")     # else each round leaves broadcasts in the memory of Spark's driver


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every id in the edge table (u, v); a component is named by its least id.

    Ids may be numbers or strings. Each round first sets aside the ids whose only
    neighbour is smaller: they belong to its component, whatever that turns out
    to be. For the others, it joins every node's larger, then its smaller
    neighbours to the least id it knows. Small components are thus done after a
    round or two, and later rounds read the long ones only. The number of rounds
    grows with the logarithm of the longest path. A node of any degree is handled
    by a partial minimum and a join that Spark can split, never by collecting its
    neighbours. Each round is written to the shared folder, which cuts lineage.
    Edges with a null end are left out; an empty table gives an empty result.
    """
    spark, root = edges.sparkSession, new_run_dir(edges.sparkSession, "components")
    u, v = F.col("u"), F.col("v")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    first = stored(edges.where(u.isNotNull() & v.isNotNull()).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    loops, now, aside = first.where(u == v), first.where(u != v), []
    while not now.isEmpty():
        k, both = len(aside), now.unionByName(now.select(v.alias("u"), u.alias("v")))
        ends = both.groupBy("u").agg(F.min("v").alias("v"), F.count("*").alias("n")).where((F.col("n") == 1) & (v < u)).drop("n")
        aside.append(stored(ends, f"{k}-aside"))
        now = stored(now.join(aside[k].select("u").hint("merge"), "u", "left_anti"), f"{k}-left")
        if now.isEmpty():
            break
        both = now.unionByName(now.select(v.alias("u"), u.alias("v")))
        small = stored(_to_least(both, both).where(v > u).select(v.alias("u"), F.col("m").alias("v")).where(u != v), f"{k}-large")
        small = _to_least(small, small).select(v.alias("u"), F.col("m").alias("v")).unionByName(
            small.groupBy("u").agg(F.min("v").alias("v"))).where(u != v)
        now = stored(small.distinct(), f"{k}-small")
    labels = first.limit(0).select(u.alias("id"), v.alias("component"))
    for k in reversed(range(len(aside))):       # what was set aside last is named first
        named = aside[k].join(labels.select(F.col("id").alias("v"), "component"), "v", "left")
        labels = labels.unionByName(stored(named.select(u.alias("id"), F.coalesce("component", "v").alias("component")), f"{k}-named"))
    alone = labels.select("component").unionByName(loops.select(v.alias("component"))).distinct().select(F.col("component").alias("id"), "component")
    return labels.unionByName(alone.join(labels, "id", "left_anti"))
