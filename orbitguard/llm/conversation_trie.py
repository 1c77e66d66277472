"""Prefix trie of conversations: what they share from their first turn on.

A node is a sequence of turns with which some conversation begins. The Euler
tour of the trie is a linked list with an arc into and an arc out of each node.
Sums along it, taken at a node's two arcs, differ by what lies in its subtree,
however deep or wide that is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitguard.llm.list_ranking import SHORT, sums_before
from orbitguard.session import new_run_dir

SPREAD = 64          # parts in which the children of one node are put in a row
CHUNK_BITS = 12      # ids that differ in these low bits only are joined to one text before they are hashed


class Trie(NamedTuple):
    nodes: DataFrame     # conv_id (the smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves, saved
    ends: DataFrame      # conv_id, and the node at which it ends: node_conv_id, depth


def _node(conv_id: str | Column, depth: str | Column = "depth") -> Column:
    return F.concat_ws("/", conv_id, depth)


def _prefixes(turns: DataFrame, cost: Column) -> DataFrame:
    """Per conversation and turn: the node it reaches (depth, a, b), that node's parent (pa, pb), and whether it ends there."""
    # Two checksums tell sequences apart: each turn's own, with its depth, combined over all turns so far.
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    own = [F.xxhash64(F.lit(k), "depth", "role", "text").alias(f"own{k}") for k in range(2)]
    return (turns.withColumn("cost", cost.cast("long")).withColumn("depth", F.row_number().over(order).cast("long"))
            .select("*", *own, F.lead(F.lit(True)).over(order).isNull().alias("is_end"))
            .withColumns({name: F.bit_xor(f"own{k}").over(so_far) for k, name in enumerate("ab")})
            .select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("own0")).alias("pa"), F.col("b").bitwiseXOR(F.col("own1")).alias("pb"), "cost", "is_end"))


def _tour(nodes: DataFrame) -> DataFrame:
    """The Euler tour as a linked list of arcs, each with its weights: leaves and savings lie on the arcs into a node."""
    # Children of one node follow each other by part, then by id; only the parts' first ones are put in order per node.
    part, family = F.pmod(F.xxhash64("conv_id"), F.lit(SPREAD)), ["parent_conv_id", "depth"]
    kids = nodes.where("depth > 0").select("conv_id", *family, part.alias("part"))
    heads = kids.groupBy(*family, "part").agg(F.min("conv_id").alias("first"))
    in_order = Window.partitionBy(*family).orderBy("part")
    heads = heads.select("*", F.lead("first").over(in_order).alias("next_first"), F.row_number().over(in_order).alias("k"))
    behind = F.lead("conv_id").over(Window.partitionBy(*family, "part").orderBy("conv_id"))
    siblings = kids.withColumn("behind", behind).join(heads, [*family, "part"]).select("conv_id", "depth", F.coalesce("behind", "next_first").alias("sibling"))
    first = heads.where("k = 1").select(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"), F.col("first").alias("child"))
    linked = nodes.join(siblings, ["conv_id", "depth"], "left").join(first, ["conv_id", "depth"], "left")

    here, into, out = _node("conv_id"), F.lit("+"), F.lit("-")
    enter = F.struct(F.concat(into, here).alias("id"), F.when(F.col("child").isNull(), F.concat(out, here)).otherwise(F.concat(into, _node("child", F.col("depth") + 1))).alias("next"),
                     F.col("child").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("cost")).alias("saved"))
    leave = F.struct(F.concat(out, here).alias("id"), F.when(F.col("sibling").isNotNull(), F.concat(into, _node("sibling"))).when(
        F.col("depth") > 0, F.concat(out, _node("parent_conv_id", F.col("depth") - 1))).alias("next"), F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    return linked.select(F.inline(F.array(enter, leave)))


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None, cost: Column | None = None, short: int = SHORT) -> Trie:
    """The trie of all conversations (rows conv_id, turn, role, text).

    Turns are in order of ``turn``, nulls first, then role and text; null roles
    and texts are empty, and a repeated row is a turn of its own. ``ids``
    (conv_id) adds conversations without turns, which end at the root. Rows
    without a conv_id are left out; without any conversation there is no node.

    ``n_leaves`` counts the childless nodes of a node's subtree, itself
    included. ``saved`` is what sharing saves there: the ``cost`` of each node's
    last turn (its length in characters, unless given) for every conversation but one.
    """
    spark, root = conversations.sparkSession, new_run_dir(conversations.sparkSession, "trie")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).where("conv_id IS NOT NULL")
    rows = written(_prefixes(turns, F.length("text") if cost is None else cost), "prefixes")
    members = rows.where("depth = 1").select("conv_id")
    turnless = members.limit(0) if ids is None else ids.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct().join(members, "conv_id", "left_anti")
    turnless = written(turnless, "turnless")

    zero = [F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "pa", "pb", "cost")]
    top = members.unionByName(turnless).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select("conv_id", "n_convs", *zero)
    nodes = rows.groupBy("depth", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.min(c).alias(c) for c in ("pa", "pb", "cost")])
    nodes = written(nodes.unionByName(top), "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"))
    nodes = written(nodes.join(parents, ["depth", "pa", "pb"], "left"), "linked")

    sums = sums_before(_tour(nodes), ["leaves", "saved"], short)
    below = sums.groupBy(F.expr("substring(id, 2)").alias("node")).agg(*[(F.max(c) - F.min(c)).alias(name) for c, name in (("leaves", "n_leaves"), ("saved", "saved"))])
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    found = nodes.join(children, ["conv_id", "depth"], "left").withColumn("node", _node("conv_id")).join(below, "node").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved")
    named = nodes.select("depth", "a", "b", F.col("conv_id").alias("node_conv_id"))
    last = rows.where("is_end").select("conv_id", "depth", "a", "b").unionByName(turnless.select("conv_id", *zero[:3]))
    return Trie(found, last.join(named, ["depth", "a", "b"]).select("conv_id", "node_conv_id", "depth"))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for neighbouring rows of one node, whose texts are read one after another."""
    node, digest = None, None
    for batch in batches:
        done = []
        for conv_id, depth, text in zip(*(batch.column(c).to_pylist() for c in ("node_conv_id", "depth", "text")), strict=True):
            if (conv_id, depth) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(text.encode())
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.string()))], names=["node_conv_id", "depth", "ends_sha256"])


def digest_ends(ends: DataFrame) -> DataFrame:
    """(node_conv_id, depth, ends_sha256): SHA-256 of the ids of the conversations that end at a node, in ascending order, joined by commas.

    Neighbouring ids are joined first, so that a node at which a third of all
    conversations end is read as a few long texts, and never held as a whole.
    """
    keys = ["node_conv_id", "depth"]
    chunks = ends.groupBy(*keys, F.shiftright("conv_id", CHUNK_BITS).alias("chunk")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("text"))
    return chunks.repartition(*keys).sortWithinPartitions(*keys, "chunk").mapInArrow(_hashed, "node_conv_id long, depth long, ends_sha256 string")
