"""Near-duplicate classes: which texts share at least 80% of their word shingles.

A grouped prefix join. Shingles are ordered by the number of documents that
hold them; two sets that are similar enough must share one of their rarest
shingles, the prefix. Documents of one size and prefix are one group, groups
that share a prefix shingle are candidates, and members are verified exactly.
Documents that keep too many shingles to themselves are screened out before
any full set is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitguard.llm.shingles import mix, shingle_sets, text_slices
from orbitguard.operators.components import connected_components
from orbitguard.session import new_run_dir

PERCENT = 80              # least intersection, in percent of the union
SCREEN_SHARE = 0.3        # share of the hash range that the screen looks at
FLUSH_SHINGLES = 1 << 20  # shingles of one task that are combined before they are shuffled
SLOTS = 1 << 25           # bits that tell which documents passed the screen
TASK_SHINGLES = 3 << 20   # shingles that one verifying task holds of each of its two parts


def own_limit(size, percent: int):
    """How many shingles of a set of ``size`` can be missing in a partner."""
    return size - (percent * size + 99) // 100


def _screen_rows(percent: int):
    """Rows (h, doc, need, sure) of each shingle in the lower part of the hash range.

    Shingles that several documents of one task share are counted in place
    (``sure``) and leave a single row without a document, so that a shingle of
    a third of all documents sends one row per task.
    """
    top = np.uint64(int(SCREEN_SHARE * 2**64))

    def flush(parts: list) -> pa.RecordBatch:
        doc = np.concatenate([p[0] for p in parts])
        need = np.concatenate([p[1] for p in parts])
        held = np.concatenate([p[2] for p in parts])
        owner = np.repeat(np.arange(len(doc)), np.concatenate([p[3] for p in parts]))
        order = np.argsort(held, kind="stable")
        held, owner = held[order], owner[order]
        new = np.ones(len(held), bool)
        new[1:] = held[1:] != held[:-1]
        group = np.cumsum(new) - 1
        several = (np.bincount(group) > 1)[group] if len(held) else np.zeros(0, bool)
        sure = np.bincount(owner[several], minlength=len(doc))
        sure = np.where(need <= 0, np.maximum(sure, 1), sure)  # the screen can't tell for these: they pass
        own, told = ~several, np.flatnonzero(sure > 0)
        heads = held[new & several]
        h = np.concatenate([held[own], heads, mix(doc[told].astype(np.uint64)) | np.uint64(1 << 63)])
        docs = np.concatenate([doc[owner[own]], np.zeros(len(heads), np.int64), doc[told]])
        none = np.zeros(len(h), bool)
        none[own.sum():own.sum() + len(heads)] = True
        return pa.RecordBatch.from_arrays([
            pa.array(h.view(np.int64)), pa.array(docs, mask=none),
            pa.array(np.concatenate([need[owner[own]], np.zeros(len(heads), np.int64), need[told]]).astype(np.int32)),
            pa.array(np.concatenate([np.zeros(own.sum() + len(heads), np.int64), sure[told]]).astype(np.int32)),
        ], names=["h", "doc", "need", "sure"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for a, b, data, at in text_slices(batch.column(1)):
                found, begin = shingle_sets(data, at)
                size = np.diff(begin)
                low = found < top
                lows = np.concatenate([[0], np.cumsum(low)])[begin]
                some = size > 0
                parts.append((ids[a:b][some], (np.diff(lows) - own_limit(size, percent))[some], found[low], np.diff(lows)[some]))
                n += len(parts[-1][2])
                if n >= FLUSH_SHINGLES:
                    yield flush(parts)
                    parts, n = [], 0
        if parts:
            yield flush(parts)
    return run


def _set_rows(bits: np.ndarray):
    """(doc, n, shingles): the whole set of each document whose slot is taken in ``bits``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((bits[slot >> 6] >> (slot & 63) & 1).astype(bool)))
            for a, b, data, at in text_slices(batch.column(1)):
                found, begin = shingle_sets(data, at)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[a:b], pa.array(np.diff(begin)),
                    pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(found.view(np.int64)))], names=["doc", "n", "shingles"])
    return run


def _taken_slots(ids: DataFrame) -> np.ndarray:
    """SLOTS bits, set where the hash of an id falls. Whatever the number of ids, this has one size; the more there are, the more others it lets pass."""
    words = ids.select(_slot("doc").alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, CAST(slot & 63 AS INT)))").alias("bits")).toArrow()
    bits = np.zeros(SLOTS // 64, np.int64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bits


def _slot(doc: str) -> Column:
    return F.pmod(F.xxhash64(doc), F.lit(SLOTS)).cast("long")


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, n, mark): the size of each document's set, and a number that is equal for equal sets."""
    for batch in batches:
        for a, b, data, at in text_slices(batch.column(1)):
            found, begin = shingle_sets(data, at)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found ^ np.uint64(0x5DEECE66D)))])[begin]
            yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(np.diff(begin)), pa.array(np.diff(total).view(np.int64))], names=["doc", "n", "mark"])


def linked(ids: np.ndarray, held: np.ndarray, begin: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the least id among those that it reaches by links inside this block.

    Each step compares one set with all, through an inverted list. Sets that
    already belong together are never compared with each other: the work ends
    when all sets that were not compared yet are in one class.
    """
    m, size = len(ids), np.diff(begin)
    _, code = np.unique(held, return_inverse=True)
    df = np.bincount(code)
    holders = np.repeat(np.arange(m), size)[np.argsort(code, kind="stable")]
    starts = np.cumsum(df) - df
    typical = np.add.reduceat(df[code], begin[:-1]) / size  # sets are never empty here
    label, waits = np.arange(m), np.ones(m, bool)
    x = int(np.argmax(typical))
    while True:
        own = code[begin[x]:begin[x + 1]]
        lens = df[own]
        at = np.arange(lens.sum()) + np.repeat(starts[own] - (np.cumsum(lens) - lens), lens)
        common = np.bincount(holders[at], minlength=m)
        near = 100 * common >= percent * (size[x] + size - common)
        joined = np.zeros(m, bool)
        joined[label[near]] = True
        label[joined[label]] = label[near].min()
        waits[x] = False
        left = np.bincount(label[waits], minlength=m)
        main = int(np.argmax(left))
        if left[main] == waits.sum():
            break
        x = int(np.flatnonzero(waits & (label != main))[0])
    least = np.full(m, np.iinfo(np.int64).max)
    np.minimum.at(least, label, ids)
    return least[label]


def _verify(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc").to_numpy()
        lists = table.column("shingles").combine_chunks()
        begin = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        return pa.table({"u": ids, "v": linked(ids, lists.flatten().to_numpy(), begin, percent)})
    return run


def near_duplicate_components(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document (doc_id, n_shingles, component_id).

    ``component_id`` is the least id that the document reaches by links; a
    document that no other resembles is its own component. Null and empty texts
    have no shingles and no links. Rows without an id are left out; rows that
    repeat an id share its component.
    """
    spark = documents.sparkSession
    root = new_run_dir(spark, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc"), "text").where("doc IS NOT NULL")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    marks = saved(texts.mapInArrow(_marks, "doc long, n long, mark long"), "marks")

    # Screen: a document with a partner shares all but own_limit() of its shingles, also within a part of the hash range.
    low = texts.mapInArrow(_screen_rows(percent), "h long, doc long, need int, sure int")
    shared = (low.selectExpr("doc", "need", "sure", "count(*) OVER (PARTITION BY h) AS holders")
              .where("doc IS NOT NULL AND (sure > 0 OR holders > 1)"))
    passed = shared.groupBy("doc").agg(F.sum(F.greatest("sure", F.lit(1))).alias("held"), F.max("need").alias("need")).where("held >= need")

    # Equal sets are one node from here on.
    close = saved(marks.join(passed.select("doc"), "doc", "left_semi"), "close")
    same = close.groupBy("n", "mark").agg(F.min("doc").alias("first"))
    copies = close.join(same, ["n", "mark"]).select(F.col("doc").alias("u"), F.col("first").alias("v"))
    first = saved(same.select(F.col("first").alias("doc")), "first")
    sets = texts.withColumn("slot", _slot("doc")).mapInArrow(_set_rows(_taken_slots(first)), "doc long, n long, shingles array<long>")
    single = saved(sets.join(first, "doc", "left_semi"), "sets")

    # Prefixes: each set's rarest shingles, without those that no other set has.
    each = single.select("doc", "n", F.explode("shingles").alias("h"))
    holders = each.groupBy("h").agg(F.count("*").alias("df")).where("df > 1")
    ranked = each.join(holders, "h").groupBy("doc", "n").agg(F.sort_array(F.collect_list(F.struct("df", "h"))).alias("s"))
    take = F.expr(f"int(n - ({percent} * n + 99) div 100 + 1 - (n - size(s)))")
    prefixes = saved(ranked.withColumn("take", take).where("take > 0")
                     .select("doc", F.expr("transform(slice(s, 1, take), x -> x.h)").alias("prefix"), "n")
                     .withColumn("key", F.xxhash64("n", "prefix")), "prefixes")
    groups = prefixes.groupBy("key").agg(F.min("doc").alias("u"))
    member = prefixes.select("doc", "n", "key").join(groups, "key").select("doc", "n", "u")
    heads = prefixes.join(groups.select(F.col("u").alias("doc")), "doc", "left_semi").select(F.col("doc").alias("u"), F.explode("prefix").alias("h"))
    hubs = heads.groupBy("h").agg(F.min("u").alias("v"))
    blocks = connected_components(heads.join(hubs, "h").select("u", "v"))

    # Verification: candidates of one block meet in one task, or in one for each two parts of a large block.
    placed = saved(member.join(blocks, member.u == blocks.id).select("doc", "n", F.col("component").alias("block")), "placed")
    sizes = placed.groupBy("block").agg(F.count("*").alias("docs"), F.ceil(F.sum("n") / TASK_SHINGLES).cast("int").alias("parts")).where("docs > 1")
    part = F.expr("int(pmod(xxhash64(doc), parts))")
    meet = placed.join(sizes, "block").select("doc", "block", part.alias("part"), F.expr("sequence(0, parts - 1)").alias("others"))
    tasks = (single.select("doc", "shingles").join(meet, "doc").select("doc", "shingles", "block", "part", F.explode("others").alias("other"))
             .select("doc", "shingles", "block", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b")))
    links = tasks.groupBy("block", "a", "b").applyInArrow(_verify(percent), "u long, v long")
    found = connected_components(links.unionByName(copies)).select(F.col("id").alias("doc"), "component")
    return marks.join(found, "doc", "left").select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))


def drop_near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Keep the document with the least id of each class, and all that resemble no other."""
    extra = near_duplicate_components(documents, percent).where("component_id <> doc_id").select("doc_id")
    return documents.join(extra, "doc_id", "left_anti").select(*documents.columns)
