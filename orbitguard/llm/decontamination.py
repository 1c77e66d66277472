"""Benchmark decontamination: test items hidden inside training documents.

A short item and a long document have little in common as sets, so documents
are compared window by window. Items are partitioned by size; for each size,
windows a little longer than the items slide over every text, and a window
whose MinHash signature shares a value with an item's is a candidate. The
document's exact share of the item's word shingles decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitguard.llm.shingles import shingle_hashes, shingle_sets, text_slices, word_hashes

CONTAINED = 80        # percent of an item's shingles that a document must hold
HASHES = 24           # values in a signature
STEP = 4              # windows start every 1/STEP of the partition's size
ITEMS = 20_000        # items that are searched for in one pass
_TURNS = (np.random.default_rng(5).integers(1, 2**63, HASHES, dtype=np.int64) | 1).astype(np.uint64)
_LOW = np.uint64((1 << 16) - 1)


class ItemIndex:
    """Signatures and shingle sets of some test items, by size partition."""

    def __init__(self, ids: np.ndarray, texts: pa.Array):
        self.ids, self.sets = ids, []
        for _, _, data, at in text_slices(texts):
            held, begin = shingle_sets(data, at)
            self.sets += np.split(held, begin[1:-1])
        self.sizes: dict[int, tuple[list[np.ndarray], list[np.ndarray]]] = {}
        by_step: dict[int, list[int]] = {}
        for item, held in enumerate(self.sets):
            if len(held):                       # partition: the least power of two, times STEP, that holds the item
                by_step.setdefault(1 << max(0, (-(-len(held) // STEP) - 1).bit_length()), []).append(item)
        for step, items in sorted(by_step.items()):
            signs = np.array([[(self.sets[i] * t).min() for t in _TURNS] for i in items])
            order = np.argsort(signs, axis=0)
            self.sizes[step] = ([signs[order[:, k], k] for k in range(HASHES)], [np.array(items)[order[:, k]] for k in range(HASHES)])

    def filters(self) -> dict[int, np.ndarray]:
        """For each size and hash, which low bits the items' values have; made in each task, as it is larger than the index."""
        seen = {step: np.zeros((HASHES, int(_LOW) + 1), bool) for step in self.sizes}
        for step, (signs, _) in self.sizes.items():
            for k in range(HASHES):
                seen[step][k, signs[k] & _LOW] = True
        return seen

    def find(self, data: np.ndarray, at: np.ndarray, percent: int, seen: dict[int, np.ndarray]) -> Iterator[tuple[int, int, float]]:
        """(text, item, share of the item's shingles) of each contained item."""
        words, _, _, first = word_hashes(data, at)
        held, begin = shingle_hashes(words, first)
        if not len(held):
            return
        pairs = set()
        blocks = {step: np.unique(np.concatenate([begin[:-1][begin[:-1] < begin[1:]], np.arange(0, len(held), step)])) for step in self.sizes}
        finer = np.arange(len(held))
        inside = {}                             # where each block begins among those of the next smaller size
        for step, block in blocks.items():
            inside[step], finer = np.searchsorted(finer, block), block
        for k, turn in enumerate(_TURNS):
            least = held * turn
            for step, (signs, items) in self.sizes.items():
                least = np.minimum.reduceat(least, inside[step])
                window = least.copy()           # a window: its own block and the STEP blocks after it
                for shift in range(1, STEP + 1):
                    np.minimum(window[:-shift], least[shift:], out=window[:-shift])
                maybe = np.flatnonzero(seen[step][k, window & _LOW])
                for w in maybe[np.isin(window[maybe], signs[k])]:
                    a, b = np.searchsorted(signs[k], window[w], "left"), np.searchsorted(signs[k], window[w], "right")
                    texts = {int(np.searchsorted(begin, blocks[step][x], "right")) - 1 for x in range(w, min(w + STEP + 1, len(least)))}
                    pairs |= {(t, int(i)) for t in texts for i in items[k][a:b]}
        for text, item in sorted(pairs):
            share = np.isin(self.sets[item], held[begin[text]:begin[text + 1]]).mean()
            if 100 * share >= percent:
                yield text, item, float(share)


def find_leaks(documents: DataFrame, benchmark: DataFrame, percent: int = CONTAINED) -> DataFrame:
    """(doc_id, item_id, share): each benchmark item of which a document holds ``percent`` of the shingles or more.

    Items of fewer words than a shingle are found only where they are the whole
    document. Null and empty texts match nothing. The benchmark is searched for
    in passes of at most ITEMS items, so what a task holds has a fixed bound.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    passes = max(1, -(-items.count() // ITEMS) * 5 // 4)
    found = None
    for part in range(passes):
        table = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).toArrow()
        index = ItemIndex(table.column("item_id").to_numpy(), table.column("text"))

        def run(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            seen = index.filters()
            for batch in batches:
                ids = batch.column(0).to_numpy(zero_copy_only=False)
                for a, b, data, at in text_slices(batch.column(1)):
                    hits = list(index.find(data, at, percent, seen))
                    yield pa.RecordBatch.from_arrays([pa.array([ids[a + t] for t, _, _ in hits], pa.int64()), pa.array([index.ids[i] for _, i, _ in hits], pa.int64()),
                                                      pa.array([s for _, _, s in hits], pa.float64())], names=["doc_id", "item_id", "share"])

        leaks = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL").mapInArrow(run, "doc_id long, item_id long, share double")
        found = leaks if found is None else found.unionByName(leaks)
    return found


def drop_leaks(documents: DataFrame, benchmark: DataFrame, percent: int = CONTAINED) -> DataFrame:
    """The documents that hold no benchmark item."""
    return documents.join(find_leaks(documents, benchmark, percent).select("doc_id"), "doc_id", "left_anti").select(*documents.columns)
