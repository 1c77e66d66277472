"""Byte-level byte-pair encoding, and decoding.

A text is cut into pre-tokens by the vocabulary's split pattern. Most pre-tokens
are themselves entries of the vocabulary: a minimal perfect hash finds their
ids in bulk. Each of the others is a linked list of bytes, whose best-ranked
neighbours a heap merges until no two neighbours form an entry.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orbitguard.llm.shingles import mix, spaced_word_hashes, text_slices

# Contractions, then letters, numbers and signs, each with a space in front or none, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED = 1_000_000    # words whose ids a worker remembers
DECODED = 1_000       # texts that are decoded at a time
_ACROSS = "[\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}][\\t-\\r ]"   # white space beyond ASCII, then ASCII white space


class PerfectHash:
    """A place below n for each of n distinct 64-bit keys, and no place twice.

    Each level deals the keys that are left to as many slots as there are keys.
    Those alone in their slot are placed there; the others go on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []     # whether a slot is taken, and the slots taken before it
        placed = 0
        while len(keys):
            slot = self._slots(keys, len(self.levels), len(keys))
            taken = np.bincount(slot, minlength=len(keys)) == 1
            self.levels.append((taken, placed + np.cumsum(taken) - taken))
            placed += int(taken.sum())
            keys = keys[~taken[slot]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; -1, or that of another key, for a key that was not given before."""
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (taken, before) in enumerate(self.levels):
            slot = self._slots(keys[left], level, len(taken))
            here = taken[slot]
            out[left[here]] = before[slot[here]]
            left = left[~here]
        return out


def _keys(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class Vocabulary:
    """Entries (bytes) by id; ids are ranks, and a lower rank merges first.

    Remembers the ids of the words it has seen, by their hashes: Spark's workers
    keep a vocabulary from task to task.
    """

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.split, words = regex.compile(split), list(ranks)
        self.ranks, self.index = ranks, PerfectHash(_keys(words))
        self.entries = np.empty(len(words), object)
        self.entries[self.index.places(_keys(words))] = words
        self.ids = np.fromiter((ranks[w] for w in self.entries), np.int32, len(words))
        self._forget()

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a file with an entry in base64 and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(word): int(rank) for word, rank in (line.split() for line in lines if line.strip())})

    def _forget(self) -> None:
        self.seen, self.place, self.known = np.zeros(0, np.uint64), np.zeros(0, np.int64), pa.array([], pa.list_(pa.int32()))

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        cut = [self.split.findall(w) for w in words]
        parts = list(set(chain.from_iterable(cut)))
        ids = dict(zip(parts, self.encode_words([p.encode() for p in parts]), strict=True))
        lists = pa.array([list(chain.from_iterable(map(ids.__getitem__, c))) for c in cut], pa.list_(pa.int32()))
        seen, place = np.concatenate([self.seen, hashes]), np.concatenate([self.place, np.arange(len(lists)) + len(self.known)])
        order = np.argsort(seen)
        self.seen, self.place, self.known = seen[order], place[order], pa.concat_arrays([self.known, lists])

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.seen, hashes), max(len(self.seen) - 1, 0))
        return at, self.seen[at] == hashes if len(self.seen) else np.zeros(len(hashes), bool)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The ids of the texts in order, in several arrays; a null text has none."""
        for a, b, data, at in text_slices(texts):
            hashes, start, first = spaced_word_hashes(data, at)
            hashes, one, which = np.unique(hashes, return_index=True, return_inverse=True)
            new = ~self._find(hashes)[1]
            if len(self.seen) + new.sum() > CACHED:
                self._forget()
                new[:] = True
            if new.any():
                raw = data.tobytes()
                self._learn(hashes[new], [raw[start[k]:start[k + 1]].decode() for k in one[new].tolist()])
            found = self.known.take(pa.array(self.place[self._find(hashes)[0]][which]))
            ends = np.concatenate([[0], np.cumsum(found.value_lengths().to_numpy(zero_copy_only=False))])[first].astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), found.flatten())
            across = np.flatnonzero(pc.match_substring_regex(texts[a:b].fill_null(""), _ACROSS).to_numpy(zero_copy_only=False))
            if len(across):     # white space of both kinds in a row can't be cut between words
                rows = ids.to_pylist()
                for k in across.tolist():
                    rows[k] = list(chain.from_iterable(self.encode_words([p.encode() for p in self.split.findall(texts[a + k].as_py())])))
                ids = pa.array(rows, pa.list_(pa.int32()))
            yield ids

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each pre-token."""
        places = self.index.places(_keys(words))
        return [[int(self.ids[k])] if k >= 0 and self.entries[k] == w else self.merge(w) for w, k in zip(words, places.tolist(), strict=True)]

    def merge(self, word: bytes) -> list[int]:
        """Merge neighbours, the best rank first and the first of equals, until none are an entry."""
        n, get = len(word), self.ranks.get
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))     # of the part that begins at a byte: its end, and the start of the part before it
        pair = [get(word[k:k + 2]) for k in range(n)]                   # rank of that part joined with the next one
        pair[-1] = None
        heap = [rank * n + k for k, rank in enumerate(pair) if rank is not None]
        heapify(heap)
        while heap:
            rank, a = divmod(heappop(heap), n)
            if pair[a] != rank:           # one of the two has merged with another since
                continue
            b = end[a]
            c = end[a] = end[b]
            pair[a] = pair[b] = None
            if c < n:
                before[c] = a
                if (rank := get(word[a:end[c]])) is not None:
                    pair[a] = rank
                    heappush(heap, rank * n + a)
            if a:
                b = before[a]
                pair[b] = rank = get(word[b:c])
                if rank is not None:
                    heappush(heap, rank * n + b)
        parts, a = [], 0
        while a < n:
            parts.append(self.ranks[word[a:end[a]]])
            a = end[a]
        return parts


def encode_bytes(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """All columns of the documents with ``token_ids`` of the whole text; a null or empty text has none.

    Strings that look like special tokens are ordinary text. An earlier column
    ``token_ids`` is replaced.
    """
    documents = documents.drop("token_ids")
    at = documents.columns.index("text")
    schema = T.StructType([*documents.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    shared, names = documents.sparkSession.sparkContext.broadcast(vocabulary), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *shared.value.encode(batch.column(at))])
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=names)

    return documents.mapInArrow(run, schema)


def decode_bytes(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """All columns with ``decoded``, the bytes that ``token_ids`` stand for (null for null ids)."""
    encoded = encoded.drop("decoded")
    at = encoded.columns.index("token_ids")
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])
    shared, names = encoded.sparkSession.sparkContext.broadcast(vocabulary), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.full(max(shared.value.ranks.values(), default=-1) + 1, b"", object)
        words[shared.value.ids] = shared.value.entries
        spelling = pa.array(words, pa.large_binary())
        for batch in (whole[k:k + DECODED] for whole in batches for k in range(0, len(whole), DECODED)):
            ids = batch.column(at)
            parts = spelling.take(ids.flatten())          # their bytes one after another are the texts
            ends = np.frombuffer(parts.buffers()[1], np.int64)[:len(parts) + 1] if len(parts) else np.zeros(1, np.int64)
            edges = ends[np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)]
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(edges), parts.buffers()[2] if len(parts) else pa.py_buffer(b"")])
            texts = pc.if_else(ids.is_valid(), texts, None).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=names)

    return encoded.mapInArrow(run, schema)
