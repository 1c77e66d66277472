"""Word shingles of whole texts, hashed in bulk.

Words are runs of anything but ASCII white space, with A-Z lower-cased. A text
is read as one byte array, so no Python object is made per word: a running sum
of weighted byte codes gives every word's 64-bit hash as a difference of two
sums, and five neighbouring word hashes are combined into a shingle hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5                 # words in a shingle
SLICE_BYTES = 1 << 21     # text hashed at a time; a longer text is a slice of its own

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_EXACT = _rng.integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64)
_PLACE = (_rng.integers(1, 2**63, (WORDS + 1, WORDS), dtype=np.int64) | 1).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets of each text in them) for an Arrow string array.

    Null texts are empty. Slices hold about SLICE_BYTES, or one longer text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        yield first, end, raw[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, the words' start and end bytes, and each text's first word (one more at the end)."""
    return _hashes(data, at, ~_SPACE[data], _BYTE)


def _hashes(data: np.ndarray, at: np.ndarray, word: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    start, end = word.copy(), word.copy()
    start[1:] &= ~word[:-1]
    end[:-1] &= ~word[1:]
    edge = at[:-1][at[:-1] < at[1:]]       # a word never runs on into the next text
    start[edge] = word[edge]
    edge = at[1:][at[:-1] < at[1:]] - 1
    end[edge] = word[edge]
    s, e = np.flatnonzero(start), np.flatnonzero(end) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _power(_BASE, len(data)), out=total[1:])
    return mix((total[e] - total[s]) * _power(_INVERSE, len(data))[s] + (e - s).astype(np.uint64)), s, e, np.searchsorted(s, at)


def exact_word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``word_hashes``, for words in their own case that only spaces part."""
    return _hashes(data, at, data != 0x20, _EXACT)


def spaced_word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut in front of the white space between words: each part's exact hash, its start (one more at the end), and each text's first part (one more at the end)."""
    _, _, end, first = word_hashes(data, at)
    inner = np.ones(len(end), bool)
    inner[first[1:][first[:-1] < first[1:]] - 1] = False      # what follows a text's last word belongs to it
    start = np.sort(np.concatenate([at[:-1][at[:-1] < at[1:]], end[inner], at[-1:]]))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_EXACT[data] * _power(_BASE, len(data)), out=total[1:])
    a, b = start[:-1], start[1:]
    return mix((total[b] - total[a]) * _power(_INVERSE, len(data))[a] + (b - a).astype(np.uint64)), start, np.searchsorted(start, at)


def shingle_hashes(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every shingle in text order, and each text's first shingle (one more at the end).

    A text of fewer words than a shingle is one shingle as a whole; one without words has none.
    """
    n = np.diff(first)
    count = np.where(n >= WORDS, n - WORDS + 1, np.minimum(n, 1))
    begin = np.concatenate([[0], np.cumsum(count)])
    here = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], count)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    out = np.zeros(len(here), np.uint64)
    for k in range(WORDS):
        out += padded[here + k] * _PLACE[WORDS, k]
    for size in range(1, WORDS):
        short = np.flatnonzero(n == size)
        if len(short):
            out[begin[short]] = sum(words[first[short] + k] * _PLACE[size, k] for k in range(size))
    return mix(out), begin


def shingle_sets(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, and each text's first one (one more at the end)."""
    words, _, _, first = word_hashes(data, at)
    found, begin = shingle_hashes(words, first)
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True):
        found[a:b].sort()
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    new[begin[:-1][begin[:-1] < begin[1:]]] = True
    return found[new], np.concatenate([[0], np.cumsum(new)])[begin]
