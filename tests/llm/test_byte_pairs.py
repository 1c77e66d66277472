"""Byte-pair ids equal those of the tiktoken library, and decode to the text, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from orbitguard.llm.byte_pairs import SPLIT, PerfectHash, Vocabulary, decode_bytes, encode_bytes
from orbitguard.llm.queries import byte_encoded_documents


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    odd = [None, "", " ", "\n\n", "<|endoftext|>", "it's  we'll\n\n  x ", "日本 語 é 🙂🙂", "a   b \n c", "word " * 3000, "ab" * 30_000, "\x00\x1c\x85"]
    return odd + ["".join(rng.choice(" \n\t ab1.,'sé") for _ in range(rng.randint(0, 14))) for _ in range(3000)]


def test_ids_equal_the_library_and_decode_to_the_text(spark, vocabulary, library, texts):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("token_ids", F.lit("own column"))
    rows = decode_bytes(encode_bytes(documents, vocabulary), vocabulary).orderBy("doc_id").collect()
    assert [r.token_ids for r in rows] == [library.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.decoded).decode() for r in rows] == [t or "" for t in texts]
    assert decode_bytes(encode_bytes(documents.limit(0), vocabulary), vocabulary).count() == 0
    none = spark.createDataFrame([(None,), ([],)], "token_ids array<int>")
    assert [r.decoded for r in decode_bytes(none, vocabulary).collect()] == [None, b""]


def test_digests_of_documents(spark, library, texts, tmp_path):
    spark.createDataFrame(list(enumerate(texts[:40])), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in byte_encoded_documents(spark, str(tmp_path)).collect():
        ids = library.encode_ordinary(texts[r.doc_id] or "")
        spelled = " ".join(map(str, ids)), texts[r.doc_id] or ""
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in spelled))


def test_perfect_hash_places_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64))
    table = PerfectHash(keys)
    assert sorted(table.places(keys).tolist()) == list(range(len(keys)))
    assert PerfectHash(keys[:0]).places(keys[:3]).tolist() == [-1, -1, -1]
