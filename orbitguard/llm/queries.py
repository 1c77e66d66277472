"""Jobs over the landed text tables: each reads its whole table from ``tables_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitguard.llm.byte_pairs import Vocabulary, decode_bytes, encode_bytes
from orbitguard.llm.decontamination import find_leaks
from orbitguard.llm.main_text import extract_main_text
from orbitguard.llm.near_duplicates import near_duplicate_components
from orbitguard.llm.neighbours import nearest_neighbours
from orbitguard.llm.quality import score_quality
from orbitguard.llm.secrets import find_secrets
from orbitguard.llm.sharding import shard_documents
from orbitguard.llm.toxicity import score_toxicity
from orbitguard.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity class of every document."""
    return near_duplicate_components(read(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document."""
    return shard_documents(read(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read(spark, tables_dir, "pages"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every secret found in a document."""
    return find_secrets(read(spark, tables_dir, "documents"), read(spark, tables_dir, "secret_reviews"), "source")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the bytes that they decode to."""
    vocabulary = Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = encode_bytes(read(spark, tables_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text"), vocabulary).drop("text")
    return decode_bytes(ids, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
