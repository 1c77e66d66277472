"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, tables_dir), works on all documents that the
stage before kept, and returns a table with the same columns; the last one adds
the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitguard.llm.decontamination import drop_leaks
from orbitguard.llm.near_duplicates import drop_near_duplicates
from orbitguard.llm.pieces import encode
from orbitguard.llm.quality import keep_good
from orbitguard.llm.queries import piece_model, read
from orbitguard.llm.secrets import mask_secrets
from orbitguard.session import new_run_dir


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop what the quality model rejects."""
    return keep_good(docs, read(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(docs, read(spark, tables_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask secrets; every document stays."""
    return mask_secrets(docs, read(spark, tables_dir, "secret_reviews"), "source")


def pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return encode(docs, piece_model())


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("pieces", pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written to the shared folder and read by the next."""
    docs, root = read(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
