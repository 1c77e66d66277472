"""Secrets in texts: candidates by shape, a random forest against false positives.

Any long run of letters and digits may be a credential, and so may any value
that is given to a credential's name or stands as the password in a URL. A forest, trained on
labelled findings, tells keys from long words, numbers and identifiers by
length, character transitions, dictionary coverage, the path of the text and
the words next to the candidate.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitguard.session import new_run_dir

DICTIONARY = 5_000        # most frequent words in the dictionary
TRAINING = 20_000         # labelled findings that the forest is trained on, at most
PLAIN = 4_000             # words and numbers of the documents among them, where reviewed findings are at hand
MASK = "<secret>"

_CANDIDATE = re.compile(r"[A-Za-z0-9_+/=~-]{16,}")
_GIVEN = re.compile(r"[:=]+>?\s*(?:(?:bearer|basic)\s+)?", re.I)
_VALUE = re.compile(r"\"((?:\\.|[^\"\\\n])++)\"|'((?:\\.|[^'\\\n])++)'|`([^`\n]++)`|[\"'`]*+(\S+)")
_IN_URL = re.compile(r"://[^\s/:@]*:([^\s/]+)@")
_NAME = r"(?:key|token|secret|passw(?:or)?d|pwd|auth|credential|bearer)\w*[\"'`]?\s*(?:[:=]+>?)?\s*(?:(?:bearer|basic)\s+)?[\"'`]?"
_AFTER_NAME = re.compile(f"{_NAME}$", re.I)
_NAMED = re.compile(rf"(?:{_NAME}|://[^\s/:@]*:)$", re.I)
_ASSIGNED = re.compile(r"(?:[:=]|=>)\s*[\"'`]?$")
_SAMPLE_PATH = re.compile(r"test|example|sample|mock|fixture|demo|doc", re.I)
_KINDS = re.compile("[A-Za-z]"), re.compile("[0-9]"), re.compile("[!#$%&*@^]")
FINDING = "doc_id long, start int, length int, value_sha256 string, letters boolean, digits boolean, signs boolean, stats array<double>"
AROUND = 24               # characters looked at before and after a candidate


def spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate; one may lie in another."""
    found = {m.span() for m in _CANDIDATE.finditer(text)} | {m.span(1) for m in _IN_URL.finditer(text)}
    end = 0
    for m in _GIVEN.finditer(text):
        if m.start() >= end and _AFTER_NAME.search(text[max(0, m.start() - AROUND):m.end()]) and (value := _VALUE.match(text, m.end())):
            a, end = value.span(value.lastindex)
            kept = len(value[4].rstrip("\"'`,;")) if value.lastindex == 4 else end - a
            if kept:
                found.add((a, a + kept))
    return sorted(found)


class Prose:
    """Character transitions and frequent words of ordinary text."""

    def __init__(self, words: Iterable[str], pairs: dict[str, int]):
        """``pairs`` counts each two letters that follow one another."""
        self.words = {w for w in words if len(w) >= 3}
        counts = np.ones((128, 128))
        for (a, b), n in pairs.items():
            counts[ord(a), ord(b)] += n
        self.log = np.log(counts / counts.sum(1, keepdims=True))

    def covered(self, value: str) -> float:
        """Share of the candidate's characters that lie in dictionary words."""
        low, at, held = value.lower(), 0, 0
        while at < len(low):
            size = next((n for n in range(min(12, len(low) - at), 2, -1) if low[at:at + n] in self.words), 0)
            held += size
            at += size or 1
        return held / len(value)

    def stats(self, value: str, before: str, after: str, path: str) -> list[float]:
        codes = np.minimum(np.frombuffer(value.lower().encode("utf-32-le"), np.uint32), 127)
        kinds = np.array([0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in value])
        n = len(codes)
        _, counts = np.unique(codes, return_counts=True)
        return [float(min(n, 512)), float(self.log[codes[:-1], codes[1:]].sum() / max(n - 1, 1)), float((kinds[1:] != kinds[:-1]).sum() / max(n - 1, 1)), float((kinds == 0).mean()),
                float((kinds == 2).mean()), float((kinds == 3).mean()), float(-(counts / n * np.log2(counts / n)).sum()), self.covered(value),
                float(bool(_NAMED.search(before))), float(bool(_ASSIGNED.search(before))), float(after[:1] in "\"'`@" and after != ""), float(bool(_SAMPLE_PATH.search(path)))]


def learn_prose(documents: DataFrame) -> Prose:
    """Count the words of all documents; the dictionary and the character transitions come from these counts."""
    spark = documents.sparkSession
    path = f"{new_run_dir(spark, 'prose')}/words"
    words = documents.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<![\w])[a-z]{2,15}(?![\w])"), F.lit(0))).alias("word"))
    words.groupBy("word").count().write.parquet(path)
    counts = spark.read.schema("word string, count long").parquet(path)
    pairs = counts.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), k -> substring(word, k, 2))")).alias("pair"), "count").groupBy("pair").agg(F.sum("count"))
    return Prose([r.word for r in counts.orderBy(F.desc("count"), "word").limit(DICTIONARY).collect()], dict(pairs.collect()))


def candidates(documents: DataFrame, prose: Prose, path_col: str | None = None) -> DataFrame:
    """Every candidate of each whole text: its place (in characters), digest, kinds of characters and statistics, never the value itself."""
    path = F.coalesce(F.col(path_col).cast("string"), F.lit("")) if path_col else F.lit("")
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.bool_(), pa.bool_(), pa.bool_(), pa.list_(pa.float64()))
    names = ["doc_id", "start", "length", "value_sha256", "letters", "digits", "signs", "stats"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, path in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for a, b in spans(text or ""):
                    value = text[a:b]
                    rows.append((doc, a, b - a, sha256(value.encode()).hexdigest(), *(bool(k.search(value)) for k in _KINDS),
                                 prose.stats(value, text[max(0, a - AROUND):a], text[b:b + AROUND], path)))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=names)
    return documents.select(F.col("doc_id").cast("long"), "text", path.alias("path")).where("doc_id IS NOT NULL").mapInArrow(run, FINDING)


def reviewed_findings(reviews: DataFrame, prose: Prose) -> DataFrame:
    """Labelled candidates from reviews (finding_id, value, context, label, reviewed_at).

    Of reviews of one value in one context the latest counts, then the largest
    finding_id. Rows with a null value, context or label are left out.
    """
    latest = (reviews.where("value IS NOT NULL AND context IS NOT NULL AND label IN (0, 1)").groupBy("value", "context")
              .agg(F.max(F.struct("reviewed_at", "finding_id", "label")).alias("last"))
              .select(F.col("last.finding_id").alias("doc_id"), F.col("context").alias("text"), F.sha2(F.col("value").cast("binary"), 256).alias("value_sha256"), F.col("last.label").cast("double").alias("label")))
    return candidates(latest, prose).join(latest.select("doc_id", "value_sha256", "label"), ["doc_id", "value_sha256"])


def first_labels(found: DataFrame) -> DataFrame:
    """Labelled findings to begin with, where no reviewed ones are at hand.

    A value of letters mixed with digits or signs that is assigned to a
    credential's name, or is the password in a URL, is a secret; any other value
    without digits or without letters is none. Other findings stay unlabelled, and the forest decides on them.
    """
    letters, digits = F.col("letters"), F.col("digits")
    named = (F.col("stats")[8] == 1) & ((F.col("stats")[9] == 1) | (F.col("stats")[10] == 1))
    return found.withColumn("label", F.when(letters & (digits | F.col("signs")) & named, 1.0).when(~letters | ~digits, 0.0)).where("label IS NOT NULL")


def train_forest(labelled: DataFrame) -> RandomForestClassificationModel | None:
    """Train on at most TRAINING findings (stats, label), equally many of each label as far as there are; None without both labels.

    A value that many texts repeat counts once for each label.
    """
    part = labelled.groupBy("label", F.xxhash64("value_sha256").alias("h")).agg(F.min("stats").alias("stats"))
    some = part.where("label = 1").orderBy("h").limit(TRAINING // 2).unionByName(part.where("label = 0").orderBy("h").limit(TRAINING // 2))
    rows = some.select(F.col("label").cast("double").alias("label"), array_to_vector("stats").alias("features"))
    if rows.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=20, maxDepth=6, seed=3, featureSubsetStrategy="sqrt").fit(rows)


def find_secrets(documents: DataFrame, reviews: DataFrame | None = None, path_col: str | None = None) -> DataFrame:
    """(doc_id, start, length, value_sha256, score) of each secret in the texts.

    The forest learns from ``reviews`` (see ``reviewed_findings``) and from plain
    words and numbers; without reviews, from ``first_labels``. Where there is no example of one of the labels,
    every candidate that ``first_labels`` calls a secret counts. A finding may lie in another one. Values are returned as digests only. Null and empty texts have no findings; rows
    without an id are left out.
    """
    spark = documents.sparkSession
    root = new_run_dir(spark, "secrets")
    path = f"{root}/candidates"
    prose = learn_prose(documents)
    candidates(documents, prose, path_col).write.parquet(path)
    found = spark.read.schema(FINDING).parquet(path)
    known = first_labels(found)
    if reviews is not None:     # reviewers see few ordinary words and numbers, which make up most candidates
        plain = known.where("label = 0").groupBy("value_sha256").agg(F.min("stats").alias("stats")).orderBy(F.xxhash64("value_sha256")).limit(PLAIN)
        known = reviewed_findings(reviews, prose).select("label", "value_sha256", "stats").unionByName(plain.withColumn("label", F.lit(0.0)))
        known.write.parquet(f"{root}/labelled")      # the forest reads its findings several times
        known = spark.read.schema(known.schema).parquet(f"{root}/labelled")
    forest = train_forest(known)
    if forest is None:
        scored = first_labels(found).withColumn("score", F.col("label"))
    else:
        scored = forest.transform(found.withColumn("features", array_to_vector("stats"))).withColumn("score", vector_to_array("probability")[1])
    return scored.where("score >= 0.5").select("doc_id", "start", "length", "value_sha256", "score")


def mask_secrets(documents: DataFrame, reviews: DataFrame | None = None, path_col: str | None = None) -> DataFrame:
    """The documents with MASK in the place of each secret; ``n_chars``, if there is such a column, is the new length.

    Secrets are looked up by text, so rows that share an id, or have none, each
    get the masks of their own text. Null and empty texts stay as they are.
    """
    # Findings that overlap are masked as one.
    order = Window.partitionBy("doc_id").orderBy("start", "length")
    end = F.col("start") + F.col("length")
    texts = documents.select(F.xxhash64("text").alias("doc_id"), "text", (F.col(path_col) if path_col else F.lit("")).alias("path"))
    found = (find_secrets(texts, reviews, "path").select("doc_id", "start", "length").distinct()
             .withColumn("before", F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("part", F.sum(F.when(F.col("start") < F.col("before"), 0).otherwise(1)).over(order))
             .groupBy("doc_id", "part").agg(F.min("start").alias("start"), (F.max(end) - F.min("start")).alias("length")))
    spans = found.groupBy(F.col("doc_id").alias("key")).agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans"))
    # Each piece reaches from the end of the secret before to the start of this one.
    pieces = F.expr(f"""concat(array_join(transform(spans, (s, i) -> concat(
        substring(own.text, IF(i = 0, 0, spans[i - 1].start + spans[i - 1].length) + 1, s.start - IF(i = 0, 0, spans[i - 1].start + spans[i - 1].length)), '{MASK}')), ''),
        substring(own.text, spans[size(spans) - 1].start + spans[size(spans) - 1].length + 1))""")
    own = documents.select(F.struct("*").alias("own"), F.xxhash64("text").alias("key")).join(spans, "key", "left")
    masked = own.withColumn("masked", F.when(F.col("spans").isNull(), F.col("own.text")).otherwise(pieces))
    changed = {"text": F.col("masked")}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(F.col("spans").isNull(), F.col("own.n_chars")).otherwise(F.length("masked")).cast(documents.schema["n_chars"].dataType)
    return masked.select(*[changed.get(c, F.col("own")[c]).alias(c) for c in documents.columns])
