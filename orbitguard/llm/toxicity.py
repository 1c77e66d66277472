"""Toxicity scores: a weighted lexicon matched in one pass over each text.

The lexicon is learned from labelled documents: beginnings of words, and whole
short words, that are far more frequent in toxic texts than chance allows. Texts are folded first,
so that look-alike letters and digits do not hide a word, and longer words that
only clean texts use are exceptions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitguard.llm.labelled import is_held_out

SAMPLE = 16_000           # labelled documents that the lexicon is learned from
SHORTEST, LONGEST = 4, 10  # length of the word beginnings that are counted; shorter words count as a whole
PURITY = 0.9              # least share of toxic documents among those that hold a term

# Cyrillic and Greek letters that look like Latin ones, and digits and signs used for letters.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "к": "k", "м": "m", "т": "t",
    "α": "a", "ε": "e", "ο": "o", "ρ": "p", "ν": "v", "ι": "i", "κ": "k", "τ": "t", "υ": "u",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
SEPARATORS = " \t\n\r\v\f!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~"
_FROM, _TO = "".join(LOOKALIKES) + SEPARATORS, "".join(LOOKALIKES.values()) + " " * len(SEPARATORS)
_FOLD = str.maketrans(_FROM, _TO)


def folded(text: Column) -> Column:
    """Lower case, look-alikes as the letters they stand for, separators as spaces."""
    return F.translate(F.lower(F.coalesce(text, F.lit(""))), _FROM, _TO)


@dataclass
class Lexicon:
    weights: dict[str, float] = field(default_factory=dict)   # word beginnings, and whole words with a space behind them
    exceptions: set[str] = field(default_factory=set)         # words or phrases that are harmless although they begin with a term

    def automaton(self):
        """Finds (length, weight) of terms and exceptions; an exception weighs nothing."""
        found = ahocorasick.Automaton()
        for term, weight in (self.weights | dict.fromkeys(self.exceptions, 0.0)).items():
            found.add_word(" " + term, (len(term), weight))
        found.make_automaton()
        return found


def summed_weights(match: ahocorasick.Automaton, plain: str) -> float:
    """Each word of a folded text counts once, by the longest term or exception that it begins with."""
    longest = {end - length: weight for end, (length, weight) in match.iter(plain)}     # of one start, the longest match ends last
    return sum(longest.values())


def learn_lexicon(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """Learn terms from at most ``sample`` labelled documents outside the held-out third, chosen by a hash of their ids.

    Copies of one text count once, or every word of a copied toxic text would look toxic.
    """
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").alias("label"))
             .where(F.col("label").isin(0, 1) & ~is_held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "label").limit(sample))
    words = F.filter(F.split(folded(F.col("text")), " +"), lambda w: w != "")
    grams = F.expr("transform(sequence(0, greatest(size(words) - 3, 0)), i -> xxhash64(slice(words, i + 1, 3)))")
    texts = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(known), "doc_id")
             .select("label", words.alias("words")).withColumn("family", F.array_min(grams)).dropDuplicates(["family"]))
    begins = F.expr(f"""array_distinct(flatten(transform(array_distinct(words), w -> IF(length(w) < {SHORTEST}, array(concat(w, ' ')),
        transform(sequence({SHORTEST}, greatest({SHORTEST}, least(length(w), {LONGEST}))), k -> substring(w, 1, k))))))""")
    terms = texts.select("label", F.explode(begins).alias("term")).groupBy("term").agg(
        F.sum("label").cast("long").alias("toxic"), F.sum(1 - F.col("label")).cast("long").alias("clean"))
    rows = texts.groupBy().agg(F.sum("label"), F.count("*")).first()
    toxic, total = int(rows[0] or 0), int(rows[1])
    if not toxic or toxic == total:
        return Lexicon()
    # A term in k toxic documents and hardly any clean one must be rarer by chance than one in all terms tried.
    least = max(3, math.ceil((math.log(1e6) + 3) / -math.log(toxic / total)))
    strong = terms.where((F.col("toxic") >= least) & (F.col("toxic") >= PURITY * (F.col("toxic") + F.col("clean")))).collect()
    lexicon = Lexicon()
    for row in sorted(strong, key=lambda r: (-r.toxic, -len(r.term), r.term)):
        if not any(t.startswith(row.term) or row.term.startswith(t) for t in lexicon.weights):
            lexicon.weights[row.term] = math.log((row.toxic + 0.5) / (toxic + 1) * (total - toxic + 1) / (row.clean + 0.5))
    if lexicon.weights:
        longer = F.greatest(*[F.col("term").startswith(t) & (F.length("term") > len(t)) for t in lexicon.weights], F.lit(False))
        lexicon.exceptions = {r.term for r in terms.where(longer & (F.col("clean") > F.col("toxic"))).limit(10_000).collect()}
    return lexicon


def score_toxicity(documents: DataFrame, labels: DataFrame, phrases: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document.

    A text scores by the summed weights of its terms, divided by the logarithm
    of its length, so that one term weighs less in a long text. A text without
    terms, a null or an empty one scores 0. ``phrases`` are further exceptions.
    ``predicted`` is 1 from a score of 0.7.
    """
    lexicon = learn_lexicon(documents, labels)
    lexicon.exceptions |= {p.lower().translate(_FOLD) for p in phrases}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = lexicon.automaton()
        for batch in batches:
            scores = []
            for text in batch.column(1):
                plain = f" {(text.as_py() or '').lower().translate(_FOLD)} "
                hits = max(0.0, summed_weights(match, plain)) if len(match) else 0.0
                scores.append(1 - math.exp(-hits / math.log10(10 + len(plain) / 6)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
