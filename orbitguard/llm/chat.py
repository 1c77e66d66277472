"""Chat formatting with Spark expressions only.

    <|user|>text<|turn|>text<|end|><|assistant|>text<|end|>

Neighbouring turns of one role share a role mark; ``<|turn|>`` parts them. In
texts, ``&`` and ``<`` are written as ``&amp;`` and ``&lt;``, so no text can
hold a mark, and reading back restores every character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans) of each conversation (rows conv_id, turn, role, text).

    Turns are in order of ``turn``, nulls first, then role and text. Null roles
    and texts are empty. ``loss_spans`` holds the start and length, in code
    points of ``formatted``, of each assistant text. A repeated row is a turn
    of its own.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Merge neighbours of one role: each turn brings the marks between it and the turn before.
    begin = F.expr("""transform(turns, (t, i) -> named_struct(
        'mark', CASE WHEN i > 0 AND turns[i - 1].role = t.role THEN '<|turn|>'
                ELSE concat(CASE WHEN i > 0 THEN '<|end|>' ELSE '' END, '<|', replace(replace(t.role, '&', '&amp;'), '<', '&lt;'), '|>') END,
        'text', t.text, 'learned', t.role = 'assistant'))""")
    spans = F.expr("""aggregate(parts, named_struct('at', 0L, 'spans', CAST(array() AS array<struct<start: bigint, length: bigint>>)),
        (s, p) -> named_struct('at', s.at + length(p.mark) + length(p.text),
                               'spans', IF(p.learned, concat(s.spans, array(named_struct('start', s.at + length(p.mark), 'length', CAST(length(p.text) AS bigint)))), s.spans)),
        s -> s.spans)""")
    text = F.concat(F.array_join(F.expr("transform(parts, p -> concat(p.mark, p.text))"), ""), F.lit("<|end|>"))
    return turns.select("conv_id", begin.alias("parts")).select("conv_id", text.alias("formatted"), spans.alias("loss_spans"))


def read_chats(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` (role, text), read back from ``formatted``, and ``learned``, the text under the loss spans."""
    blocks = F.expr("transform(filter(split(formatted, '<[|]end[|]>'), b -> b <> ''), b -> substring(b, 3))")
    turns = F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.substr(b, F.locate("|>", b) + 2), "<[|]turn[|]>"),
        lambda t: F.struct(unescape(F.substring_index(b, "|>", 1)).alias("role"), unescape(t).alias("text")))))
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substr("formatted", (s.start + 1).cast("int"), s.length.cast("int")))), "")
    return formatted.withColumns({"turns": turns, "learned": learned})


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, what its formatted text holds when it is read back."""
    back = read_chats(format_chats(conversations))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
