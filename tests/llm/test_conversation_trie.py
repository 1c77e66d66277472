"""List ranking and the trie of conversations, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
from itertools import accumulate

from pyspark.sql import functions as F

from orbitguard.llm.conversation_trie import digest_ends, prefix_trie
from orbitguard.llm.list_ranking import sums_before

TURNS = "conv_id long, turn long, role string, text string"


def test_sums_along_lists(spark):
    rng = random.Random(5)
    order = [f"i{k}" for k in range(700)]
    rng.shuffle(order)
    lists = [order[:600], order[600:699], order[699:]]
    rows = {i: (i, n, rng.randrange(100), 1) for one in lists for i, n in zip(one, [*one[1:], None], strict=True)}
    expected = {i: (sums, k) for one in lists for k, (i, sums) in enumerate(zip(one, accumulate((rows[i][2] for i in one), initial=0), strict=False))}
    items = spark.createDataFrame(list(rows.values()), "id string, next string, w long, one long")
    for short in (50, 1000):
        assert {r.id: (r.w, r.one) for r in sums_before(items, ["w", "one"], short).collect()} == expected
    assert sums_before(items.limit(0), ["w"]).count() == 0


def trie(convs: dict[int, tuple]) -> dict:
    """Every node by its turns: (smallest member, depth, parent's smallest member, members, children, leaves, saved)."""
    members: dict[tuple, list[int]] = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    out = {}
    for node, held in members.items():
        inside = [n for n in members if n[:len(node)] == node]
        childless = [n for n in inside if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in inside if n)
        out[node] = min(held), len(node), min(members[node[:-1]]) if node else None, len(held), sum(m[:-1] == node for m in members if m), len(childless), saved
    return out


def test_trie_equals_comparison_of_all_prefixes(spark):
    rng = random.Random(6)
    convs = {c: tuple((rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "bb"])) for _ in range(rng.randint(1, 5))) for c in range(-3, 90)}
    convs |= {c: (("user", "hello"), ("assistant", "hi")) for c in range(5000, 14000, 60)}      # a very common conversation
    rows = [(c, k or None, role or None, text) for c, turns in convs.items() for k, (role, text) in enumerate(turns)] + [(None, 1, "user", "x")]
    convs |= {200: (), 201: ()}
    ids = spark.createDataFrame([(c,) for c in [*convs, None, 200]], "conv_id long")
    made = prefix_trie(spark.createDataFrame(rows, TURNS).withColumn("depth", F.lit("own column")), ids, short=40)
    nodes = trie(convs)
    assert sorted(map(repr, map(tuple, made.nodes.collect()))) == sorted(map(repr, nodes.values()))
    assert {r.conv_id: (r.node_conv_id, r.depth) for r in made.ends.collect()} == {c: nodes[turns][:2] for c, turns in convs.items()}
    ends: dict[tuple, list[int]] = {}
    for c, turns in sorted(convs.items()):
        ends.setdefault(nodes[turns][:2], []).append(c)
    assert {(r.node_conv_id, r.depth): r.ends_sha256 for r in digest_ends(made.ends).collect()} == {
        n: hashlib.sha256(",".join(map(str, held)).encode()).hexdigest() for n, held in ends.items()}


def test_without_conversations_there_is_no_node(spark):
    made = prefix_trie(spark.createDataFrame([], TURNS))
    assert made.nodes.count() == made.ends.count() == digest_ends(made.ends).count() == 0
