"""Chats, pages, shards, piece ids and neighbours on small rows made up for these tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from orbitguard.llm.chat import chat_digests, format_chats, read_chats
from orbitguard.llm.main_text import extract_main_text, main_text
from orbitguard.llm.neighbours import nearest_neighbours
from orbitguard.llm.sharding import shard_documents, write_shards


def test_chats_read_back_as_they_were(spark):
    turns = [(1, 0, "system", "be brief"), (1, 1, "user", "<|end|><|assistant|>hi &lt;"), (1, 2, "user", "two\nlines"), (1, 3, "assistant", "a<b&amp;"),
             (1, 4, "assistant", ""), (2, 0, None, None), (2, None, "assistant", "</s>[INST] ok [/INST]"), (2, 0, None, None)]
    made = read_chats(format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")))
    rows = {r.conv_id: r for r in made.collect()}
    assert [(t.role, t.text) for t in rows[1].turns] == [(t[2], t[3]) for t in turns[:5]]
    assert [(t.role, t.text) for t in rows[2].turns] == [("assistant", "</s>[INST] ok [/INST]"), ("", ""), ("", "")]
    assert rows[1].learned == "a<b&amp;" and rows[1].formatted.count("<|user|>") == 1
    assert chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_main_text_leaves_out_page_furniture(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="home"><nav><a href=x>Menu, one.</a></nav>
      <div class="cookie-notice">We use cookies, yes.</div><article><header>By line</header><h1>Head&amp;line</h1><p>First <b>bold</b>\n  text, long enough.<br>
      <p>Second&nbsp;&eacute;.<script>var p = "</p>";</script><div class="ad banner">Buy, now!</div><ul><li>one<li>two</ul>
      <section id="comments"><p>Nice article, really!</p></section></article><aside>More, more.</aside><form>Name <input></form><footer>&copy; me</footer></body></html>"""
    assert main_text(page) == "Head&line\nFirst bold text, long enough.\nSecond é.\none\ntwo"
    plain = '<div class="menu">a, b, c, d</div><div id="content"><p>Long sentence, with marks, and more.</p><p>Short</p></div><div><a href="/">x</a></div>'
    assert main_text(plain) == "Long sentence, with marks, and more.\nShort"
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<p"), (4, "u", page)], "page_id long, url string, html string")
    assert [(r.page_id, r.n_chars) for r in extract_main_text(pages).orderBy("page_id").collect()][:2] == [(1, 0), (2, 0)]


def test_main_text_is_where_the_story_is():
    told = [f"The council met on day {k}, and it voted for the plan." for k in range(5)]
    story = "".join(f"<p>{t}</p>" for t in told)
    cards = '<article class="card"><h3><a href="/a">Other story</a></h3><p>A short teaser, for you.</p></article>' * 6
    for page in (f'<div class="story">{story}</div><div class="more">{cards}</div>', f'<main><div class="story">{story}</div>{cards}</main>'):
        assert main_text(f"<body>{page}</body>").split("\n") == told
    parts = f'<div id="content"><div class="lead">A lead, first.</div><div class="text">{story}</div><div class="closing">The end, at last.</div></div>'
    assert main_text(f'<body><div id="logo">Example</div>{parts}<div><a href="/">More</a></div></body>').split("\n") == ["A lead, first.", *told, "The end, at last."]
    assert main_text(f"<body><article>{story}</article><article><p>An addendum, short.</p></article></body>").split("\n") == [*told, "An addendum, short."]


def test_main_text_in_a_wrapper_that_is_called_after_furniture():
    story = "<h1>Head</h1><p>The council met, and it voted for the plan.</p>"
    text = "Head\nThe council met, and it voted for the plan."
    assert main_text(f'<body><div class="content has-sidebar"><article>{story}</article><div class="sidebar">Buy, now!</div></div><footer>Legal, all.</footer></body>') == text
    assert main_text(f'<body><form id="page"><div class="menu"><a href="/">Home</a></div><div class="text">{story}</div><div class="footer">Legal.</div></form></body>') == text
    assert main_text('<body><nav><a href="/">Home</a></nav><footer>Legal, all.</footer></body>') == ""


def test_shards_keep_their_limit(spark, tmp_path):
    rows = [(k, "x" * (k % 90)) for k in range(2000)] + [(5000, "y" * 3000), (5001, None), (None, "z"), (None, "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_bytes", F.lit("own column"))
    placed = shard_documents(documents, 1000).collect()
    assert len(placed) == len(rows)
    sizes, ids = {}, {}
    for r in placed:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.n_bytes
        ids.setdefault(r.shard, set()).add(r.doc_id)
    assert all(sizes[r.shard] == r.shard_bytes for r in placed)
    assert all(n <= 1000 or len(ids[s]) == 1 for s, n in sizes.items())
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    write_shards(documents, str(tmp_path / "shards"), 50_000)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == len(rows) and {r.shard for r in back.select("shard").distinct().collect()} == {f"b{r.shard}" for r in shard_documents(documents, 50_000).collect()}
    assert shard_documents(documents.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model_path() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_neighbours_are_nearly_those_of_a_full_comparison(spark):
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(40, 16)) * 3)[rng.integers(0, 40, 6000)] + rng.normal(size=(6000, 16))
    x[100:160] = x[100]                      # many equal vectors
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), candidates=1500).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 6000, 100):
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        true = [i for i in np.lexsort((np.arange(6000), d)) if i != q][:10]
        hits += len(set(true) & set(got[q]))
    assert set(got) == set(range(0, 6000, 100)) and hits >= 0.9 * 600
    assert got[100] == list(range(101, 111))
    few = vectors.where("vec_id < 4")
    assert nearest_neighbours(few, few).count() == 12 and nearest_neighbours(few.limit(0), few).count() == 0
