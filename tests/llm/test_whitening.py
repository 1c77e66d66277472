"""Whitened vectors equal those of a local eigendecomposition, on small vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orbitguard.llm import whitening


def test_whitened_vectors_equal_a_local_solution(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 64)      # so that these few rows fill several blocks and tasks
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 6)) @ rng.normal(size=(6, 8)) + 5
    x[:600] = x[0]                                        # many equal vectors
    odd = [(9000, None), (9001, [float("nan")] * 8), (9002, [None] * 8), (9003, [1.0]), (9004, [float("inf")] * 8), (9005, [])]
    rows = [(k % 1400, v.tolist()) for k, v in enumerate(x)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("whitened", F.lit("own column")).withColumn("row", F.lit(1)).repartition(5)
    done = whitening.whiten(table, components=7)
    found = done.rows.collect()
    assert done.rows.columns == ["vec_id", "embedding", "row", "whitened"]
    assert (done.n, len(found), done.identity_error < 1e-9) == (1500, 1500, True)
    assert np.allclose(done.sums, x.sum(0))

    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / 1500)
    values, directions = values[::-1][:6], directions[:, ::-1][:, :6]     # the last two directions are empty
    assert np.allclose(done.explained, values / values.sum())
    got, own = np.array([r.whitened for r in found]), np.array([r.embedding for r in found])
    expected = (own - x.mean(0)) @ directions / np.sqrt(values)
    assert np.allclose(got * np.sign(got[0]), expected * np.sign(expected[0]), atol=1e-8)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])]])
def test_without_usable_vectors_there_is_nothing_to_whiten(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")) is None


def test_equal_vectors_have_no_component(spark):
    done = whitening.whiten(spark.createDataFrame([(k, [1.0, 2.0]) for k in range(5)], "vec_id long, embedding array<double>"))
    assert [r.whitened for r in done.rows.collect()] == [[]] * 5
