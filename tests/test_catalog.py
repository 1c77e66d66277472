"""Catalogue text extraction and element decoding on made-up documents."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from orbitguard.functions.texts import decimal_number, instant

DAY = dt.date(2026, 4, 1)
L1 = "1 00005U 58002B   00179.78495062  .00000023  00000-0  28098-4 0  4753"
L2 = "2 00005  34.2682 348.7242 1859667 331.7664  19.3264 10.82419157413667"


def _docs(spark, bodies):
    # Made-up landed documents for the test.
    rows = [(i, DAY, dt.datetime(2026, 4, 1, 0, i), "mirror", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "doc_id long, fetched_date date, fetched_at timestamp, "
                                       "source string, body string")


def test_only_decimal_numbers_and_whole_instants_are_read(spark):
    texts = ["1.5", " -2e3 ", ".5", "7.", "1.5d", "NaN", "Infinity", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(decimal_number(F.col("t"))).collect()] == [1.5, -2000.0, 0.5, 7.0, None, None, None, None, None]
    df = spark.createDataFrame([("2026-03-05T01:40:00Z",), ("12:30",), ("2026",), ("x",)], "t string")
    assert [r[0] is not None for r in df.select(instant(F.col("t"))).collect()] == [True, False, False, False]
