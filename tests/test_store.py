"""Stores: a rerun replaces only the days it processed, also when a day is empty;
merging the same rows twice changes nothing; a night run twice is kept once."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from orbitguard.plans.nightly import history_backfill, nightly_run, trend_history_append
from orbitguard.plans.screening import conjunction_screen, conjunction_trends, risk_summary
from orbitguard.sources.store import TableStore, upsert_by_key

D1, D2 = dt.date(2026, 4, 1), dt.date(2026, 4, 2)


@pytest.mark.parametrize("source", ["parquet", "json"])
def test_rerun_replaces_days(spark, source):
    store = TableStore(spark, uuid.uuid4().hex)

    def put(rows, *days):
        df = spark.createDataFrame(rows, "v int, run_date date")
        written = store.replace("t", df, days, source=source, order=("v",))
        assert sorted(map(tuple, written.collect())) == sorted(rows)
        return sorted(map(tuple, store.read("t").collect()))

    assert put([], D1) == []
    assert put([(1, D1)], D1) == [(1, D1)]
    first = store.read("t").inputFiles()
    assert put([(2, D2)], D2) == [(1, D1), (2, D2)]
    assert set(first) < set(store.read("t").inputFiles())       # the other day keeps its file
    assert put([(3, D2), (4, D2)], D2) == [(1, D1), (3, D2), (4, D2)]
    assert put([], D2) == [(1, D1)]
    assert put([(5, D2)], D1, D2) == [(5, D2)]

    # Another session finds the table by name; so does an application whose catalogue is new.
    assert [tuple(r) for r in spark.newSession().table(store.name("t")).collect()] == [(5, D2)]
    spark.sql(f"DROP TABLE {store.name('t')}")
    assert [(r.v, r.run_date) for r in store.read("t").collect()] == [(5, D2)]


def test_a_filter_on_a_day_reads_one_folder(spark, sf0001):
    summary = risk_summary(spark, sf0001)
    day = summary.agg(F.max("run_date")).first()[0]
    plan = TableStore(spark, sf0001).read("risk_summary").where(F.col("run_date") == F.lit(day))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull" in plan and "InMemoryFileIndex(1 paths)" in plan


def test_upsert_is_idempotent(spark):
    schema = "k string, v int"
    store = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    new = spark.createDataFrame([("b", 20), ("c", 30)], schema)
    once = upsert_by_key(store, new, ["k"])
    twice = upsert_by_key(once, new, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(
        spark.createDataFrame([("a", 1), ("b", 20), ("c", 30)], schema).collect())


def test_a_night_run_twice_is_kept_once(spark, sf0001):
    whole = conjunction_screen(spark, sf0001)
    before = sorted(whole.collect())
    first = sorted(nightly_run(spark, sf0001).collect())
    assert sorted(nightly_run(spark, sf0001).collect()) == first
    assert sorted(TableStore(spark, sf0001).read("conjunctions").select(*whole.columns).collect()) == before
    rows = {r.table: r.rows for r in first}
    assert rows["conjunctions"] == sum(r.run_date == first[0].run_date for r in before) and rows["risk_summary"] == 1


def test_backfill_counts_what_is_stored_once(spark, sf0001):
    def counts():
        return {(r.table_name, r.run_date): r.row_count for r in history_backfill(spark, sf0001).collect()}
    first = counts()
    assert counts() == first and len({t for t, _ in first}) == 11
    nights = {d for _, d in first}
    assert len(first) == 11 * len(nights) and all(first["risk_summary", d] == 1 for d in nights)
    assert sum(n for (t, _), n in first.items() if t == "conjunction_screen") == conjunction_screen(spark, sf0001).count()


def test_history_appended_night_by_night_equals_the_trends(spark, tmp_path):
    # Two objects that meet on the second of three nights, made up for the test.
    rows = [(n, n, "U", 1.0, 0.0, 15.0, 7000.0 + (k if day != 2 else 0), 0.0, 0.0, dt.date(2026, 4, day), dt.datetime(2026, 4, day, 1))
            for day in (1, 2, 3) for n, k in (("a", 0), ("b", 300))]
    columns = "satellite_number string, satellite_name string, classification string, inclination double, eccentricity double, mean_motion double"
    spark.createDataFrame(rows, f"{columns}, x_km double, y_km double, z_km double, run_date date, computed_at timestamp").write.parquet(str(tmp_path / "sat_positions.parquet"))
    history = trend_history_append(spark, str(tmp_path))
    assert {(r.run_date.day, r.conjunction_count, r.critical_count, r.closest_km) for r in history.collect()} == {(1, 0, 0, None), (2, 2, 2, 0.0), (3, 0, 0, None)}
    trends = conjunction_trends(spark, str(tmp_path))
    assert sorted(map(repr, history.select(*trends.columns).collect())) == sorted(map(repr, trends.collect()))


def test_merge_writes_only_the_buckets_with_new_rows(spark):
    store, schema = TableStore(spark, uuid.uuid4().hex), "day int, k string, v int"

    def merge(rows):
        merged = store.merge("t", spark.createDataFrame(rows, schema), ["day", "k"], "day").collect()
        return {(r.day, r.k): r.v for r in merged}

    first = {(d, "a"): d for d in range(40)}
    assert merge([(d, k, v) for (d, k), v in first.items()]) == first
    files = {r.bucket: r.file for r in store.read("t").select("bucket", F.input_file_name().alias("file")).collect()}
    assert merge([(3, "a", 30), (3, "b", 31)]) == first | {(3, "a"): 30, (3, "b"): 31}
    after = {r.bucket: r.file for r in store.read("t").select("bucket", F.input_file_name().alias("file")).collect()}
    assert set(after) == set(files) and sum(after[b] != files[b] for b in files) == 1


def test_conjunctions_of_a_night_lie_in_files_that_do_not_overlap(spark, sf0001, monkeypatch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = conjunction_screen(spark, sf0001).withColumn("file", F.input_file_name()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files: dict[tuple, list[float]] = {}
    for r in rows:
        files.setdefault((r.run_date, r.file), []).append(r.distance_km)
    assert all(km == sorted(km) for km in files.values()) and len(files) > len({day for day, _ in files})
    for day in {day for day, _ in files}:
        ends = sorted((km[0], km[-1]) for (d, _), km in files.items() if d == day)
        assert all(a[1] <= b[0] for a, b in zip(ends, ends[1:], strict=False))
