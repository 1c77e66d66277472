"""Grid join edge cases: exact class limits, cell corners, repeated numbers,
dense cells in several tasks, and the plan shape."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orbitguard.operators import summaries as summ
from orbitguard.operators.screening import close_pairs, conjunction_screen, screen_points
from orbitguard.plans import routes
from orbitguard.sources.tables import SCHEMAS, read_table

DAY = dt.date(2026, 4, 14)


def _points(spark, rows):
    return spark.createDataFrame(
        [(DAY, n, f"OBJ {n}", x, y, z) for n, x, y, z in rows],
        "run_date date, satellite_number string, satellite_name string, x_km double, y_km double, z_km double")


def test_limits_and_corner(spark):
    pts = _points(spark, [
        ("a", 7000.0, 0.0, 0.0), ("b", 7000.0, 0.0, 0.0),      # distance 0
        ("c", 7100.0, 0.0, 0.0), ("d", 7110.0, 0.0, 0.0),      # exactly 10
        ("e", 7300.0, 0.0, 0.0), ("f", 7330.0, 0.0, 0.0),      # exactly 30
        ("g", 7500.0, 0.0, 0.0), ("h", 7550.0, 0.0, 0.0),      # exactly 50: no pair
        ("i", -1.0, -1.0, -1.0), ("j", 1.0, 1.0, 1.0),         # across the cell corner
    ])
    got = {(r.target_number, r.threat_number): (r.distance_km, r.risk_level)
           for r in screen_points(pts).collect()}
    assert got[("a", "b")] == (0.0, "CRITICAL") and got[("b", "a")] == (0.0, "CRITICAL")
    assert got[("c", "d")] == (10.0, "CAUTION")
    assert got[("e", "f")] == (30.0, "SAFE")
    assert ("g", "h") not in got
    assert ("i", "j") in got and ("j", "i") in got
    assert len(got) == 8


def test_dense_cell_equals_comparison_of_all_pairs(spark):
    rows = [(str(i), 7000.0 + 9 * (i % 7), 8.0 * (i % 5), 30.0 * (i % 3)) for i in range(60)]
    rows += [(str(100 + i), 7000.0 + 40.0 * i, 20.0, 0.0) for i in range(10)]
    pts = _points(spark, rows).selectExpr("run_date", "satellite_number AS number",
                                          "satellite_name AS name", "x_km", "y_km", "z_km")
    found = sorted((r.target_number, r.threat_number) for r in close_pairs(pts).collect())
    assert found == sorted((a[0], b[0]) for a in rows for b in rows
                           if a[0] != b[0] and sum((x - y) ** 2 for x, y in zip(a[1:], b[1:])) < 2500)


def _cloud(spark, n, spread):
    """A made-up debris cloud in a few cells, with whole coordinates."""
    rng = np.random.default_rng(3)
    at = rng.integers(0, spread, (n, 3)).astype(float) + [7000.0, 0.0, 0.0]
    rows = pd.DataFrame({"run_date": [DAY] * n, "number": [str(k) for k in range(n)], "name": "DEB", "x_km": at[:, 0], "y_km": at[:, 1], "z_km": at[:, 2]})
    return at, spark.createDataFrame(rows, "run_date date, number string, name string, x_km double, y_km double, z_km double")


def test_cut_cells_equal_comparison_of_all_pairs(spark):
    at, pts = _cloud(spark, 700, 120)
    apart = np.sqrt(((at[:, None] - at[None]) ** 2).sum(2))
    expected = {(str(a), str(b)) for a, b in np.argwhere(apart < 30) if a != b}
    for cell_points in (7, 40, 100_000):
        found = [(r.target_number, r.threat_number) for r in close_pairs(pts, 30.0, cell_points).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_one_dense_cell_is_dealt_to_several_tasks(spark):
    """20,000 objects in one cell; distances are counted, not collected."""
    at, pts = _cloud(spark, 20_000, 49)
    pts = pts.withColumn("x_km", F.col("x_km") + 0.0)
    near = close_pairs(pts, 50.0).where("distance_km < 2")
    expected = sum(int((((at[k:k + 500, None] - at[None]) ** 2).sum(2) < 4).sum()) for k in range(0, len(at), 500)) - len(at)
    tasks = near.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(t["count"] for t in tasks) == expected and len(tasks) > 4


def _plan(df):
    return df._jdf.queryExecution().toString()


def test_plan_has_no_nested_loop(spark, sf0001):
    plan = _plan(conjunction_screen(read_table(spark, sf0001, "sat_positions")))
    assert "ShuffledHashJoin" in plan and "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_per_night_top_k_is_limited_before_the_shuffle(spark, sf0001):
    conjunctions = spark.createDataFrame([], conjunction_screen(read_table(spark, sf0001, "sat_positions")).schema)
    for rank in (summ.top_critical_pairs, summ.most_dangerous_satellites):
        plan = _plan(rank(conjunctions))
        assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("route", [routes.closest_conjunctions, routes.density_ranking, routes.distribution_ranking, routes.dangerous_top,
                                   routes.latest_summary, routes.top_recommendations])
def test_routes_read_one_night(spark, sf0001, route):
    latest = routes.latest_run_date(spark, sf0001).first().latest_run_date
    scans = re.findall(r"FileScan parquet .*?sat_positions.*?PushedFilters: \[(.*?)\], ReadSchema", route(spark, sf0001)._jdf.queryExecution().executedPlan().toString())
    assert scans and all(f"EqualTo(run_date,{latest}" in s for s in scans)


def test_a_night_without_conjunctions_is_stepped_over(spark, tmp_path):
    # Objects a and b meet on the first of two nights; made up for the test.
    rows = [(n, n, "U", 1.0, 0.0, 15.0, x, 0.0, 0.0, dt.date(2026, 4, day), dt.datetime(2026, 4, day, 1)) for day, n, x in
            ((1, "a", 7000.0), (1, "b", 7001.0), (2, "a", 7000.0), (2, "b", 7900.0))]
    spark.createDataFrame(rows, SCHEMAS["sat_positions"]).write.parquet(str(tmp_path / "sat_positions.parquet"))
    assert routes.latest_run_date(spark, str(tmp_path)).first().latest_run_date == dt.date(2026, 4, 1)
    assert [r.distance_km for r in routes.closest_conjunctions(spark, str(tmp_path)).collect()] == [1.0, 1.0]
    empty = tmp_path / "empty"
    spark.createDataFrame([], SCHEMAS["sat_positions"]).write.parquet(str(empty / "sat_positions.parquet"))
    assert routes.latest_run_date(spark, str(empty)).count() == routes.latest_summary(spark, str(empty)).count() == 0


def _shuffled_rows(plan) -> int:
    """Rows that the shuffles of an executed plan wrote."""
    if plan.nodeName().startswith("ReusedExchange"):
        return 0
    inner = plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan.plan() if plan.nodeName().endswith("QueryStage") else None
    if inner is not None:
        return _shuffled_rows(inner)
    own = plan.metrics().apply("shuffleRecordsWritten").value() if plan.nodeName() == "Exchange" else 0
    return own + sum(_shuffled_rows(plan.children().apply(k)) for k in range(plan.children().size()))


def test_each_point_is_shuffled_a_few_times_only(spark):
    _, pts = _cloud(spark, 5000, 3000)
    near = close_pairs(pts)
    assert near.collect()
    assert _shuffled_rows(near._jdf.queryExecution().executedPlan()) < 4 * 5000
