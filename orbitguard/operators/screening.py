"""Conjunction screening: every ordered pair of objects closer than a radius
on the same run date, found by a grid-partitioned equi-join.

Plan
----
Space is cut into cells of CELL_RADII times the radius. Each usable position is
placed in every cell that holds a point up to one radius further on along each
axis: its own cell and, near the upper borders, the next ones, about two in all.
Two points closer than the radius then share the cell of their common upper
corner (the larger of both coordinates, on each axis), and the pair is taken
from that cell only, once and without a ``distinct``; the mirror is added
afterwards. Both sides of the join are the same placed points, so these are
shuffled once.

Skew: a debris cloud or a docked stack can put a large share of all objects
into one cell. Cells over CELL_POINTS points are cut into parts by the objects'
hash, and their points are copied so that every two parts meet in a task of
their own: a task compares a bounded number of points, however dense the cell.
Other cells are one part, so the plan is the same for every density.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitguard.functions.classify import (
    CAUTION_KM, CRITICAL_KM, SCREEN_RADIUS_KM, risk_level)
from orbitguard.functions.geometry import all_finite
from orbitguard.operators.positions import usable_positions

CONJUNCTION_COLUMNS = ["run_date", "target_number", "threat_number",
                       "target_sat", "threat_sat", "distance_km", "risk_level"]

CELL = ["run_date", "cx", "cy", "cz"]
CELL_RADII = 4         # side of a cell: more means fewer copies of points and more comparisons
CELL_POINTS = 2000     # points of a cell that one task compares with as many others


def _cell(coordinate: Column, radius_km: float) -> Column:
    return F.floor(coordinate / F.lit(float(CELL_RADII * radius_km)))


def _placed(points: DataFrame, radius_km: float) -> DataFrame:
    """Each point once for every cell that holds a point up to one radius further on along each axis."""
    for c in "xyz":
        first, last = _cell(F.col(f"{c}_km"), radius_km), _cell(F.col(f"{c}_km") + F.lit(float(radius_km)), radius_km)
        points = points.select("*", F.explode(F.when(first == last, F.array(first)).otherwise(F.array(first, last))).alias(f"c{c}"))
    return points


def _dense_cells(rows: DataFrame, radius_km: float, cell_points: int) -> DataFrame:
    """Cells of more than ``cell_points`` rows, and in how many parts they are cut."""
    finite = rows.where(all_finite(F.col("x_km"), F.col("y_km"), F.col("z_km")))
    cells = finite.select("run_date", *[_cell(F.col(f"{c}_km"), radius_km).alias(f"c{c}") for c in "xyz"])
    return (cells.groupBy(*CELL).agg(F.count("*").alias("n")).where(F.col("n") > cell_points)
            .select(*CELL, F.ceil(F.col("n") / F.lit(cell_points)).cast("int").alias("parts")))


def close_pairs(points: DataFrame, radius_km: float = SCREEN_RADIUS_KM, cell_points: int = CELL_POINTS,
                counted: DataFrame | None = None, carried: tuple[str, ...] = ()) -> DataFrame:
    """Ordered pairs of points on the same run_date closer than ``radius_km``.

    ``points`` has columns run_date, number, name, x_km, y_km, z_km with finite
    coordinates and one row per (run_date, number). Returns run_date,
    target_number, threat_number, target_sat, threat_sat, distance_km. Dense
    cells are found by counting ``counted``, rows that are cheaper to read than
    the points and lie in much the same cells; by default the points themselves.
    Further columns of the points named in ``carried`` come back for both
    objects, as target_<column> and threat_<column>.
    """
    columns = list(dict.fromkeys(("number", "name", "x_km", "y_km", "z_km", *carried)))
    dense = _dense_cells(points if counted is None else counted, radius_km, cell_points)
    # One row for each 2,000 points at most, so a broadcast is small beside the points.
    placed = (_placed(points.select("run_date", *columns), radius_km)
              .join(F.broadcast(dense), CELL, "left").withColumn("parts", F.coalesce("parts", F.lit(1))))
    placed = placed.withColumn("own", F.pmod(F.xxhash64("number"), F.col("parts")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    keys, parts = [*CELL, "low", "high"], [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    a, b = [placed.select(*CELL, *parts, *[F.col(c).alias(f"{side}_{c}") for c in ("own", *columns)]) for side in "ab"]

    def ends(c: str) -> tuple[Column, Column]:
        return F.col(f"a_{c}"), F.col(f"b_{c}")

    r2 = F.lit(float(radius_km) * float(radius_km))
    dx, dy, dz = [one - other for one, other in map(ends, ("x_km", "y_km", "z_km"))]
    d2 = dx * dx + dy * dy + dz * dz
    once = (F.least(*ends("own")) == F.col("low")) & (F.greatest(*ends("own")) == F.col("high"))
    for c in "xyz":
        once &= F.col(f"c{c}") == _cell(F.greatest(*ends(f"{c}_km")), radius_km)
    # Both sides are one shuffle. The hint keeps the planner from a broadcast, to which file-size estimates would lead it.
    matched = (a.join(b.hint("shuffle_hash"), keys)
               .where((F.col("a_number") < F.col("b_number")) & (d2 < r2) & once)
               .withColumn("distance_km", F.sqrt(d2)).where(F.col("distance_km") < F.lit(float(radius_km)))
               .withColumn("turned", F.explode(F.array(F.lit(False), F.lit(True)))))

    def both(c: str, name: str) -> list[Column]:
        one, other = ends(c)
        return [F.when(F.col("turned"), other).otherwise(one).alias(f"target_{name}"), F.when(F.col("turned"), one).otherwise(other).alias(f"threat_{name}")]

    return matched.select("run_date", *both("number", "number"), *both("name", "sat"), "distance_km", *[x for c in carried for x in both(c, c)])


def screen_points(current: DataFrame, radius_km: float = SCREEN_RADIUS_KM,
                  critical_km: float = CRITICAL_KM, caution_km: float = CAUTION_KM, counted: DataFrame | None = None,
                  carried: tuple[str, ...] = ()) -> DataFrame:
    """Conjunctions from usable current positions (one row per number and day); for ``carried`` see ``close_pairs``."""
    points = current.select("run_date", F.col("satellite_number").alias("number"),
                            F.col("satellite_name").alias("name"), *dict.fromkeys(("x_km", "y_km", "z_km", *carried)))
    pairs = close_pairs(points, radius_km, counted=counted, carried=carried)
    return (pairs.withColumn("risk_level", risk_level(F.col("distance_km"), critical_km, caution_km))
            .select(*CONJUNCTION_COLUMNS, *[f"{end}_{c}" for c in carried for end in ("target", "threat")]))


def conjunction_screen(positions: DataFrame, radius_km: float = SCREEN_RADIUS_KM,
                       critical_km: float = CRITICAL_KM, caution_km: float = CAUTION_KM, carried: tuple[str, ...] = ()) -> DataFrame:
    """Ordered conjunctions (both directions) of the current usable positions; for ``carried`` see ``close_pairs``."""
    return screen_points(usable_positions(positions), radius_km, critical_km, caution_km, positions, carried)


# DuckDB statement of the screen over a ``sat_positions`` view, by brute force
# within each run date: the current row per object and day, usable positions
# only, every ordered pair of different numbers closer than 50 km.
CURRENT_POSITIONS_SQL = """
SELECT * EXCLUDE (rn),
       coalesce(isfinite(x_km) AND isfinite(y_km) AND isfinite(z_km), false) AS usable
FROM (SELECT *, row_number() OVER (PARTITION BY satellite_number, run_date
                                   ORDER BY computed_at DESC) AS rn
      FROM sat_positions)
WHERE rn = 1
"""

CONJUNCTIONS_SQL = f"""
WITH cur AS (SELECT * FROM ({CURRENT_POSITIONS_SQL}) WHERE usable),
pairs AS (
  SELECT a.run_date, a.satellite_number AS target_number, b.satellite_number AS threat_number,
         a.satellite_name AS target_sat, b.satellite_name AS threat_sat,
         sqrt((a.x_km - b.x_km) * (a.x_km - b.x_km) + (a.y_km - b.y_km) * (a.y_km - b.y_km)
              + (a.z_km - b.z_km) * (a.z_km - b.z_km)) AS distance_km
  FROM cur a JOIN cur b ON a.run_date = b.run_date AND a.satellite_number <> b.satellite_number)
SELECT *, CASE WHEN distance_km < 10 THEN 'CRITICAL' WHEN distance_km < 30 THEN 'CAUTION'
               ELSE 'SAFE' END AS risk_level
FROM pairs WHERE distance_km < 50
"""


def unique_pairs(conjunctions: DataFrame) -> DataFrame:
    """Each unordered pair once: the direction with the lower number first."""
    return conjunctions.where(F.col("target_number") < F.col("threat_number"))
