"""Silver position jobs: current row per object and day, the good/bad split,
and the data-quality audits over raw propagated positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitguard.functions.geometry import all_finite

POSITION_COLUMNS = [
    "satellite_number", "satellite_name", "classification", "inclination",
    "eccentricity", "mean_motion", "x_km", "y_km", "z_km", "run_date", "computed_at",
]

QUARANTINE_REASON = "SGP4_error"


def has_position(df: DataFrame) -> F.Column:
    return all_finite(F.col("x_km"), F.col("y_km"), F.col("z_km"))


def positions_current(positions: DataFrame) -> DataFrame:
    """One row per (satellite_number, run_date): the one with the latest computed_at.

    Rows tied on (number, run_date, computed_at) are exact copies, so the pick
    is deterministic. ``row_number() == 1`` lets Spark plan a partial
    WindowGroupLimit before the shuffle, so repeats and stale recomputations are
    dropped map-side. A later recomputation wins even when it failed.
    """
    w = Window.partitionBy("satellite_number", "run_date").orderBy(F.col("computed_at").desc())
    return (positions.select(*POSITION_COLUMNS)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .drop("_rn")
            .withColumn("usable", has_position(positions)))


def usable_positions(positions: DataFrame, objects: DataFrame | None = None) -> DataFrame:
    """Current positions that hold a complete, finite position.

    With ``objects`` (run_date, satellite_number), a table small enough to
    broadcast, only theirs: the other rows are left out before the shuffle that
    finds the current ones.
    """
    if objects is not None:
        positions = positions.join(F.broadcast(objects), ["run_date", "satellite_number"], "left_semi")
    return positions_current(positions).where(F.col("usable")).drop("usable")


def valid_positions(positions: DataFrame) -> DataFrame:
    """Every row with a complete, finite position; nothing is de-duplicated."""
    return positions.select(*POSITION_COLUMNS).where(has_position(positions))


def position_quarantine(positions: DataFrame, reason: str = QUARANTINE_REASON) -> DataFrame:
    """The complement of ``valid_positions``, with a reason."""
    return (positions.select(*POSITION_COLUMNS)
            .where(~has_position(positions))
            .withColumn("quarantine_reason", F.lit(reason)))


def quality_counts(positions: DataFrame) -> DataFrame:
    """Good and quarantined rows per run date, in one pass."""
    good = has_position(positions)
    return (positions.groupBy("run_date")
            .agg(F.count_if(good).alias("good_count"),
                 F.count_if(~good).alias("quarantined_count"))
            .withColumn("quarantine_rate",
                        F.col("quarantined_count")
                        / (F.col("good_count") + F.col("quarantined_count"))))


def late_recomputations(positions: DataFrame) -> DataFrame:
    """Repeated and late rows per run date.

    Two aggregation levels: first per (run_date, number, computed_at) to count
    distinct whole rows and distinct recomputation instants, then per run_date.
    Both are hash aggregates with map-side combine, so a hot day is reduced
    before the shuffle.
    """
    cols = POSITION_COLUMNS
    # Midnight UTC after the run date, in epoch microseconds (zone independent).
    next_day_us = (F.unix_date(F.col("run_date")) + 1).cast("bigint") * F.lit(86_400_000_000)
    per_row = (positions.select(*cols)
               .groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")))
    per_instant = (per_row.groupBy("run_date", "satellite_number", "computed_at")
                   .agg(F.sum("copies").alias("rows"),
                        F.count(F.lit(1)).alias("distinct_rows"))
                   .withColumn("late", F.unix_micros(F.col("computed_at")) >= next_day_us))
    per_object = (per_instant.groupBy("run_date", "satellite_number")
                  .agg(F.sum("rows").alias("rows"),
                       F.sum("distinct_rows").alias("distinct_rows"),
                       F.count(F.lit(1)).alias("instants"),
                       F.sum(F.when(F.col("late"), F.col("rows")).otherwise(0)).alias("late_rows")))
    return (per_object.groupBy("run_date")
            .agg(F.sum("rows").cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).alias("object_count"),
                 (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("exact_repeats"),
                 F.count_if(F.col("instants") >= 2).alias("recomputed_objects"),
                 F.sum("late_rows").cast("bigint").alias("late_rows")))


def name_collisions(positions: DataFrame) -> DataFrame:
    """Names held by two or more catalogue numbers on the same run date.

    The distinct (run_date, name, number) triples are formed first with a
    map-side combined aggregate, so a debris name that covers a large share
    of all rows is reduced to its distinct numbers before it is grouped.
    """
    current = positions_current(positions)
    triples = current.select("run_date", "satellite_name", "satellite_number").distinct()
    return (triples.groupBy("run_date", "satellite_name")
            .agg(F.count(F.lit(1)).alias("object_count"),
                 F.array_sort(F.collect_list("satellite_number")).alias("numbers"))
            .where(F.col("object_count") >= 2))


def distinct_objects_approx(positions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct catalogue numbers per run date."""
    return (positions.groupBy("run_date")
            .agg(F.approx_count_distinct("satellite_number", rsd).alias("approx_objects")))
