"""Each stream's final state equals the batch job over the whole table, also when the rows come in several files and batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orbitguard.functions.classify import flare_class, peak_flux
from orbitguard.operators import xray
from orbitguard.plans import feeds, screening
from orbitguard.session import new_run_dir
from orbitguard.sources.store import TableStore
from orbitguard.sources.tables import SCHEMAS, read_table
from orbitguard.streaming import jobs


def _same(a, b):
    return sorted(map(repr, a.select(*b.columns).collect())) == sorted(map(repr, b.collect()))


@pytest.fixture(scope="module")
def in_files(spark, sf0001, tmp_path_factory):
    """The landed tables, each dealt to three files at random."""
    root = tmp_path_factory.mktemp("landed")
    for name in ("tle_records", "neo_feed", "sat_positions", "xray_feed"):
        read_table(spark, sf0001, name).repartition(3, F.rand(7)).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def _hourly(readings):
    return (xray.observed_readings(readings).groupBy(F.date_trunc("hour", "instant").alias("hour_start"))
            .agg(F.count("*").alias("reading_count"), peak_flux(F.col("flux")).alias("peak_flux")).withColumn("flare_class", flare_class(F.col("peak_flux"))))


def test_streams_in_batches_equal_the_batch_jobs(spark, in_files):
    for stream, expected in ((jobs.catalog_latest_stream, feeds.object_latest_elements(spark, in_files)),
                             (jobs.neo_dedup_stream, feeds.neo_unique_approaches(spark, in_files)),
                             (jobs.xray_peaks_stream, _hourly(read_table(spark, in_files, "xray_feed")))):
        assert _same(stream(spark, in_files, new_run_dir(spark, "stream"), 1), expected), stream


def test_screening_stream_in_batches_and_after_a_restart(spark, in_files):
    root, batch = new_run_dir(spark, "stream"), screening.screened(spark, in_files)[0]
    assert _same(jobs.positions_screen_stream(spark, in_files, root, 1), batch)
    assert _same(jobs.positions_screen_stream(spark, in_files, root, 1), batch)


def test_screening_stream_keeps_only_what_it_screens(spark, close_objects):
    root = new_run_dir(spark, "stream")
    assert jobs.positions_screen_stream(spark, close_objects, root).count() == 12
    assert set(TableStore(spark, root).read("current").columns) == {"satellite_number", "satellite_name", "x_km", "y_km", "z_km", "run_date", "computed_at"}


def test_a_number_ranks_above_nan_in_the_stream_too(spark, tmp_path):
    rows = [("2026-03-05T01:40:00Z", 16, flux, "0.1-0.8nm", "long", dt.date(2026, 3, 5)) for flux in (2e-5, float("nan"))]
    spark.createDataFrame(rows, SCHEMAS["xray_feed"]).write.parquet(str(tmp_path / "xray_feed.parquet"))
    assert [(r.peak_flux, r.flare_class) for r in jobs.xray_stream_peaks(spark, str(tmp_path)).collect()] == [(2e-5, "M")]
