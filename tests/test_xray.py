"""X-ray sequence jobs against plain-Python statements of their rules."""

from __future__ import annotations

import datetime as dt
import math
import shutil

from orbitguard.operators import xray
from orbitguard.plans.feeds import weather_envelope
from orbitguard.sources.tables import read_table


def _observed(spark, tables):
    rows = read_table(spark, tables, "xray_feed").collect()
    best = {}
    for r in rows:
        try:
            t = dt.datetime.fromisoformat(r.time_tag.replace("Z", "+00:00"))
        except ValueError:
            continue
        key = (r.band, r.satellite, r.energy, r.time_tag)
        cand = (r.fetched_date, -math.inf if r.flux is None else
                (-math.inf if math.isnan(r.flux) else r.flux), r.flux, t)
        if key not in best or cand[:2] > best[key][:2]:
            best[key] = cand
    return best


def test_flare_episodes(spark, sf001):
    obs = _observed(spark, sf001)
    seqs = {}
    for (band, sat, energy, _), (_, _, flux, t) in obs.items():
        if band == "short" and energy == "0.1-0.8nm" and sat is not None and flux is not None \
                and not math.isnan(flux) and flux != 0:
            seqs.setdefault(sat, []).append((t, flux))
    expected = set()
    for sat, seq in seqs.items():
        run = []
        for t, f in sorted(seq) + [(None, -1.0)]:
            if f >= 1e-5:
                run.append((t, f))
            elif run:
                expected.add((sat, run[0][0].replace(tzinfo=None), run[-1][0].replace(tzinfo=None),
                              len(run), max(x[1] for x in run)))
                run = []
    got = {(r.satellite, r.start_time, r.end_time, r.reading_count, r.peak_flux)
           for r in xray.xray_flare_episodes(read_table(spark, sf001, "xray_feed")).collect()}
    assert got == expected


def test_coverage_gaps(spark, sf001):
    obs = _observed(spark, sf001)
    chans = {}
    for (_, sat, energy, _), (_, _, _, t) in obs.items():
        if sat is not None:
            chans.setdefault((sat, energy), set()).add(t)
    expected = set()
    for (sat, energy), ts in chans.items():
        ts = sorted(ts)
        if len(ts) < 2:
            continue
        steps = [(a, b, (b - a).total_seconds()) for a, b in zip(ts, ts[1:])]
        cadence = min(s for _, _, s in steps)
        expected |= {(sat, energy, a.replace(tzinfo=None), b.replace(tzinfo=None), int(s))
                     for a, b, s in steps if s > 2 * cadence}
    got = {(r.satellite, r.energy, r.gap_start, r.gap_end, r.gap_seconds)
           for r in xray.xray_coverage_gaps(read_table(spark, sf001, "xray_feed")).collect()}
    assert got == expected


def test_a_feed_that_cannot_be_read_is_skipped(spark, sf0001, tmp_path):
    """One of two feed files is deliberately corrupted for the test."""
    feed = tmp_path / "xray_feed.parquet"
    feed.mkdir()
    shutil.copy(f"{sf0001}/xray_feed.parquet", feed / "a.parquet")
    (feed / "b.parquet").write_bytes(b"not a table")
    rows = weather_envelope(spark, str(tmp_path))
    assert rows.count() == read_table(spark, sf0001, "xray_feed").count() > 0
