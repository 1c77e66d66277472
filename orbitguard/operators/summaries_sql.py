"""DuckDB statements of the position, screening, summary and feed queries.

They run over views named like the landed tables (``sat_positions``,
``xray_feed``, ``tle_records``, ...) and state each result by brute force,
independently of the Spark plans: the conjunctions are an all-pairs join
within each run date.
"""

from __future__ import annotations

from orbitguard.operators.screening import CONJUNCTIONS_SQL, CURRENT_POSITIONS_SQL

_CONJ = f"conj AS ({CONJUNCTIONS_SQL})"
_DAYS = "days AS (SELECT DISTINCT run_date FROM sat_positions)"
_USABLE = f"usable AS (SELECT * FROM ({CURRENT_POSITIONS_SQL}) WHERE usable)"
_LATEST = "latest AS (SELECT max(run_date) AS d FROM conj)"

POSITIONS_CURRENT_SQL = CURRENT_POSITIONS_SQL

VALID_POSITIONS_SQL = """
SELECT * FROM sat_positions
WHERE coalesce(isfinite(x_km) AND isfinite(y_km) AND isfinite(z_km), false)
"""

POSITION_QUARANTINE_SQL = """
SELECT *, 'SGP4_error' AS quarantine_reason FROM sat_positions
WHERE NOT coalesce(isfinite(x_km) AND isfinite(y_km) AND isfinite(z_km), false)
"""

QUALITY_COUNTS_SQL = """
SELECT run_date,
       count(*) FILTER (WHERE coalesce(isfinite(x_km) AND isfinite(y_km) AND isfinite(z_km), false)) AS good_count,
       count(*) FILTER (WHERE NOT coalesce(isfinite(x_km) AND isfinite(y_km) AND isfinite(z_km), false)) AS quarantined_count,
       quarantined_count / (good_count + quarantined_count) AS quarantine_rate
FROM sat_positions GROUP BY run_date
"""

LATE_RECOMPUTATIONS_SQL = """
WITH d AS (SELECT run_date, count(*) AS n FROM (SELECT DISTINCT * FROM sat_positions) GROUP BY run_date),
r AS (SELECT run_date, count(*) AS recomputed FROM (
        SELECT run_date, satellite_number FROM sat_positions GROUP BY ALL
        HAVING count(DISTINCT computed_at) >= 2) GROUP BY run_date)
SELECT p.run_date, count(*) AS row_count, count(DISTINCT satellite_number) AS object_count,
       count(*) - any_value(d.n) AS exact_repeats, coalesce(any_value(r.recomputed), 0) AS recomputed_objects,
       count(*) FILTER (WHERE computed_at >= (p.run_date + 1)::TIMESTAMP AT TIME ZONE 'UTC') AS late_rows
FROM sat_positions p JOIN d USING (run_date) LEFT JOIN r USING (run_date)
GROUP BY p.run_date
"""

NAME_COLLISIONS_SQL = f"""
SELECT run_date, satellite_name, count(DISTINCT satellite_number) AS object_count,
       list_sort(list(DISTINCT satellite_number)) AS numbers
FROM ({CURRENT_POSITIONS_SQL})
GROUP BY run_date, satellite_name HAVING count(DISTINCT satellite_number) >= 2
"""

CONJUNCTION_SCREEN_SQL = CONJUNCTIONS_SQL

CONJUNCTION_PAIRS_UNIQUE_SQL = f"""
WITH {_CONJ} SELECT * FROM conj WHERE target_number < threat_number
"""

RISK_SUMMARY_SQL = f"""
WITH {_CONJ}, {_DAYS}
SELECT days.run_date, count(distance_km) AS total_conjunctions,
       count(*) FILTER (WHERE risk_level = 'CRITICAL') AS critical_count,
       count(*) FILTER (WHERE risk_level = 'CAUTION') AS caution_count,
       count(*) FILTER (WHERE risk_level = 'SAFE') AS safe_count,
       min(distance_km) AS closest_km, avg(distance_km) AS avg_distance_km
FROM days LEFT JOIN conj USING (run_date) GROUP BY days.run_date
"""

CONJUNCTION_TRENDS_SQL = f"""
WITH {_CONJ}, {_DAYS}
SELECT days.run_date, count(distance_km) AS conjunction_count,
       count(*) FILTER (WHERE risk_level = 'CRITICAL') AS critical_count,
       count(*) FILTER (WHERE risk_level = 'CAUTION') AS caution_count,
       count(*) FILTER (WHERE risk_level = 'SAFE') AS safe_count,
       min(distance_km) AS closest_km
FROM days LEFT JOIN conj USING (run_date) GROUP BY days.run_date
"""

_DENSITY = f"""
density AS (
  SELECT run_date, CAST(floor((sqrt(x_km*x_km + y_km*y_km + z_km*z_km) - 6371) / 200) AS BIGINT) AS b,
         count(DISTINCT satellite_number) AS satellite_count
  FROM ({CURRENT_POSITIONS_SQL}) WHERE usable GROUP BY ALL)
"""

ORBITAL_DENSITY_SQL = f"""
WITH {_DENSITY}
SELECT run_date, CAST(b * 200 AS VARCHAR) || '-' || CAST(b * 200 + 200 AS VARCHAR) AS altitude_band,
       satellite_count FROM density
"""

_DISTRIBUTION = """
dist AS (
  SELECT run_date, CAST(floor(distance_km / 10) AS BIGINT) AS b, count(*) AS pair_count
  FROM conj GROUP BY ALL)
"""

DISTANCE_DISTRIBUTION_SQL = f"""
WITH {_CONJ}, {_DISTRIBUTION}
SELECT run_date, CAST(b * 10 AS VARCHAR) || '-' || CAST(b * 10 + 10 AS VARCHAR) AS distance_bucket,
       pair_count,
       CASE WHEN b = 0 THEN 'CRITICAL' WHEN b <= 2 THEN 'CAUTION' ELSE 'SAFE' END AS risk_level
FROM dist
"""

_DANGEROUS = """
dangerous AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_date
                 ORDER BY conjunction_count DESC, satellite_number) AS INTEGER) AS rank
  FROM (SELECT run_date, target_number AS satellite_number, min(target_sat) AS satellite,
               count(*) AS conjunction_count, min(distance_km) AS closest_approach_km,
               count(*) FILTER (WHERE risk_level = 'CRITICAL') AS critical_events
        FROM conj GROUP BY run_date, target_number))
"""

MOST_DANGEROUS_SATELLITES_SQL = f"""
WITH {_CONJ}, {_DANGEROUS}
SELECT run_date, satellite_number, satellite, conjunction_count, closest_approach_km,
       critical_events, rank FROM dangerous WHERE rank <= 100
"""

_CRIT_RANKED = """
crit AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_date
                 ORDER BY distance_km, target_number, threat_number) AS INTEGER) AS rank
  FROM conj WHERE risk_level = 'CRITICAL')
"""

TOP_CRITICAL_PAIRS_SQL = f"""
WITH {_CONJ}, {_CRIT_RANKED}
SELECT run_date, rank, target_number, threat_number, target_sat, threat_sat, distance_km
FROM crit WHERE rank <= 5
"""

FORECAST_CANDIDATES_SQL = f"""
WITH {_CONJ}, {_CRIT_RANKED}
SELECT run_date, rank, target_number, threat_number, target_sat, threat_sat, distance_km
FROM crit WHERE rank <= 10
"""

NIGHTLY_RISK_DIGEST_SQL = f"""
WITH {_CONJ}, {_DAYS}, {_CRIT_RANKED},
top AS (SELECT run_date, list({{'target': target_sat, 'threat': threat_sat,
                                'distance_km': distance_km}} ORDER BY rank) AS top_pairs
        FROM crit WHERE rank <= 5 GROUP BY run_date),
counts AS (
  SELECT days.run_date,
         count(*) FILTER (WHERE risk_level = 'CRITICAL') AS critical_count,
         count(*) FILTER (WHERE risk_level = 'CAUTION') AS caution_count,
         count(*) FILTER (WHERE risk_level = 'SAFE') AS safe_count,
         min(distance_km) FILTER (WHERE risk_level = 'CRITICAL') AS closest
  FROM days LEFT JOIN conj USING (run_date) GROUP BY days.run_date)
SELECT counts.run_date, critical_count, caution_count, safe_count,
       coalesce(round(closest, 4), 999.0) AS distance_km,
       coalesce(top.top_pairs, []) AS top_pairs, critical_count > 0 AS alert_fired
FROM counts LEFT JOIN top USING (run_date)
"""

LATEST_RUN_DATE_SQL = f"""
WITH {_CONJ} SELECT max(run_date) AS latest_run_date FROM conj HAVING max(run_date) IS NOT NULL
"""

CLOSEST_CONJUNCTIONS_SQL = f"""
WITH {_CONJ}, {_LATEST}
SELECT CAST(row_number() OVER (ORDER BY distance_km, target_number, threat_number) AS INTEGER) AS rank,
       run_date, target_number, threat_number, target_sat, threat_sat, distance_km, risk_level
FROM conj WHERE run_date = (SELECT d FROM latest)
ORDER BY distance_km, target_number, threat_number LIMIT 20
"""

DENSITY_RANKING_SQL = f"""
WITH {_CONJ}, {_LATEST}, {_DENSITY}
SELECT CAST(row_number() OVER (ORDER BY satellite_count DESC, b) AS INTEGER) AS rank,
       CAST(b * 200 AS VARCHAR) || '-' || CAST(b * 200 + 200 AS VARCHAR) AS altitude_band,
       satellite_count
FROM density WHERE run_date = (SELECT d FROM latest)
"""

DISTRIBUTION_RANKING_SQL = f"""
WITH {_CONJ}, {_LATEST}, {_DISTRIBUTION}
SELECT CAST(row_number() OVER (ORDER BY pair_count DESC, b) AS INTEGER) AS rank,
       CAST(b * 10 AS VARCHAR) || '-' || CAST(b * 10 + 10 AS VARCHAR) AS distance_bucket, pair_count,
       CASE WHEN b = 0 THEN 'CRITICAL' WHEN b <= 2 THEN 'CAUTION' ELSE 'SAFE' END AS risk_level
FROM dist WHERE run_date = (SELECT d FROM latest)
"""

DANGEROUS_TOP_SQL = f"""
WITH {_CONJ}, {_LATEST}, {_DANGEROUS}
SELECT CAST(row_number() OVER (ORDER BY critical_events DESC, conjunction_count DESC,
                               satellite_number) AS INTEGER) AS rank,
       satellite_number, satellite, conjunction_count, closest_approach_km, critical_events
FROM dangerous WHERE rank <= 100 AND run_date = (SELECT d FROM latest)
ORDER BY 1 LIMIT 10
"""

RECENT_TRENDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY run_date DESC) AS INTEGER) AS rank, *
FROM ({CONJUNCTION_TRENDS_SQL}) ORDER BY run_date DESC LIMIT 30
"""

LATEST_SUMMARY_SQL = f"""
WITH {_CONJ}, {_LATEST}
SELECT * FROM ({RISK_SUMMARY_SQL}) WHERE run_date = (SELECT d FROM latest)
"""

COLLISION_PROBABILITY_SQL = f"""
WITH {_CONJ}
SELECT run_date, target_number, threat_number, distance_km,
       exp(-(distance_km * distance_km) / 2.0) AS pc FROM conj
"""

OBJECT_CONJUNCTION_HISTORY_SQL = f"""
WITH {_CONJ}
SELECT target_number AS satellite_number,
       arg_min(target_sat, [-(epoch(run_date)), 0]) AS satellite_name,
       count(DISTINCT run_date) AS days_involved, count(*) AS total_conjunctions,
       count(*) FILTER (WHERE risk_level = 'CRITICAL') AS critical_events,
       min(distance_km) AS closest_km, min(run_date) AS first_run_date, max(run_date) AS last_run_date
FROM conj GROUP BY target_number
"""

PERSISTENT_PAIRS_SQL = f"""
WITH {_CONJ}
SELECT target_number AS number_a, threat_number AS number_b, count(DISTINCT run_date) AS days_count,
       min(run_date) AS first_run_date, max(run_date) AS last_run_date,
       min(distance_km) AS min_distance_km, max(distance_km) AS max_distance_km
FROM conj WHERE target_number < threat_number
GROUP BY ALL HAVING count(DISTINCT run_date) >= 3
"""

CONJUNCTION_CHURN_SQL = f"""
WITH {_CONJ}, {_DAYS},
d AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev FROM days),
u AS (SELECT run_date, target_number, threat_number FROM conj WHERE target_number < threat_number)
SELECT d.run_date,
  (SELECT count(*) FROM u c WHERE c.run_date = d.run_date AND NOT EXISTS (
     SELECT 1 FROM u p WHERE p.run_date = d.prev AND p.target_number = c.target_number
       AND p.threat_number = c.threat_number)) AS new_pairs,
  (SELECT count(*) FROM u c WHERE c.run_date = d.run_date AND EXISTS (
     SELECT 1 FROM u p WHERE p.run_date = d.prev AND p.target_number = c.target_number
       AND p.threat_number = c.threat_number)) AS persisting_pairs,
  (SELECT count(*) FROM u p WHERE p.run_date = d.prev AND NOT EXISTS (
     SELECT 1 FROM u c WHERE c.run_date = d.run_date AND p.target_number = c.target_number
       AND p.threat_number = c.threat_number)) AS ended_pairs
FROM d
"""

BAND_CONJUNCTION_RATE_SQL = f"""
WITH {_CONJ}, {_USABLE}, {_DENSITY},
tb AS (SELECT run_date, satellite_number AS target_number,
              CAST(floor((sqrt(x_km*x_km + y_km*y_km + z_km*z_km) - 6371) / 200) AS BIGINT) AS b
       FROM usable),
act AS (SELECT run_date, b, count(*) AS conjunction_count,
               count(DISTINCT conj.target_number) AS objects_in_conjunction
        FROM conj JOIN tb USING (run_date, target_number) GROUP BY ALL)
SELECT density.run_date,
       CAST(density.b * 200 AS VARCHAR) || '-' || CAST(density.b * 200 + 200 AS VARCHAR) AS altitude_band,
       satellite_count, coalesce(conjunction_count, 0) AS conjunction_count,
       coalesce(objects_in_conjunction, 0) AS objects_in_conjunction,
       coalesce(conjunction_count, 0) / satellite_count AS conjunctions_per_object
FROM density LEFT JOIN act USING (run_date, b)
"""

_FLARE = """CASE WHEN peak_flux >= 1e-4 THEN 'X' WHEN peak_flux >= 1e-5 THEN 'M'
                 WHEN peak_flux >= 1e-6 THEN 'C' WHEN peak_flux >= 1e-7 THEN 'B' ELSE 'A' END"""
_USABLE_FLUX = "flux IS NOT NULL AND NOT isnan(flux) AND flux <> 0"

XRAY_EXTRACT_SQL = f"""
SELECT *, {_FLARE} AS flare_class FROM (
  SELECT fetched_date, count(*) AS record_count,
         coalesce(max(flux) FILTER (WHERE {_USABLE_FLUX}), 0.0) AS peak_flux
  FROM xray_feed GROUP BY fetched_date)
"""

FLUX_INSTRUMENT_HEALTH_SQL = """
SELECT fetched_date, band, satellite, energy, count(*) AS readings,
       count(*) FILTER (WHERE flux IS NULL) AS null_flux,
       count(*) FILTER (WHERE flux = 0) AS zero_flux,
       count(*) FILTER (WHERE flux < 0) AS negative_flux,
       count(*) FILTER (WHERE isnan(flux)) AS nan_flux,
       (count(*) - null_flux - zero_flux - negative_flux - nan_flux) / count(*) AS usable_share
FROM xray_feed GROUP BY ALL
"""

XRAY_OBSERVED_DAILY_SQL = f"""
WITH r AS (
  SELECT band, satellite, energy, time_tag,
         arg_max(flux, [epoch(fetched_date)::DOUBLE, CASE WHEN isnan(flux) OR flux IS NULL THEN '-infinity' ELSE flux END]) AS flux
  FROM xray_feed WHERE try_cast(time_tag AS TIMESTAMPTZ) IS NOT NULL GROUP BY ALL)
SELECT *, {_FLARE} AS flare_class FROM (
  SELECT CAST(timezone('UTC', CAST(time_tag AS TIMESTAMPTZ)) AS DATE) AS obs_date,
         count(*) AS reading_count,
         coalesce(max(flux) FILTER (WHERE {_USABLE_FLUX}), 0.0) AS peak_flux
  FROM r GROUP BY 1)
"""

WEATHER_ENVELOPE_SQL = f"""
SELECT fetched_date, time_tag, satellite, flux, energy, band, record_count, peak_flux, flare_class
FROM xray_feed JOIN ({XRAY_EXTRACT_SQL}) USING (fetched_date)
"""

SOLAR_DRAG_CORRELATION_SQL = f"""
WITH alt AS (
  SELECT satellite_number, run_date, cbrt(398600 / pow(mean_motion * 2 * pi() / 86400, 2)) - 6371 AS km
  FROM ({CURRENT_POSITIONS_SQL}) WHERE mean_motion > 0 AND NOT isnan(mean_motion)),
decay AS (
  SELECT a.run_date AS obs_date, count(*) AS leo_objects, avg(a.km - b.km) AS mean_decay_km
  FROM alt a JOIN alt b ON a.satellite_number = b.satellite_number AND b.run_date = a.run_date + 1
  WHERE a.km < 2000 AND b.km < 2000 GROUP BY 1),
days AS (SELECT obs_date, peak_flux, leo_objects, mean_decay_km FROM ({XRAY_OBSERVED_DAILY_SQL}) JOIN decay USING (obs_date))
SELECT *, (SELECT CASE WHEN min(peak_flux) < max(peak_flux) AND min(mean_decay_km) < max(mean_decay_km)
                       THEN corr(peak_flux, mean_decay_km) END FROM days) AS correlation
FROM days
"""

CONJUNCTION_CLUSTERS_SQL = f"""
WITH RECURSIVE {_CONJ},
reach AS (
  SELECT run_date, target_number AS satellite_number, threat_number AS other FROM conj
  UNION
  SELECT r.run_date, r.satellite_number, c.threat_number FROM reach r
  JOIN conj c ON c.run_date = r.run_date AND c.target_number = r.other)
SELECT run_date, satellite_number, min(other) AS cluster_id, count(*) AS cluster_size
FROM reach GROUP BY ALL
"""

PROBABILITY_CALIBRATION_SQL = f"""
WITH {_CONJ},
lab AS (
  SELECT run_date, least(target_number, threat_number) AS target_number,
         greatest(target_number, threat_number) AS threat_number, outcome
  FROM pair_labels
  QUALIFY row_number() OVER (PARTITION BY run_date, least(target_number, threat_number), greatest(target_number, threat_number)
                                   ORDER BY labelled_at DESC, label_id DESC) = 1),
pc AS (SELECT outcome, exp(-distance_km * distance_km / 2) AS pc
       FROM lab JOIN conj USING (run_date, target_number, threat_number))
SELECT CAST(least(floor(pc * 10), 9) AS INTEGER) AS pc_range, count(*) AS labelled_pairs,
       count(*) FILTER (WHERE outcome = 1) AS confirmed, avg(pc) AS mean_pc,
       count(*) FILTER (WHERE outcome = 1) / count(*) AS confirmed_share
FROM pc GROUP BY 1
"""

CATALOG_CHANGES_SQL = """
WITH p AS (SELECT DISTINCT fetched_date, satellite_number FROM tle_records),
d AS (SELECT fetched_date, lag(fetched_date) OVER (ORDER BY fetched_date) AS prev
      FROM (SELECT DISTINCT fetched_date FROM tle_records))
SELECT d.fetched_date, c.satellite_number, 'added' AS change
FROM d JOIN p c ON c.fetched_date = d.fetched_date
WHERE d.prev IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM p q WHERE q.fetched_date = d.prev AND q.satellite_number = c.satellite_number)
UNION ALL
SELECT d.fetched_date, q.satellite_number, 'removed' AS change
FROM d JOIN p q ON q.fetched_date = d.prev
WHERE NOT EXISTS (
  SELECT 1 FROM p c WHERE c.fetched_date = d.fetched_date AND c.satellite_number = q.satellite_number)
"""

STATEMENTS = {
    "positions_current": POSITIONS_CURRENT_SQL,
    "valid_positions": VALID_POSITIONS_SQL,
    "position_quarantine": POSITION_QUARANTINE_SQL,
    "quality_counts": QUALITY_COUNTS_SQL,
    "late_recomputations": LATE_RECOMPUTATIONS_SQL,
    "name_collisions": NAME_COLLISIONS_SQL,
    "conjunction_screen": CONJUNCTION_SCREEN_SQL,
    "conjunction_pairs_unique": CONJUNCTION_PAIRS_UNIQUE_SQL,
    "risk_summary": RISK_SUMMARY_SQL,
    "conjunction_trends": CONJUNCTION_TRENDS_SQL,
    "orbital_density": ORBITAL_DENSITY_SQL,
    "distance_distribution": DISTANCE_DISTRIBUTION_SQL,
    "most_dangerous_satellites": MOST_DANGEROUS_SATELLITES_SQL,
    "top_critical_pairs": TOP_CRITICAL_PAIRS_SQL,
    "nightly_risk_digest": NIGHTLY_RISK_DIGEST_SQL,
    "latest_run_date": LATEST_RUN_DATE_SQL,
    "closest_conjunctions": CLOSEST_CONJUNCTIONS_SQL,
    "density_ranking": DENSITY_RANKING_SQL,
    "distribution_ranking": DISTRIBUTION_RANKING_SQL,
    "dangerous_top": DANGEROUS_TOP_SQL,
    "recent_trends": RECENT_TRENDS_SQL,
    "latest_summary": LATEST_SUMMARY_SQL,
    "collision_probability": COLLISION_PROBABILITY_SQL,
    "object_conjunction_history": OBJECT_CONJUNCTION_HISTORY_SQL,
    "persistent_pairs": PERSISTENT_PAIRS_SQL,
    "conjunction_churn": CONJUNCTION_CHURN_SQL,
    "band_conjunction_rate": BAND_CONJUNCTION_RATE_SQL,
    "xray_extract": XRAY_EXTRACT_SQL,
    "flux_instrument_health": FLUX_INSTRUMENT_HEALTH_SQL,
    "xray_observed_daily": XRAY_OBSERVED_DAILY_SQL,
    "catalog_changes": CATALOG_CHANGES_SQL,
    "weather_envelope": WEATHER_ENVELOPE_SQL,
    "solar_drag_correlation": SOLAR_DRAG_CORRELATION_SQL,
    "conjunction_clusters": CONJUNCTION_CLUSTERS_SQL,
    "probability_calibration": PROBABILITY_CALIBRATION_SQL,
}
