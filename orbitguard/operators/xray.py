"""Solar X-ray flux jobs: the daily space-weather envelope, instrument health,
de-duplicated observations, flare episodes and coverage gaps.

Sequence logic (episodes, gaps) is partitioned by instrument channel *and
observation day*, never by channel alone: a channel's whole history would be
one hot group. What must cross a midnight (the previous instant, the last
reading that broke an episode) is carried over through a per-day summary
table of one row per channel and day, which is calendar-sized.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitguard.functions.geometry import EARTH_RADIUS_KM, MU_KM3_S2
from orbitguard.functions.texts import instant
from orbitguard.functions.classify import flare_class, peak_flux, usable_flux

READING_KEY = ["band", "satellite", "energy", "time_tag"]
PRIMARY_BAND = "short"
LONG_CHANNEL = "0.1-0.8nm"
M_LEVEL = 1e-5
LOW_ORBIT_KM = 2000.0


def xray_extract(readings: DataFrame) -> DataFrame:
    """One envelope row per fetch day: reading count, peak flux, flare class."""
    env = (readings.groupBy("fetched_date")
           .agg(F.count(F.lit(1)).alias("record_count"), peak_flux(F.col("flux")).alias("peak_flux")))
    return env.withColumn("flare_class", flare_class(F.col("peak_flux")))


def weather_envelope(readings: DataFrame) -> DataFrame:
    """Every reading, repeats kept, with its fetch day's count, peak flux and flare class."""
    # One envelope row per day of the calendar.
    return (readings.join(F.broadcast(xray_extract(readings)), "fetched_date")
            .select("fetched_date", "time_tag", "satellite", "flux", "energy", "band", "record_count", "peak_flux", "flare_class"))


def flux_instrument_health(readings: DataFrame) -> DataFrame:
    f = F.col("flux")
    out = (readings.groupBy("fetched_date", "band", "satellite", "energy")
           .agg(F.count(F.lit(1)).alias("readings"),
                F.count_if(f.isNull()).alias("null_flux"),
                F.count_if(f == 0.0).alias("zero_flux"),
                F.count_if(f < 0.0).alias("negative_flux"),
                F.count_if(F.isnan(f)).alias("nan_flux")))
    bad = F.col("null_flux") + F.col("zero_flux") + F.col("negative_flux") + F.col("nan_flux")
    return out.withColumn("usable_share", (F.col("readings") - bad) / F.col("readings"))


def observed_readings(readings: DataFrame) -> DataFrame:
    """Readings de-duplicated across fetches, with their parsed instant.

    A reading is (band, satellite, energy, time_tag); of its copies the one
    with the latest fetched_date, then the largest flux, is kept, by a
    map-side combined ``max(struct(...))``; any number ranks above a NULL or
    NaN, and NaN is returned as NULL. Unparseable time tags are dropped.
    """
    inst = instant(F.col("time_tag"))
    best = F.max(F.struct(F.col("fetched_date").alias("f"), F.nullif("flux", F.lit(float("nan"))).alias("flux")))
    return (readings.where(inst.isNotNull())
            .groupBy(*READING_KEY).agg(best.alias("b"))
            .select(*READING_KEY, F.col("b.flux").alias("flux"), F.col("b.f").alias("fetched_date"),
                    instant(F.col("time_tag")).alias("instant"))
            .withColumn("obs_date", F.to_date(F.col("instant"))))


def xray_observed_daily(readings: DataFrame) -> DataFrame:
    obs = observed_readings(readings)
    env = (obs.groupBy("obs_date")
           .agg(F.count(F.lit(1)).alias("reading_count"), peak_flux(F.col("flux")).alias("peak_flux")))
    return env.withColumn("flare_class", flare_class(F.col("peak_flux")))


def solar_drag_correlation(readings: DataFrame, current: DataFrame, below_km: float = LOW_ORBIT_KM) -> DataFrame:
    """Per observation day: peak flux, and how much mean altitude low objects lost until the next day.

    The mean altitude follows from the mean motion of the object's current row,
    whether or not that row has a position. ``correlation`` relates the two
    columns over all days; it is NULL when either of them never changes.
    """
    n = F.col("mean_motion") * F.lit(2.0 * math.pi / 86400.0)
    low = (current.where((F.col("mean_motion") > 0) & ~F.isnan("mean_motion"))
           .select("satellite_number", "run_date", (F.cbrt(F.lit(MU_KM3_S2) / (n * n)) - F.lit(EARTH_RADIUS_KM)).alias("altitude"))
           .where(F.col("altitude") < F.lit(below_km)))
    later = low.select("satellite_number", F.date_sub("run_date", 1).alias("run_date"), F.col("altitude").alias("next"))
    decay = (low.join(later, ["satellite_number", "run_date"]).groupBy(F.col("run_date").alias("obs_date"))
             .agg(F.count(F.lit(1)).alias("leo_objects"), F.avg(F.col("altitude") - F.col("next")).alias("mean_decay_km")))
    days = xray_observed_daily(readings).join(decay, "obs_date")
    whole = Window.partitionBy(F.lit(0))     # one row per day of the calendar
    varies = [F.min(c).over(whole) < F.max(c).over(whole) for c in ("peak_flux", "mean_decay_km")]
    spread = F.stddev_pop("peak_flux").over(whole) * F.stddev_pop("mean_decay_km").over(whole)
    pearson = F.try_divide(F.covar_pop("peak_flux", "mean_decay_km").over(whole), spread)
    return days.select("obs_date", "peak_flux", "leo_objects", "mean_decay_km",
                       F.when(varies[0] & varies[1], pearson).alias("correlation"))


def xray_flare_episodes(readings: DataFrame, level: float = M_LEVEL) -> DataFrame:
    """Maximal runs of consecutive long-channel primary readings at ``level`` or above.

    Each reading below the level is a breaker; an episode is the group of
    at-level readings sharing the same last breaker before them. The last
    breaker is found within (satellite, day); readings before a day's first
    breaker take the last breaker of earlier days from a per-day table.
    """
    obs = (observed_readings(readings)
           .where((F.col("band") == PRIMARY_BAND) & (F.col("energy") == LONG_CHANNEL)
                  & F.col("satellite").isNotNull() & usable_flux(F.col("flux"))))
    obs = obs.withColumn("breaker", F.when(F.col("flux") < F.lit(level), F.col("instant")))
    w_day = (Window.partitionBy("satellite", "obs_date").orderBy("instant")
             .rowsBetween(Window.unboundedPreceding, 0))
    local = obs.withColumn("last_breaker", F.max("breaker").over(w_day))
    per_day = obs.groupBy("satellite", "obs_date").agg(F.max("breaker").alias("day_breaker"))
    w_days = (Window.partitionBy("satellite").orderBy("obs_date")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_day.withColumn("carried", F.max("day_breaker").over(w_days)).drop("day_breaker")
    at_level = (local.where(F.col("flux") >= F.lit(level))
                .join(carry, ["satellite", "obs_date"])
                .withColumn("episode", F.coalesce("last_breaker", "carried")))
    ep = (at_level.groupBy("satellite", "episode")
          .agg(F.min("instant").alias("start_time"), F.max("instant").alias("end_time"),
               F.count(F.lit(1)).alias("reading_count"), F.max("flux").alias("peak_flux")))
    return ep.select("satellite", "start_time", "end_time", "reading_count", "peak_flux",
                     flare_class(F.col("peak_flux")).alias("flare_class"))


def xray_coverage_gaps(readings: DataFrame) -> DataFrame:
    """Intervals between consecutive instants of a channel longer than twice its cadence."""
    inst = (readings.where(F.col("satellite").isNotNull())
            .select("satellite", "energy", instant(F.col("time_tag")).alias("t"))
            .where(F.col("t").isNotNull()).distinct()
            .withColumn("day", F.to_date("t")))
    keys = ["satellite", "energy"]
    w = Window.partitionBy(*keys, "day").orderBy("t")
    local = inst.withColumn("prev", F.lag("t").over(w))
    ends = inst.groupBy(*keys, "day").agg(F.max("t").alias("day_last"))
    carry = ends.withColumn("carried", F.lag("day_last").over(Window.partitionBy(*keys).orderBy("day")))
    steps = (local.join(carry.select(*keys, "day", "carried"), [*keys, "day"])
             .withColumn("prev", F.coalesce("prev", "carried"))
             .where(F.col("prev").isNotNull())
             .withColumn("secs", F.unix_micros("t") - F.unix_micros("prev")))
    cadence = steps.groupBy(*keys).agg(F.min("secs").alias("cadence"))
    return (steps.join(cadence, keys)
            .where(F.col("secs") > 2 * F.col("cadence"))
            .select("satellite", "energy", F.col("prev").alias("gap_start"), F.col("t").alias("gap_end"),
                    (F.col("secs") / F.lit(1_000_000)).cast("bigint").alias("gap_seconds")))
