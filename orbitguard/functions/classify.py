"""Classification rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conjunction screening radius and risk limits, km. All comparisons are strict
# "below": exactly 10 is CAUTION, exactly 30 is SAFE, exactly 50 is no pair.
SCREEN_RADIUS_KM = 50.0
CRITICAL_KM = 10.0
CAUTION_KM = 30.0

# Flare class limits on peak X-ray flux, W/m^2; a boundary value belongs to the
# higher class.
FLARE_LIMITS = (("X", 1e-4), ("M", 1e-5), ("C", 1e-6), ("B", 1e-7))

# Value reported where a distance is absent (no critical pair, no forecast).
NO_DISTANCE = 999.0


def risk_level(distance_km: Column, critical_km: float = CRITICAL_KM,
               caution_km: float = CAUTION_KM) -> Column:
    return (F.when(distance_km < F.lit(critical_km), F.lit("CRITICAL"))
            .when(distance_km < F.lit(caution_km), F.lit("CAUTION"))
            .otherwise(F.lit("SAFE")))


def flare_class(peak_flux: Column) -> Column:
    expr = None
    for name, limit in FLARE_LIMITS:
        expr = (F.when(peak_flux >= F.lit(limit), F.lit(name)) if expr is None
                else expr.when(peak_flux >= F.lit(limit), F.lit(name)))
    return expr.otherwise(F.lit("A"))


def usable_flux(flux: Column) -> Column:
    """A reading takes part in a peak when its flux is non-null, non-zero, not NaN."""
    return flux.isNotNull() & ~F.isnan(flux) & (flux != F.lit(0.0))


def peak_flux(flux: Column) -> Column:
    """Aggregate: largest usable flux, 0.0 when there is none."""
    return F.coalesce(F.max(F.when(usable_flux(flux), flux)), F.lit(0.0))
