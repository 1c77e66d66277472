"""Column expressions for positions, distances and altitude shells.

All stay JVM-side (built-in functions), so they fuse into whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for altitude, km.
EARTH_RADIUS_KM = 6371.0
# Earth's gravitational parameter used by the forecast motion model, km^3/s^2.
MU_KM3_S2 = 398600.0
# Mean Earth-Moon distance, km: one lunar distance.
LUNAR_DISTANCE_KM = 384400.0


def is_finite(c: Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    return (c.isNotNull() & ~F.isnan(c)
            & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf"))))


def all_finite(*cols: Column) -> Column:
    out = is_finite(cols[0])
    for c in cols[1:]:
        out = out & is_finite(c)
    return out


def norm(x: Column, y: Column, z: Column) -> Column:
    return F.sqrt(x * x + y * y + z * z)


def squared_distance(ax: Column, ay: Column, az: Column,
                     bx: Column, by: Column, bz: Column) -> Column:
    dx, dy, dz = ax - bx, ay - by, az - bz
    return dx * dx + dy * dy + dz * dz


def distance(ax: Column, ay: Column, az: Column,
             bx: Column, by: Column, bz: Column) -> Column:
    return F.sqrt(squared_distance(ax, ay, az, bx, by, bz))


def altitude_km(x: Column, y: Column, z: Column,
                earth_radius_km: float = EARTH_RADIUS_KM) -> Column:
    return norm(x, y, z) - F.lit(earth_radius_km)


def shell_index(altitude: Column, width_km: float = 200.0) -> Column:
    """0-based index of the altitude shell ``[width*i, width*(i+1))``."""
    return F.floor(altitude / F.lit(float(width_km)))


def shell_label(index: Column, width_km: int = 200) -> Column:
    """Text ``lo-hi`` of a shell, with integer edges such as ``400-600``."""
    lo = index * F.lit(int(width_km))
    return F.concat(lo.cast("string"), F.lit("-"), (lo + F.lit(int(width_km))).cast("string"))


def altitude_band(x: Column, y: Column, z: Column, width_km: int = 200) -> Column:
    return shell_label(shell_index(altitude_km(x, y, z), width_km), width_km)
