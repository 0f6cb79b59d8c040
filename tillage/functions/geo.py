"""Great-circle distance as a native column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(float(c))


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    ``a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2)`` and
    ``d = R · 2 · atan2(√a, √(1 − a))``. A null coordinate gives null.
    Rounding can push ``a`` just above 1 near the antipode; it is clamped with
    ``when`` (``least`` would skip a null and turn it into a distance).
    Constant points fold at planning time.
    """
    phi1 = F.radians(_col(lat1))
    phi2 = F.radians(_col(lat2))
    half_dphi = F.sin((phi2 - phi1) / 2)
    half_dlmb = F.sin((F.radians(_col(lon2)) - F.radians(_col(lon1))) / 2)
    a = half_dphi * half_dphi + F.cos(phi1) * F.cos(phi2) * (half_dlmb * half_dlmb)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(radius) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))
