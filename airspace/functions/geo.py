"""Geographic expressions: grid cells, coordinate checks, great-circle distance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grid_cell(c, cell_deg: float) -> Column:
    """Index of the ``cell_deg``-wide band holding the coordinate (BIGINT)."""
    return F.floor(_c(c) / F.lit(float(cell_deg)))


def valid_location(lat="latitude", lon="longitude") -> Column:
    """Non-null latitude in [-90, 90] and longitude in [-180, 180], bounds included."""
    lat, lon = _c(lat), _c(lon)
    return lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.lit(1.0), F.greatest(F.lit(0.0), a))
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))
