"""Geographic column expressions: 52-bit grid cells, geohash labels and haversine distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.functions.bits import band, shl, shr

# Latitude limit of the square Web Mercator projection, in degrees.
MERCATOR_LAT_LIMIT = 85.05112878
CELL_STEP_BITS = 26
# Earth radius used for distances, in metres.
EARTH_RADIUS_M = 6372797.560856
# Geohash base-32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def valid_point(lon: Column, lat: Column) -> Column:
    return (
        lon.isNotNull()
        & lat.isNotNull()
        & (F.abs(lon) <= 180.0)
        & (F.abs(lat) <= MERCATOR_LAT_LIMIT)
    )


def _step(v: Column, lo: float, hi: float) -> Column:
    steps = 1 << CELL_STEP_BITS
    raw = F.floor((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(steps))).cast("long")
    return F.least(F.greatest(raw, F.lit(0).cast("long")), F.lit(steps - 1).cast("long"))


def _spread(v: Column) -> Column:
    """Spread the low 26 bits of ``v`` to the even bit positions (bit i -> bit 2i)."""
    masks = [
        (16, 0x0000FFFF0000FFFF),
        (8, 0x00FF00FF00FF00FF),
        (4, 0x0F0F0F0F0F0F0F0F),
        (2, 0x3333333333333333),
        (1, 0x5555555555555555),
    ]
    out = v
    for shift, mask in masks:
        out = band(out.bitwiseOR(shl(out, shift)), F.lit(mask))
    return out


def interleave(even: Column, odd: Column) -> Column:
    """Bit 2i is bit i of ``even``; bit 2i+1 is bit i of ``odd``."""
    return _spread(even).bitwiseOR(shl(_spread(odd), 1))


def cell_steps(lon: Column, lat: Column) -> tuple[Column, Column]:
    x = _step(lon, -180.0, 180.0)
    y = _step(lat, -MERCATOR_LAT_LIMIT, MERCATOR_LAT_LIMIT)
    return x, y


def geo_cell(lon: Column, lat: Column) -> Column:
    """The 52-bit cell of a point: latitude steps on even bits, longitude steps on odd bits."""
    x, y = cell_steps(lon, lat)
    return interleave(y, x)


def cell_center(lon: Column, lat: Column) -> tuple[Column, Column]:
    steps = float(1 << CELL_STEP_BITS)
    x, y = cell_steps(lon, lat)
    clon = F.lit(-180.0) + (x + 0.5) * F.lit(360.0 / steps)
    clat = F.lit(-MERCATOR_LAT_LIMIT) + (y + 0.5) * F.lit(2 * MERCATOR_LAT_LIMIT / steps)
    return clon, clat


def geohash(lon: Column, lat: Column) -> Column:
    """11-character geohash of a point on a 2^26 grid (longitude first); the last character is '0'."""
    gx = _step(lon, -180.0, 180.0)
    gy = _step(lat, -90.0, 90.0)
    bits = interleave(gy, gx)
    chars = [
        F.substring(F.lit(GEOHASH_ALPHABET), band(shr(bits, 52 - 5 * (i + 1)), F.lit(31)).cast("int") + 1, 1)
        for i in range(10)
    ]
    return F.concat(*chars, F.lit("0"))


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius ``EARTH_RADIUS_M``."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M / 1000.0) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


# Metres per unit accepted by ``geo_distance``.
DISTANCE_UNITS = {"m": 1.0, "km": 1000.0, "ft": 0.3048, "mi": 1609.34}


def geo_distance(lon1: Column, lat1: Column, lon2: Column, lat2: Column, unit: str = "m") -> Column:
    """Haversine distance in ``unit``, rounded to 4 decimals; null if either point is missing."""
    metres = haversine_km(lon1, lat1, lon2, lat2) * 1000.0
    return F.round(metres / F.lit(DISTANCE_UNITS[unit]), 4)
