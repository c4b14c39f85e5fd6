"""Radius joins as equi-joins on grid cells.

Spark has no spatial index, and a distance predicate alone plans as a nested loop.  Instead
the smaller side (sites) is stamped onto every cell of a degree grid that its search circle
touches; the other side (centres) computes its own single cell; the two join on the cell and
the exact haversine distance filters the candidates.  The grid step is at least the radius,
so the circle spans one row of cells up and down; across, it spans the circle's longitude
half-width at the site's latitude, ``asin(sin(r/R) / cos(lat))``, wrapping at the antimeridian.
Near the poles the circle covers every longitude cell of its rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.geo import EARTH_RADIUS_M, haversine_km


def _grid(radius_km: float) -> tuple[float, int]:
    deg = max(math.degrees(radius_km * 1000.0 / EARTH_RADIUS_M) * 1.0001, 1e-6)
    n_cols = max(int(math.ceil(360.0 / deg)), 1)
    return deg, n_cols


def _col_of(lon: Column, deg: float, n_cols: int) -> Column:
    return F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(deg)).cast("long"), F.lit(n_cols))


def cell_of(lon: Column, lat: Column, radius_km: float) -> tuple[Column, Column]:
    deg, n_cols = _grid(radius_km)
    return F.floor((lat + F.lit(90.0)) / F.lit(deg)).cast("long"), _col_of(lon, deg, n_cols)


def covering_cells(sites: DataFrame, radius_km: float, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Every site once per grid cell its search circle touches, as ``_cy``, ``_cx``."""
    deg, n_cols = _grid(radius_km)
    ang = radius_km * 1000.0 / EARTH_RADIUS_M
    row = F.floor((F.col(lat) + F.lit(90.0)) / F.lit(deg)).cast("long")
    # Highest latitude the circle reaches decides how wide it gets.
    edge = F.least(F.abs(F.col(lat)) + F.lit(math.degrees(ang)), F.lit(90.0))
    ratio = F.lit(math.sin(ang)) / F.cos(F.radians(edge))
    half = F.when(ratio >= 1.0, F.lit(180.0)).otherwise(F.degrees(F.asin(ratio)))
    span = F.least(F.ceil(half / F.lit(deg)).cast("long") + 1, F.lit(n_cols // 2 + 1).cast("long"))
    col0 = _col_of(F.col(lon), deg, n_cols)
    stamped = sites.withColumn("_cy", F.explode(F.sequence(row - 1, row + 1))).withColumn(
        "_dx", F.explode(F.sequence(-span, span))
    )
    stamped = stamped.withColumn("_cx", F.pmod(col0 + F.col("_dx"), F.lit(n_cols)))
    return stamped.drop("_dx").dropDuplicates([c for c in sites.columns] + ["_cy", "_cx"])


def radius_join(
    centres: DataFrame,
    sites: DataFrame,
    radius_km: float,
    c_lon: str = "c_lon",
    c_lat: str = "c_lat",
    s_lon: str = "s_lon",
    s_lat: str = "s_lat",
) -> DataFrame:
    """All (centre, site) pairs within ``radius_km``, with ``distance_km``."""
    cy, cx = cell_of(F.col(c_lon), F.col(c_lat), radius_km)
    c = centres.withColumn("_cy", cy).withColumn("_cx", cx)
    s = covering_cells(sites, radius_km, s_lon, s_lat)
    joined = c.join(s, ["_cy", "_cx"]).drop("_cy", "_cx")
    joined = joined.withColumn("distance_km", haversine_km(F.col(c_lon), F.col(c_lat), F.col(s_lon), F.col(s_lat)))
    return joined.where(F.col("distance_km") <= radius_km)


def geo_index(points: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Valid points with their 52-bit ``cell`` and the cell's centre; invalid or null points are dropped."""
    from cartwheel.functions.geo import cell_center, geo_cell, valid_point

    ok = points.where(valid_point(F.col(lon), F.col(lat)))
    clon, clat = cell_center(F.col(lon), F.col(lat))
    return ok.withColumn("cell", geo_cell(F.col(lon), F.col(lat))).withColumn("center_lon", clon).withColumn(
        "center_lat", clat
    )


def radius_neighbors(points: DataFrame, radius_km: float, id_col: str = "id", lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Every ordered pair of points within ``radius_km`` (each point with itself at distance 0),
    as ``(id, neighbor_id, distance_km)``."""
    centres = points.select(F.col(id_col), F.col(lon).alias("c_lon"), F.col(lat).alias("c_lat"))
    others = points.select(F.col(id_col).alias("neighbor_id"), F.col(lon).alias("s_lon"), F.col(lat).alias("s_lat"))
    return radius_join(centres, others, radius_km).select(id_col, "neighbor_id", "distance_km")
