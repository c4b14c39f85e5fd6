"""Location jobs: current user locations, site cells and geohashes, distances and radius searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.geo import (
    EARTH_RADIUS_M,
    GEOHASH_ALPHABET,
    MERCATOR_LAT_LIMIT,
    cell_center,
    geohash,
    haversine_km,
    valid_point,
)
from cartwheel.operators.geo import geo_index, radius_join, radius_neighbors
from cartwheel.operators.ranking import top_n_per_key
from cartwheel.plans.common import log, store_and_reload, table


def current_locations(places: DataFrame) -> DataFrame:
    """One valid location per user: the latest report, ties to the larger lon, then lat."""
    valid = places.where(valid_point(F.col("lon"), F.col("lat")))
    best = valid.groupBy("user_id").agg(
        F.max_by(F.struct("lon", "lat", "updated_at"), F.struct("updated_at", "lon", "lat")).alias("_r")
    )
    return best.select("user_id", "_r.lon", "_r.lat", "_r.updated_at")


def latest_user_locations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert location reports into one current valid location per user; counts rejects; stored."""
    places = table(spark, data_dir, "user_places")
    rejected = places.where(~F.coalesce(valid_point(F.col("lon"), F.col("lat")), F.lit(False))).count()
    print(f"rejected location reports: {rejected}")
    log.info("rejected %d invalid location reports", rejected)
    return store_and_reload(spark, current_locations(places), "latest_user_locations", out_dir)


def valid_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "merchant_sites").where(valid_point(F.col("lon"), F.col("lat")))


def merchant_geo_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid site's 52-bit cell and the cell's centre; invalid sites are counted and dropped."""
    sites = table(spark, data_dir, "merchant_sites")
    rejected = sites.where(~F.coalesce(valid_point(F.col("lon"), F.col("lat")), F.lit(False))).count()
    print(f"rejected sites: {rejected}")
    return geo_index(sites).select("site_id", "merchant_id", "cell", "center_lon", "center_lat")


def merchant_geohashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11-character geohash of every valid site's cell centre."""
    ok = valid_sites(spark, data_dir)
    clon, clat = cell_center(F.col("lon"), F.col("lat"))
    return ok.select("site_id", geohash(clon, clat).alias("geohash"))


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from each test pair's user to the merchant's nearest site (ties to the smaller id)."""
    pairs = table(spark, data_dir, "test_pairs").select("user_id", "merchant_id").distinct()
    locs = current_locations(table(spark, data_dir, "user_places")).select(
        "user_id", F.col("lon").alias("u_lon"), F.col("lat").alias("u_lat")
    )
    sites = table(spark, data_dir, "merchant_sites").select(
        "merchant_id", "site_id", F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat")
    )
    cand = pairs.join(locs, "user_id").join(sites, "merchant_id")
    cand = cand.withColumn("d", haversine_km(F.col("u_lon"), F.col("u_lat"), F.col("s_lon"), F.col("s_lat")))
    best = cand.groupBy("user_id", "merchant_id").agg(
        F.min(F.struct("d", "site_id")).alias("_b")
    )
    out = pairs.join(best, ["user_id", "merchant_id"], "left")
    return out.select(
        "user_id", "merchant_id", F.col("_b.site_id").alias("nearest_site_id"), F.col("_b.d").alias("distance_km")
    )


def merchants_near_users(spark: SparkSession, data_dir: str, radius_km: float = 5.0, n: int | None = None) -> DataFrame:
    """Every merchant site within ``radius_km`` of each user's current location, ranked by distance."""
    centres = current_locations(table(spark, data_dir, "user_places")).select(
        "user_id", F.col("lon").alias("c_lon"), F.col("lat").alias("c_lat")
    )
    sites = table(spark, data_dir, "merchant_sites").select(
        "site_id", "merchant_id", F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat")
    )
    near = radius_join(centres, sites, radius_km)
    ranked = top_n_per_key(near, ["user_id"], [F.col("distance_km"), F.col("site_id")], n)
    return ranked.select("user_id", "site_id", "merchant_id", "distance_km", F.col("pos").alias("rank"))


def nearby_sites(spark: SparkSession, data_dir: str, radius_km: float = 2.0) -> DataFrame:
    """Every ordered pair of sites within ``radius_km``, each site paired with itself included."""
    return radius_neighbors(table(spark, data_dir, "merchant_sites"), radius_km, "site_id")


def _spread_sql(v: str) -> str:
    masks = [(16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)]
    out = f"CAST({v} AS BIGINT)"
    for s, m in masks:
        out = f"(({out} | ({out} << {s})) & {m})"
    return out


def _step_sql(v: str, lo: float, hi: float) -> str:
    return f"least(greatest(CAST(floor(({v} - ({lo})) / {hi - lo} * 67108864.0) AS BIGINT), 0), 67108863)"


_HAV = (
    "2 * {r} / 1000.0 * asin(least(sqrt(pow(sin((radians({la2}) - radians({la1})) / 2), 2) + "
    "cos(radians({la1})) * cos(radians({la2})) * pow(sin((radians({lo2}) - radians({lo1})) / 2), 2)), 1.0))"
)


def _hav_sql(lo1, la1, lo2, la2):
    return _HAV.format(r=EARTH_RADIUS_M, lo1=lo1, la1=la1, lo2=lo2, la2=la2)


_L = MERCATOR_LAT_LIMIT
_VALID = f"lon IS NOT NULL AND lat IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= {_L}"
_LOC_CTE = f"""loc AS (
  SELECT user_id, lon, lat, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, lon DESC, lat DESC) AS rn
    FROM user_places WHERE {_VALID}) WHERE rn = 1
)"""

LATEST_USER_LOCATIONS_SQL = f"WITH {_LOC_CTE} SELECT user_id, lon, lat, updated_at FROM loc"

MERCHANT_GEO_CELLS_SQL = f"""
WITH s AS (
  SELECT site_id, merchant_id, {_step_sql('lon', -180.0, 180.0)} AS x, {_step_sql('lat', -_L, _L)} AS y
  FROM merchant_sites WHERE {_VALID}
)
SELECT site_id, merchant_id, ({_spread_sql('y')} | ({_spread_sql('x')} << 1)) AS cell,
       -180.0 + (x + 0.5) * {360.0 / 67108864.0} AS center_lon,
       -{_L} + (y + 0.5) * {2 * _L / 67108864.0} AS center_lat
FROM s
"""

_GH_CHARS = " || ".join(
    f"substr('{GEOHASH_ALPHABET}', CAST(((h >> {52 - 5 * (i + 1)}) & 31) + 1 AS INTEGER), 1)" for i in range(10)
)

MERCHANT_GEOHASHES_SQL = f"""
WITH s AS (
  SELECT site_id, {_step_sql('lon', -180.0, 180.0)} AS x, {_step_sql('lat', -_L, _L)} AS y
  FROM merchant_sites WHERE {_VALID}
), c AS (
  SELECT site_id, -180.0 + (x + 0.5) * {360.0 / 67108864.0} AS clon, -{_L} + (y + 0.5) * {2 * _L / 67108864.0} AS clat FROM s
), g AS (
  SELECT site_id, {_step_sql('clon', -180.0, 180.0)} AS gx, {_step_sql('clat', -90.0, 90.0)} AS gy FROM c
), h AS (
  SELECT site_id, ({_spread_sql('gy')} | ({_spread_sql('gx')} << 1)) AS h FROM g
)
SELECT site_id, {_GH_CHARS} || '0' AS geohash FROM h
"""

PAIR_DISTANCES_SQL = f"""
WITH {_LOC_CTE}, p AS (SELECT DISTINCT user_id, merchant_id FROM test_pairs),
cand AS (
  SELECT p.user_id, p.merchant_id, s.site_id, {_hav_sql('l.lon', 'l.lat', 's.lon', 's.lat')} AS d
  FROM p JOIN loc l ON p.user_id = l.user_id JOIN merchant_sites s ON s.merchant_id = p.merchant_id
), best AS (
  SELECT user_id, merchant_id, site_id, d FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, merchant_id ORDER BY d, site_id) AS rn FROM cand) WHERE rn = 1
)
SELECT p.user_id, p.merchant_id, b.site_id AS nearest_site_id, b.d AS distance_km
FROM p LEFT JOIN best b ON p.user_id = b.user_id AND p.merchant_id = b.merchant_id
"""

# Brute force over every (user, site) pair: the check on the cell join.
MERCHANTS_NEAR_USERS_SQL = f"""
WITH {_LOC_CTE}, cand AS (
  SELECT l.user_id, s.site_id, s.merchant_id, {_hav_sql('l.lon', 'l.lat', 's.lon', 's.lat')} AS distance_km
  FROM loc l CROSS JOIN merchant_sites s
)
SELECT user_id, site_id, merchant_id, distance_km,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY distance_km, site_id) - 1 AS BIGINT) AS rank
FROM cand WHERE distance_km <= 5.0
"""

NEARBY_SITES_SQL = f"""
SELECT a.site_id, b.site_id AS neighbor_id, {_hav_sql('a.lon', 'a.lat', 'b.lon', 'b.lat')} AS distance_km
FROM merchant_sites a CROSS JOIN merchant_sites b
WHERE {_hav_sql('a.lon', 'a.lat', 'b.lon', 'b.lat')} <= 2.0
"""

