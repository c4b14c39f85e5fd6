"""Activity jobs: daily active-user bitmaps and mergeable daily reach sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import bitmaps, sketches
from cartwheel.plans.common import store_and_reload
from cartwheel.sources.tables import load_user_log


def _active(spark: SparkSession, data_dir: str) -> DataFrame:
    log = load_user_log(spark, data_dir)
    return log.where(F.col("time_stamp").isNotNull()).select(F.col("time_stamp").alias("day"), "user_id")


def active_bitmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return bitmaps.build_bitmap(_active(spark, data_dir), ["day"], "user_id")


def daily_active_bitmaps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One bitmap per day with each active user's bit set, stored as 64-bit words."""
    out = active_bitmaps(spark, data_dir).select("day", "word_idx", "word", "n_bytes")
    return store_and_reload(spark, out, "daily_active_bitmaps", out_dir)


def daily_active_counts(spark: SparkSession, data_dir: str, start: int = 0, end: int = -1) -> DataFrame:
    """Set bits of each day's bitmap within a byte range: daily active users."""
    counted = bitmaps.bitmap_count(active_bitmaps(spark, data_dir), ["day"], start, end)
    return counted.select("day", F.col("count").alias("active_users"))


def first_active_offset(spark: SparkSession, data_dir: str, bit: int = 1) -> DataFrame:
    """First offset holding ``bit`` in each day's bitmap."""
    return bitmaps.bitmap_first(active_bitmaps(spark, data_dir), ["day"], bit)


def retained_users(spark: SparkSession, data_dir: str, day_a: str = "1111", day_b: str = "1112") -> DataFrame:
    """Users active on both days, on either, and on exactly one, from the two days' bitmaps."""
    bm = active_bitmaps(spark, data_dir)
    a = bm.where(F.col("day") == day_a)
    b = bm.where(F.col("day") == day_b)
    parts = []
    for op in ("and", "or", "xor"):
        words = bitmaps.combine_bitmaps(a, b, op)
        parts.append(bitmaps.set_offsets(words).select(F.lit(op).alias("op"), F.col("offset").alias("user_id")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def daily_reach_sketches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per merchant and day, a mergeable sketch of the distinct users and its estimate; stored."""
    log = load_user_log(spark, data_dir)
    rows = log.where(F.col("time_stamp").isNotNull()).select("merchant_id", F.col("time_stamp").alias("day"), "user_id")
    sk = sketches.distinct_sketch(rows, ["merchant_id", "day"], "user_id")
    out = sk.select("merchant_id", "day", "sketch", F.col("est").alias("est_users"))
    return store_and_reload(spark, out, "daily_reach_sketches", out_dir)


def merged_reach(
    spark: SparkSession, data_dir: str, first_day: str = "0501", last_day: str = "1112", sketch_dir: str | None = None
) -> DataFrame:
    """Distinct users per merchant over a day range, from daily sketches alone.

    ``sketch_dir`` is what ``daily_reach_sketches`` stored; without it the sketches are made first.
    """
    stored = spark.read.parquet(sketch_dir) if sketch_dir else daily_reach_sketches(spark, data_dir)
    in_range = stored.where(F.col("day").between(first_day, last_day))
    return sketches.merge_sketches(in_range, ["merchant_id"]).select("merchant_id", F.col("est").alias("est_users"))


DAILY_ACTIVE_BITMAPS_SQL = """
WITH w AS (
  SELECT time_stamp AS day, user_id // 64 AS word_idx,
         bit_or(CAST(1 AS UBIGINT) << CAST(63 - user_id % 64 AS INTEGER)) AS u
  FROM user_log WHERE time_stamp IS NOT NULL GROUP BY 1, 2
), n AS (
  SELECT time_stamp AS day, max(user_id) // 8 + 1 AS n_bytes FROM user_log WHERE time_stamp IS NOT NULL GROUP BY 1
)
SELECT w.day, CAST(word_idx AS BIGINT) AS word_idx,
       CAST(CAST(u AS HUGEINT) - CASE WHEN u >= CAST(9223372036854775808 AS UBIGINT) THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS BIGINT) AS word,
       CAST(n_bytes AS BIGINT) AS n_bytes
FROM w JOIN n ON w.day = n.day
"""

DAILY_ACTIVE_COUNTS_SQL = """
SELECT time_stamp AS day, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS active_users
FROM user_log WHERE time_stamp IS NOT NULL GROUP BY 1
"""

FIRST_ACTIVE_OFFSET_SQL = """
SELECT time_stamp AS day, CAST(MIN(user_id) AS BIGINT) AS first_offset
FROM user_log WHERE time_stamp IS NOT NULL GROUP BY 1
"""

RETAINED_USERS_SQL = """
WITH a AS (SELECT DISTINCT user_id FROM user_log WHERE time_stamp = '1111'),
     b AS (SELECT DISTINCT user_id FROM user_log WHERE time_stamp = '1112')
SELECT 'and' AS op, user_id FROM a WHERE user_id IN (SELECT user_id FROM b)
UNION ALL SELECT 'or', user_id FROM (SELECT user_id FROM a UNION SELECT user_id FROM b)
UNION ALL SELECT 'xor', user_id FROM (
  SELECT user_id FROM a WHERE user_id NOT IN (SELECT user_id FROM b)
  UNION ALL SELECT user_id FROM b WHERE user_id NOT IN (SELECT user_id FROM a))
"""
