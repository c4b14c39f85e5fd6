"""Jobs that keep, search and export whole audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import bitmaps, keyed, ranking
from cartwheel.plans import store
from cartwheel.plans.common import store_and_reload, table

#: Largest offset of a bit.
LAST_OFFSET = 4_294_967_295


def member_bitmaps(kv: DataFrame) -> DataFrame:
    """Every audience as bitmap words, with the bit at a member's id set by adds and cleared by removals.

    Members that are no plain number up to ``LAST_OFFSET`` have no bit.
    """
    writes = keyed.writes_of(kv, ["SADD", "SREM"]).where(F.col("field").rlike(r"^(?:0|[1-9][0-9]{0,9})\z"))
    bits = writes.select("key", "seq", F.col("field").cast("long").alias("offset"), (F.col("op") == "SADD").alias("on"))
    return bitmaps.written_bitmap(bits.where(F.col("offset") <= LAST_OFFSET), ["key"], "offset", "on")


def audience_bitmaps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every audience as a bitmap of member ids, for reads of single bits."""
    words = member_bitmaps(table(spark, data_dir, "kv_writes")).where("word != 0")
    return store_and_reload(spark, words, "audience_bitmaps", out_dir)


def read_audience_bits(spark: SparkSession, bitmap_dir: str, requests: DataFrame) -> DataFrame:
    """For requests ``(key, offset)``, whether the stored bitmaps hold the bit: 1 for members, else 0."""
    return bitmaps.read_bits(spark.read.parquet(bitmap_dir), requests, ["key"])


def audience_bit_search(spark: SparkSession, data_dir: str, start: int = -128, end: int = -1) -> DataFrame:
    """First member id and first unused id of every audience within a byte range of its bitmap."""
    return bitmaps.first_in_range(member_bitmaps(table(spark, data_dir, "kv_writes")), ["key"], start, end)


def audience_contact_lists(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All members of every audience, most purchases first, with profile tier and nickname; stored."""
    kv = table(spark, data_dir, "kv_writes")
    bought = table(spark, data_dir, "user_log").where("action_type = 2").groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases"))
    bought = bought.select(F.col("user_id").cast("string").alias("member"), "purchases")
    profiles = store.profile_fields(kv).where(F.col("field").isin("tier", "nickname")).groupBy(F.substring("key", len("prof:") + 1, 2**31 - 1).alias("member")).agg(
        *[F.max(F.when(F.col("field") == name, F.col("value"))).alias(name) for name in ("tier", "nickname")]
    )
    members = keyed.lookup(keyed.lookup(store.audience_set(kv), bought, ["member"]), profiles, ["member"])
    members = members.withColumn("purchases", F.coalesce("purchases", F.lit(0)))
    lists = ranking.sorted_position(members, ["key"], [F.desc("purchases"), F.desc("member")])
    return store_and_reload(spark, lists.select("key", "pos", "member", "purchases", "tier", "nickname"), "audience_contact_lists", out_dir)


AUDIENCE_BITMAPS_SQL = store.with_valid_writes("""
WITH b AS (
  SELECT key, CAST(field AS BIGINT) AS o, arg_max(op, seq) = 'SADD' AS on_ FROM valid_writes
  WHERE op IN ('SADD', 'SREM') AND regexp_full_match(field, '0|[1-9][0-9]{0,9}') AND CAST(field AS BIGINT) <= 4294967295 GROUP BY 1, 2
), n AS (
  SELECT key, max(o) // 8 + 1 AS n_bytes FROM b GROUP BY key
), w AS (
  SELECT key, o // 64 AS word_idx, bit_or(CAST(1 AS UBIGINT) << CAST(63 - o % 64 AS INTEGER)) AS u FROM b WHERE on_ GROUP BY 1, 2
)
SELECT w.key, word_idx,
       CAST(CAST(u AS HUGEINT) - CASE WHEN u >= CAST(9223372036854775808 AS UBIGINT) THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS BIGINT) AS word,
       n_bytes
FROM w JOIN n ON w.key = n.key
""")

AUDIENCE_CONTACT_LISTS_SQL = store.with_valid_writes(f"""
WITH {store.AUDIENCES_CTE}, {store.PROFILES_CTE}, b AS (
  SELECT CAST(user_id AS VARCHAR) AS member, COUNT(*) AS purchases FROM user_log WHERE action_type = 2 GROUP BY 1
), m AS (
  SELECT a.key, a.member, coalesce(b.purchases, 0) AS purchases, t.value AS tier, k.value AS nickname
  FROM aud a LEFT JOIN b ON b.member = a.member
  LEFT JOIN pf t ON t.key = 'prof:' || a.member AND t.field = 'tier'
  LEFT JOIN pf k ON k.key = 'prof:' || a.member AND k.field = 'nickname'
)
SELECT key, row_number() OVER (PARTITION BY key ORDER BY purchases DESC, member DESC) - 1 AS pos, member, purchases, tier, nickname FROM m
""")
