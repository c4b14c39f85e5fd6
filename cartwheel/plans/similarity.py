"""Merchants by the buyers they have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.ranking import top_n_per_key
from cartwheel.operators.sets import similar_keys
from cartwheel.plans.common import store_and_reload, table


def similar_merchants(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` merchants whose buyers overlap most with those of each merchant."""
    buyers = table(spark, data_dir, "user_log").where("action_type = 2").select("merchant_id", "user_id").distinct()
    pairs = store_and_reload(spark, similar_keys(store_and_reload(spark, buyers, "merchant_buyers"), "merchant_id", "user_id"), "merchant_overlaps")
    both = pairs.select(F.col("a").alias("merchant_id"), F.col("b").alias("similar_merchant_id"), "shared", "similarity").union(
        pairs.select("b", "a", "shared", "similarity")
    )
    top = top_n_per_key(both, ["merchant_id"], [F.desc("similarity"), F.col("similar_merchant_id")], k)
    return top.select("merchant_id", F.col("pos").cast("int").alias("pos"), "similar_merchant_id", F.col("shared").alias("shared_buyers"), "similarity")


def recommend_merchants(spark: SparkSession, data_dir: str, n: int = 10, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """For every buyer, the ``n`` merchants most similar to theirs that they have not bought from; stored."""
    similar = store_and_reload(spark, similar_merchants(spark, data_dir, k), "similar_merchants")
    buyers = table(spark, data_dir, "user_log").where("action_type = 2").select("user_id", "merchant_id").distinct()
    listed = buyers.join(similar, "merchant_id").groupBy("user_id", F.col("similar_merchant_id").alias("merchant_id")).agg(F.sum("similarity").alias("score"))
    candidates = listed.join(buyers, ["user_id", "merchant_id"], "left_anti").withColumn("score", F.round("score", 9))
    top = top_n_per_key(candidates, ["user_id"], [F.desc("score"), F.col("merchant_id")], n)
    return store_and_reload(spark, top.select("user_id", F.col("pos").cast("int").alias("pos"), "merchant_id", "score"), "recommended_merchants", out_dir)


SIMILAR_MERCHANTS_SQL = """
WITH b AS (SELECT DISTINCT merchant_id, user_id FROM user_log WHERE action_type = 2),
n AS (SELECT merchant_id, COUNT(*) AS n FROM b GROUP BY 1),
s AS (
  SELECT x.merchant_id, y.merchant_id AS similar_merchant_id, COUNT(*) AS shared_buyers
  FROM b x JOIN b y ON x.user_id = y.user_id AND x.merchant_id <> y.merchant_id GROUP BY 1, 2
), j AS (
  SELECT s.*, CAST(shared_buyers AS DOUBLE) / (p.n + q.n - shared_buyers) AS similarity
  FROM s JOIN n p ON p.merchant_id = s.merchant_id JOIN n q ON q.merchant_id = s.similar_merchant_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY similarity DESC, similar_merchant_id) AS rn FROM j
)
SELECT merchant_id, CAST(rn - 1 AS INTEGER) AS pos, similar_merchant_id, shared_buyers, similarity FROM r WHERE rn <= 10
"""

RECOMMEND_MERCHANTS_SQL = f"""
WITH similar_ AS ({SIMILAR_MERCHANTS_SQL}), b AS (SELECT DISTINCT user_id, merchant_id FROM user_log WHERE action_type = 2),
c AS (
  SELECT b.user_id, s.similar_merchant_id AS merchant_id, round(SUM(similarity), 9) AS score
  FROM b JOIN similar_ s ON s.merchant_id = b.merchant_id GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, merchant_id) AS rn FROM c
  WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.user_id = c.user_id AND b.merchant_id = c.merchant_id)
)
SELECT user_id, CAST(rn - 1 AS INTEGER) AS pos, merchant_id, score FROM r WHERE rn <= 10
"""
