"""Jobs that change what the store holds: lists that rotate, and scores set in whole batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import keyed, sequences
from cartwheel.plans import store
from cartwheel.plans.common import store_and_reload, table


def rotate_recent_items(spark: SparkSession, data_dir: str, day: str = "1111", keep: int = 3, out_dir: str | None = None) -> DataFrame:
    """Push a day's purchases to the recent-items lists that exist, then move all but ``keep`` items to archives."""
    lists = store_and_reload(spark, store.recent_lists(table(spark, data_dir, "kv_writes")), "recent_lists")
    bought = table(spark, data_dir, "user_log").where((F.col("action_type") == 2) & (F.col("time_stamp") == day))
    pushes = bought.dropDuplicates(["seq"]).select(
        F.concat(F.lit("recent:"), F.col("user_id").cast("string")).alias("key"), "seq", F.col("item_id").cast("string").alias("value")
    )
    moved = sequences.move_from_tail(sequences.push_if_present(lists, pushes), keep, "recent:", "archive:")
    return store_and_reload(spark, moved, "rotated_lists", out_dir)


def seed_scores(pairs: DataFrame, scores: DataFrame, start: str) -> tuple[DataFrame, DataFrame]:
    """Give the pairs (user_id, merchant_id) of each merchant without any score the score ``start``.

    ``scores`` (key, value) are those alive.  Returns the pairs with ``inserted`` and ``score``, and the scores
    afterwards.
    """
    keyed_pairs = pairs.select("user_id", "merchant_id").distinct().withColumn("key", store.score_key(F.col("user_id"), F.col("merchant_id")))
    updates = keyed_pairs.withColumn("value", F.lit(start))
    result = keyed.insert_batches(scores, updates, ["key"], ["merchant_id"])
    after = scores.select("key", "value").unionByName(result.where("inserted").select("key", "value"))
    return result.select("user_id", "merchant_id", "inserted", F.col("value").alias("score")), after


def seed_merchant_scores(spark: SparkSession, data_dir: str, as_of=None, start: str = "0.5", out_dir: str | None = None) -> DataFrame:
    """Score all test pairs of every merchant none of whose pairs has a live score; the score table is stored."""
    kv = table(spark, data_dir, "kv_writes")
    live = store_and_reload(spark, keyed.live_at(store.score_state(kv), store.as_of_time(kv, as_of)), "live_scores")
    seeded, after = seed_scores(table(spark, data_dir, "test_pairs"), live, start)
    seeded = store_and_reload(spark, seeded, "seeded_pairs")
    store_and_reload(spark, after, "seeded_scores", out_dir)
    return seeded


ROTATE_RECENT_ITEMS_SQL = store.with_valid_writes(f"""
WITH {store.LISTS_CTE}, b AS (
  SELECT DISTINCT seq, 'recent:' || user_id AS key, CAST(item_id AS VARCHAR) AS value FROM user_log WHERE action_type = 2 AND time_stamp = '1111'
), u AS (
  SELECT key, pos AS place, value FROM lst
  UNION ALL SELECT key, -seq - 1, value FROM b WHERE key IN (SELECT key FROM lst)
), r AS (
  SELECT key, row_number() OVER (PARTITION BY key ORDER BY place) - 1 AS pos, value FROM u
)
SELECT CASE WHEN pos < 3 THEN key ELSE 'archive:' || substr(key, 8) END AS key, CASE WHEN pos < 3 THEN pos ELSE pos - 3 END AS pos, value FROM r
""")
