"""Consistency of the training inputs: contradictions within and between the four tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans.behaviour import PAIR, SALE_DAY
from cartwheel.plans.common import table
from cartwheel.session import job_dir
from cartwheel.sources.tables import load_user_log

CHECKS = ("pair_in_both", "pair_without_purchase", "label_conflict", "user_without_profile", "profile_conflict", "item_conflict")
KEYS = ("user_id", "merchant_id", "item_id")


def _differs(column: str) -> Column:
    """Whether a group holds two different values; nulls contradict nothing."""
    return F.coalesce(F.min(column) != F.max(column), F.lit(False))


def _results(groups: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    """(check_name, keys, failed) for every key that a check looks at, from its (looks at, fails) columns."""
    keys = [(F.col(k) if k in groups.columns else F.lit(None).cast("long")).alias(k) for k in KEYS]
    found = F.array(*[F.struct(F.lit(name).alias("check_name"), seen.alias("seen"), failed.alias("failed")) for name, (seen, failed) in checks.items()])
    return groups.select(*keys, F.inline(found)).where("seen").select("check_name", *KEYS, "failed")


def checked_keys(log: DataFrame, profiles: DataFrame, train: DataFrame, test: DataFrame, sale_day: str) -> DataFrame:
    """Every key of every check, and whether it fails; each table is combined by key once."""

    def pairs(df: DataFrame, source: str, label: Column = F.lit(None)) -> DataFrame:
        return df.select(*PAIR, F.lit(source).alias("source"), label.cast("int").alias("label"))

    def has(source: str) -> Column:
        return F.bool_or(F.col("source") == source).alias(source)

    bought = log.where((F.col("action_type") == 2) & (F.col("time_stamp") == sale_day))
    by_pair = pairs(train, "train", F.col("label")).union(pairs(test, "test")).union(pairs(bought, "bought")).groupBy(*PAIR).agg(
        has("train"), has("test"), has("bought"), _differs("label").alias("labels")
    )
    no_profile = [F.lit(None).cast("int").alias(c) for c in ("age_range", "gender")]
    by_user = log.select("user_id", F.lit("log").alias("source"), *no_profile).union(
        profiles.select("user_id", F.lit("profile"), "age_range", "gender")
    ).groupBy("user_id").agg(has("log"), has("profile"), (_differs("age_range") | _differs("gender")).alias("profiles"))
    by_item = log.groupBy("item_id").agg(_differs("merchant_id").alias("merchants"))
    return reduce(DataFrame.union, [
        _results(
            by_pair, pair_in_both=(F.col("train"), F.col("test")), label_conflict=(F.col("train"), F.col("labels")),
            pair_without_purchase=(F.col("train") | F.col("test"), ~F.col("bought")),
        ),
        _results(by_user, user_without_profile=(F.col("log"), ~F.col("profile")), profile_conflict=(F.col("profile"), F.col("profiles"))),
        _results(by_item, item_conflict=(F.lit(True), F.col("merchants"))),
    ])


def input_consistency_report(spark: SparkSession, data_dir: str, sale_day: str = SALE_DAY, out_dir: str | None = None) -> DataFrame:
    """How many keys each check looked at and how many contradict one another.

    Stores all keys with their result; the offending ones are the partition ``failed=true``.
    """
    results = checked_keys(
        load_user_log(spark, data_dir), *[table(spark, data_dir, name) for name in ("user_info", "train_pairs", "test_pairs")], sale_day
    )
    path = out_dir or job_dir(spark, "input_consistency")
    results.write.mode("overwrite").partitionBy("failed").parquet(path)
    counts = spark.read.schema(results.schema).parquet(path).groupBy("check_name").agg(
        F.count(F.lit(1)).alias("n_checked"), F.count_if("failed").alias("n_failed")
    )
    names = spark.createDataFrame([(c,) for c in CHECKS], "check_name string")
    return names.join(counts, "check_name", "left").fillna(0, ["n_checked", "n_failed"])


INPUT_CONSISTENCY_REPORT_SQL = """
WITH pairs AS (SELECT user_id, merchant_id FROM train_pairs UNION SELECT user_id, merchant_id FROM test_pairs), r AS (
  SELECT 'pair_in_both' AS check_name, (user_id, merchant_id) IN (SELECT (user_id, merchant_id) FROM test_pairs) AS failed
  FROM (SELECT DISTINCT user_id, merchant_id FROM train_pairs)
  UNION ALL SELECT 'pair_without_purchase', (user_id, merchant_id) NOT IN (
    SELECT (user_id, merchant_id) FROM user_log WHERE action_type = 2 AND time_stamp = '1111') FROM pairs
  UNION ALL SELECT 'label_conflict', COUNT(DISTINCT label) > 1 FROM train_pairs GROUP BY user_id, merchant_id
  UNION ALL SELECT 'user_without_profile', user_id NOT IN (SELECT user_id FROM user_info) FROM (SELECT DISTINCT user_id FROM user_log)
  UNION ALL SELECT 'profile_conflict', COUNT(DISTINCT age_range) > 1 OR COUNT(DISTINCT gender) > 1 FROM user_info GROUP BY user_id
  UNION ALL SELECT 'item_conflict', COUNT(DISTINCT merchant_id) > 1 FROM user_log GROUP BY item_id
)
SELECT check_name, COUNT(r.failed) AS n_checked, COUNT(*) FILTER (WHERE r.failed) AS n_failed
FROM (SELECT unnest(['pair_in_both', 'pair_without_purchase', 'label_conflict', 'user_without_profile', 'profile_conflict', 'item_conflict']) AS check_name)
LEFT JOIN r USING (check_name) GROUP BY 1
"""
