"""Jobs on how shoppers come back to merchants: labels, base rates, recency, funnels and cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.features import FEATURE_CODES
from cartwheel.plans.common import store_and_reload, table
from cartwheel.sources.tables import load_user_log

SALE_DAY = "1111"
PAIR = ["user_id", "merchant_id"]


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_user_log(spark, data_dir).where((F.col("action_type") == 2) & F.col("time_stamp").isNotNull())


def label_sale_day_buyers(spark: SparkSession, data_dir: str, sale_day: str = SALE_DAY, out_dir: str | None = None) -> DataFrame:
    """Everyone who bought at a merchant on the sale day, and whether they bought there later or before; stored."""
    day = F.col("time_stamp")
    pairs = purchases(spark, data_dir).groupBy(*PAIR).agg(
        F.bool_or(day == sale_day).alias("on_day"), (F.max(day) > sale_day).cast("int").alias("label"), (F.min(day) < sale_day).alias("bought_before")
    )
    return store_and_reload(spark, pairs.where("on_day").drop("on_day"), "sale_day_buyers", out_dir)


def merchant_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each merchant's labelled buyers who bought there again."""
    buyers = table(spark, data_dir, "train_pairs").where("label IS NOT NULL").groupBy(*PAIR).agg(F.max("label").alias("label"))
    rates = buyers.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n_buyers"), F.count_if(F.col("label") == 1).alias("n_repeat"))
    return rates.withColumn("repeat_rate", F.col("n_repeat") / F.col("n_buyers"))


def days_before(day: Column, later: str) -> Column:
    """Days from one ``MMdd`` to another in a year of 365 days; null if either is no day."""
    date, until = (F.try_to_timestamp(F.concat(F.lit("2001"), d), F.lit("yyyyMMdd")).cast("date") for d in (day, F.lit(later)))
    return F.when(day.rlike(r"^[0-9]{4}\z"), F.datediff(until, date))


def pair_recency_features(spark: SparkSession, data_dir: str, sale_day: str = SALE_DAY, out_dir: str | None = None) -> DataFrame:
    """How recently and how often every train and test pair acted before the sale day; stored."""
    pairs = table(spark, data_dir, "train_pairs").select(*PAIR).union(table(spark, data_dir, "test_pairs").select(*PAIR)).distinct()
    log = load_user_log(spark, data_dir).where(F.col("action_type").isin(FEATURE_CODES)).select(*PAIR, "action_type", days_before(F.col("time_stamp"), sale_day).alias("age"))
    # A hash join keeps the pairs in memory and lets the log's rows pass, where a merge join would sort them.
    by_age = log.where("age > 0").join(pairs.hint("shuffle_hash"), PAIR, "left_semi").groupBy(*PAIR, "age", "action_type").agg(F.count(F.lit(1)).alias("n"))

    def rows(action: int, days: int) -> Column:
        return F.sum(F.when((F.col("action_type") == action) & (F.col("age") <= days), F.col("n")).otherwise(0))

    counts = {f"{name}_{days}d": rows(code, days) for days in (7, 30) for name, code in (("clicks", 0), ("favors", 3), ("purchases", 2))}
    recent = by_age.groupBy(*PAIR).agg(
        F.min("age").alias("days_since_last"), F.max("age").alias("days_since_first"), F.count_distinct("age").alias("active_days"),
        *[c.alias(name) for name, c in counts.items()],
    )
    features = pairs.join(recent, PAIR, "left").fillna(0, ["active_days", *counts])
    return store_and_reload(spark, features, "pair_recency_features", out_dir)


def merchant_conversion_funnel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many clicking users of each merchant went on to favourite and to buy there, in that order; stored."""
    log = load_user_log(spark, data_dir).where(F.col("time_stamp").isNotNull()).select(*PAIR, "action_type", F.struct("time_stamp", "seq").alias("at"))

    def of(action: int) -> Column:
        return F.when(F.col("action_type") == action, F.col("at"))

    users = log.groupBy(*PAIR).agg(F.min(of(0)).alias("clicked"), F.max(of(2)).alias("bought")).where("clicked IS NOT NULL")
    favors = log.where("action_type = 3").join(users.select(*PAIR, "clicked"), PAIR).where("at > clicked").groupBy(*PAIR).agg(F.min("at").alias("favored"))
    steps = users.join(favors, PAIR, "left").groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("clicked"), F.count("favored").alias("favored"), F.count_if(F.col("bought") > F.col("clicked")).alias("bought"),
        F.count_if(F.col("bought") > F.col("favored")).alias("bought_after_favor"),
    )
    return store_and_reload(spark, steps.withColumn("conversion", F.col("bought") / F.col("clicked")), "merchant_funnel", out_dir)


def repurchase_cohorts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For buyers by merchant and first month, how many bought there in that month and in each later one; stored."""
    months = purchases(spark, data_dir).select(*PAIR, F.substring("time_stamp", 1, 2).alias("month")).distinct()
    first = months.groupBy(*PAIR).agg(F.min("month").alias("cohort_month"))
    cohorts = ["merchant_id", "cohort_month"]
    active = months.join(first, PAIR).groupBy(*cohorts, "month").agg(F.count(F.lit(1)).alias("n_buyers"))
    sizes = first.groupBy(*cohorts).agg(F.count(F.lit(1)).alias("cohort_size"))
    table_ = active.join(sizes, cohorts).select(*cohorts, "month", "cohort_size", "n_buyers", (F.col("n_buyers") / F.col("cohort_size")).alias("retention"))
    return store_and_reload(spark, table_, "repurchase_cohorts", out_dir)


_PURCHASES = "SELECT user_id, merchant_id, time_stamp FROM user_log WHERE action_type = 2 AND time_stamp IS NOT NULL"

LABEL_SALE_DAY_BUYERS_SQL = f"""
SELECT user_id, merchant_id, CAST(max(time_stamp) > '1111' AS INTEGER) AS label, min(time_stamp) < '1111' AS bought_before
FROM ({_PURCHASES}) GROUP BY 1, 2 HAVING bool_or(time_stamp = '1111')
"""

MERCHANT_REPEAT_RATE_SQL = """
SELECT merchant_id, COUNT(*) AS n_buyers, CAST(SUM(label) AS BIGINT) AS n_repeat, SUM(label) / COUNT(*) AS repeat_rate
FROM (SELECT user_id, merchant_id, max(label) AS label FROM train_pairs WHERE label IS NOT NULL GROUP BY 1, 2) GROUP BY 1
"""

PAIR_RECENCY_FEATURES_SQL = """
WITH p AS (SELECT user_id, merchant_id FROM train_pairs UNION SELECT user_id, merchant_id FROM test_pairs),
l AS (
  SELECT user_id, merchant_id, action_type AS a, date_diff('day', CAST(try_strptime('2001' || time_stamp, '%Y%m%d') AS DATE), DATE '2001-11-11') AS age
  FROM user_log WHERE action_type IN (0, 2, 3)
), d AS (SELECT * FROM l WHERE age > 0)
SELECT p.user_id, p.merchant_id, CAST(min(age) AS INTEGER) AS days_since_last, CAST(max(age) AS INTEGER) AS days_since_first, COUNT(DISTINCT age) AS active_days,
  COUNT(*) FILTER (WHERE a = 0 AND age <= 7) AS clicks_7d, COUNT(*) FILTER (WHERE a = 3 AND age <= 7) AS favors_7d, COUNT(*) FILTER (WHERE a = 2 AND age <= 7) AS purchases_7d,
  COUNT(*) FILTER (WHERE a = 0 AND age <= 30) AS clicks_30d, COUNT(*) FILTER (WHERE a = 3 AND age <= 30) AS favors_30d, COUNT(*) FILTER (WHERE a = 2 AND age <= 30) AS purchases_30d
FROM p LEFT JOIN d ON d.user_id = p.user_id AND d.merchant_id = p.merchant_id GROUP BY 1, 2
"""

MERCHANT_CONVERSION_FUNNEL_SQL = """
WITH l AS (SELECT DISTINCT user_id, merchant_id, action_type AS a, time_stamp || lpad(CAST(seq AS VARCHAR), 19, '0') AS place FROM user_log WHERE time_stamp IS NOT NULL),
c AS (SELECT user_id, merchant_id, min(place) AS c FROM l WHERE a = 0 GROUP BY 1, 2),
f AS (SELECT l.user_id, l.merchant_id, min(place) AS f FROM l JOIN c ON l.user_id = c.user_id AND l.merchant_id = c.merchant_id WHERE a = 3 AND place > c GROUP BY 1, 2),
b AS (SELECT user_id, merchant_id, max(place) AS b FROM l WHERE a = 2 GROUP BY 1, 2)
SELECT c.merchant_id, COUNT(*) AS clicked, COUNT(f) AS favored, COUNT(*) FILTER (WHERE b > c) AS bought, COUNT(*) FILTER (WHERE b > f) AS bought_after_favor,
  COUNT(*) FILTER (WHERE b > c) / COUNT(*) AS conversion
FROM c LEFT JOIN f ON f.user_id = c.user_id AND f.merchant_id = c.merchant_id LEFT JOIN b ON b.user_id = c.user_id AND b.merchant_id = c.merchant_id GROUP BY 1
"""

REPURCHASE_COHORTS_SQL = f"""
WITH m AS (SELECT DISTINCT user_id, merchant_id, substr(time_stamp, 1, 2) AS month FROM ({_PURCHASES})),
c AS (SELECT *, min(month) OVER (PARTITION BY user_id, merchant_id) AS cohort_month FROM m)
SELECT x.merchant_id, x.cohort_month, x.month, s.n AS cohort_size, COUNT(*) AS n_buyers, COUNT(*) / s.n AS retention
FROM c x JOIN (SELECT merchant_id, cohort_month, COUNT(DISTINCT user_id) AS n FROM c GROUP BY 1, 2) s
  ON s.merchant_id = x.merchant_id AND s.cohort_month = x.cohort_month GROUP BY 1, 2, 3, 4
"""
