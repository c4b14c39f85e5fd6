"""Feature jobs over the activity log: pair, user and merchant behaviour counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import features as ft
from cartwheel.plans.common import store_and_reload, table
from cartwheel.sources.tables import load_user_log

MERCHANT_USER_COUNTS_SQL = """
SELECT merchant_id,
       CAST(COUNT(DISTINCT CASE WHEN action_type = 0 THEN user_id END) AS BIGINT) AS num_of_click_user,
       CAST(COUNT(DISTINCT CASE WHEN action_type = 3 THEN user_id END) AS BIGINT) AS num_of_favor_user,
       CAST(COUNT(DISTINCT CASE WHEN action_type = 2 THEN user_id END) AS BIGINT) AS num_of_purchase_user
FROM user_log
WHERE action_type IN (0, 2, 3)
GROUP BY merchant_id
"""

# Written as literal per-slice tables and joins, independent of the aggregate rewrite.
MERCHANT_USER_COUNTS_REFERENCE_KEYS_SQL = """
WITH c AS (SELECT merchant_id, COUNT(DISTINCT user_id) AS n FROM user_log WHERE action_type = 0 GROUP BY 1),
     f AS (SELECT merchant_id, COUNT(DISTINCT user_id) AS n FROM user_log WHERE action_type = 3 GROUP BY 1),
     p AS (SELECT merchant_id, COUNT(DISTINCT user_id) AS n FROM user_log WHERE action_type = 2 GROUP BY 1),
     sizes AS (SELECT (SELECT COUNT(*) FROM c) AS nc, (SELECT COUNT(*) FROM f) AS nf, (SELECT COUNT(*) FROM p) AS np),
     base AS (
       SELECT merchant_id FROM p WHERE (SELECT np > greatest(nc, nf) FROM sizes)
       UNION ALL
       SELECT merchant_id FROM c WHERE (SELECT NOT (np > greatest(nc, nf)) AND nc > nf FROM sizes)
       UNION ALL
       SELECT merchant_id FROM f WHERE (SELECT NOT (np > greatest(nc, nf)) AND NOT (nc > nf) FROM sizes)
     )
SELECT b.merchant_id,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS num_of_click_user,
       CAST(COALESCE(f.n, 0) AS BIGINT) AS num_of_favor_user,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS num_of_purchase_user
FROM base b
LEFT JOIN c ON b.merchant_id = c.merchant_id
LEFT JOIN f ON b.merchant_id = f.merchant_id
LEFT JOIN p ON b.merchant_id = p.merchant_id
"""

USER_ITEM_COUNTS_REFERENCE_KEYS_SQL = """
WITH c AS (SELECT user_id, COUNT(DISTINCT item_id) AS n FROM user_log WHERE action_type = 0 GROUP BY 1),
     f AS (SELECT user_id, COUNT(DISTINCT item_id) AS n FROM user_log WHERE action_type = 3 GROUP BY 1),
     p AS (SELECT user_id, COUNT(DISTINCT item_id) AS n FROM user_log WHERE action_type = 2 GROUP BY 1),
     sizes AS (SELECT (SELECT COUNT(*) FROM c) AS nc, (SELECT COUNT(*) FROM f) AS nf, (SELECT COUNT(*) FROM p) AS np),
     base AS (
       SELECT user_id FROM p WHERE (SELECT np >= greatest(nc, nf) FROM sizes)
       UNION ALL
       SELECT user_id FROM c WHERE (SELECT NOT (np >= greatest(nc, nf)) AND nc > nf FROM sizes)
       UNION ALL
       SELECT user_id FROM f WHERE (SELECT NOT (np >= greatest(nc, nf)) AND NOT (nc > nf) FROM sizes)
     )
SELECT b.user_id,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS item_click,
       CAST(COALESCE(f.n, 0) AS BIGINT) AS item_favor,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS item_purchase
FROM base b
LEFT JOIN c ON b.user_id = c.user_id
LEFT JOIN f ON b.user_id = f.user_id
LEFT JOIN p ON b.user_id = p.user_id
"""

USER_MERCHANT_ACTION_COUNTS_SQL = """
SELECT user_id, merchant_id, action_type, CAST(COUNT(*) AS BIGINT) AS action_count
FROM user_log GROUP BY user_id, merchant_id, action_type
"""

USER_MERCHANT_FEATURES_SQL = """
SELECT user_id, merchant_id,
       CAST(COUNT_IF(action_type = 0) AS BIGINT) AS click_action,
       CAST(COUNT_IF(action_type = 3) AS BIGINT) AS favor_action,
       CAST(COUNT_IF(action_type = 2) AS BIGINT) AS purchase_action
FROM user_log WHERE action_type IN (0, 2, 3)
GROUP BY user_id, merchant_id
"""

USER_MERCHANT_FEATURES_REFERENCE_SQL = """
WITH c AS (SELECT user_id, merchant_id, COUNT(*) AS n FROM user_log WHERE action_type = 0 GROUP BY 1, 2),
     f AS (SELECT user_id, merchant_id, COUNT(*) AS n FROM user_log WHERE action_type = 3 GROUP BY 1, 2),
     p AS (SELECT user_id, merchant_id, COUNT(*) AS n FROM user_log WHERE action_type = 2 GROUP BY 1, 2)
SELECT c.user_id, c.merchant_id, CAST(c.n AS BIGINT) AS click_action,
       CAST(f.n AS BIGINT) AS favor_action, CAST(p.n AS BIGINT) AS purchase_action
FROM c JOIN f USING (user_id, merchant_id) JOIN p USING (user_id, merchant_id)
"""

MERCHANT_ACTION_TOTALS_SQL = """
SELECT merchant_id,
       CAST(COUNT_IF(action_type = 0) AS BIGINT) AS num_of_click,
       CAST(COUNT_IF(action_type = 3) AS BIGINT) AS num_of_favor,
       CAST(COUNT_IF(action_type = 2) AS BIGINT) AS num_of_purchase
FROM user_log WHERE action_type IN (0, 2, 3)
GROUP BY merchant_id
"""

USER_FEATURES_SQL = """
SELECT user_id,
       CAST(COUNT(DISTINCT CASE WHEN action_type = 0 THEN item_id END) AS BIGINT) AS item_click,
       CAST(COUNT(DISTINCT CASE WHEN action_type = 3 THEN item_id END) AS BIGINT) AS item_favor,
       CAST(COUNT(DISTINCT CASE WHEN action_type = 2 THEN item_id END) AS BIGINT) AS item_purchase,
       CAST(COUNT(DISTINCT CASE WHEN action_type = 0 THEN merchant_id END) AS BIGINT) AS merchant_click,
       CAST(COUNT(DISTINCT CASE WHEN action_type = 3 THEN merchant_id END) AS BIGINT) AS merchant_favor,
       CAST(COUNT(DISTINCT CASE WHEN action_type = 2 THEN merchant_id END) AS BIGINT) AS merchant_purchase,
       CAST(COUNT(DISTINCT CASE WHEN action_type = 0 THEN cat_id END) AS BIGINT) AS category_click,
       CAST(COUNT(DISTINCT CASE WHEN action_type = 3 THEN cat_id END) AS BIGINT) AS category_favor,
       CAST(COUNT(DISTINCT CASE WHEN action_type = 2 THEN cat_id END) AS BIGINT) AS category_purchase,
       CAST(COUNT_IF(action_type = 0) AS BIGINT) AS num_of_click,
       CAST(COUNT_IF(action_type = 3) AS BIGINT) AS num_of_favor,
       CAST(COUNT_IF(action_type = 2) AS BIGINT) AS num_of_purchase
FROM user_log WHERE action_type IN (0, 2, 3)
GROUP BY user_id
"""

MERCHANT_DAILY_USER_COUNTS_SQL = """
SELECT merchant_id, time_stamp AS day,
       CAST(COUNT(DISTINCT CASE WHEN action_type = 0 THEN user_id END) AS BIGINT) AS num_click_users,
       CAST(COUNT(DISTINCT CASE WHEN action_type = 3 THEN user_id END) AS BIGINT) AS num_favor_users,
       CAST(COUNT(DISTINCT CASE WHEN action_type = 2 THEN user_id END) AS BIGINT) AS num_purchase_users
FROM user_log
WHERE action_type IN (0, 2, 3) AND time_stamp IS NOT NULL
GROUP BY merchant_id, time_stamp
"""

TABLE_COUNTS_SQL = """
SELECT 'user_info' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM user_info
UNION ALL SELECT 'user_log', CAST(COUNT(*) AS BIGINT) FROM user_log
UNION ALL SELECT 'train_pairs', CAST(COUNT(*) AS BIGINT) FROM train_pairs
UNION ALL SELECT 'test_pairs', CAST(COUNT(*) AS BIGINT) FROM test_pairs
"""

RECENT_ITEMS_FROM_LOG_SQL = """
WITH firsts AS (
  SELECT user_id, item_id, MAX(seq) AS last_seq FROM user_log GROUP BY user_id, item_id
), ranked AS (
  SELECT user_id, item_id, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY last_seq DESC) - 1 AS pos
  FROM firsts
)
SELECT user_id, CAST(pos AS INTEGER) AS pos, item_id FROM ranked WHERE pos < 10
"""

TOP_MERCHANTS_BY_PURCHASES_SQL = """
WITH s AS (
  SELECT cat_id, merchant_id, COUNT(*) AS purchases FROM user_log WHERE action_type = 2 GROUP BY 1, 2
), r AS (
  SELECT cat_id, merchant_id, purchases,
         ROW_NUMBER() OVER (PARTITION BY cat_id ORDER BY purchases DESC, merchant_id DESC) - 1 AS pos
  FROM s
)
SELECT cat_id, CAST(pos AS BIGINT) AS pos, merchant_id, CAST(purchases AS BIGINT) AS purchases FROM r WHERE pos < 10
"""

PAGE_RECORDS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY seq) - 1 AS INTEGER) AS pos,
       to_json(struct_pack(user_id, item_id, cat_id, merchant_id, brand_id, time_stamp, action_type, seq))::VARCHAR AS record
FROM (SELECT * FROM user_log ORDER BY seq LIMIT 10)
"""


def merchant_user_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None, preview_rows: int = 20) -> DataFrame:
    """Flagship job: distinct users per merchant who clicked, favourited and purchased.

    Reads the log with its schema (accepting the seller header), prints a preview of the
    first ``preview_rows`` log lines in log order, stores the result table and returns it.
    """
    log = load_user_log(spark, data_dir)
    if preview_rows:
        log.orderBy("seq").limit(preview_rows).show(preview_rows, truncate=False)
    return store_and_reload(spark, ft.merchant_user_counts(log), "merchant_user_counts", out_dir)


def merchant_user_counts_reference_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant counts with the original job's key loss (largest-slice keys only)."""
    return ft.merchant_user_counts_reference_keys(load_user_log(spark, data_dir))


def user_item_counts_reference_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct item counts per user with the original job's key loss."""
    return ft.user_item_counts_reference_keys(load_user_log(spark, data_dir))


def user_merchant_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (user, merchant, action) for every action code."""
    return ft.user_merchant_action_counts(load_user_log(spark, data_dir))


def user_merchant_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pair click/favourite/purchase counts, stored as the pair feature table."""
    pairs = ft.user_merchant_features(load_user_log(spark, data_dir))
    return store_and_reload(spark, pairs, "user_merchant_features", out_dir)


def user_merchant_features_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts only for pairs with all three actions, as originally computed."""
    return ft.user_merchant_features_reference(load_user_log(spark, data_dir))


def user_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-user distinct counts and action totals, stored as the user feature table."""
    users = ft.user_features(load_user_log(spark, data_dir))
    return store_and_reload(spark, users, "user_features", out_dir)


def merchant_action_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, favourites and purchases received per merchant."""
    return ft.merchant_action_totals(load_user_log(spark, data_dir))


def merchant_daily_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct clicking, favouriting and purchasing users per merchant."""
    return ft.merchant_daily_user_counts(load_user_log(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each of the four application inputs, in one job."""
    parts = [
        table(spark, data_dir, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in ("user_info", "user_log", "train_pairs", "test_pairs")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recent_items_from_log(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each user's ``n`` most recent distinct items, newest first.

    An item's recency is its latest ``seq`` for the user, so items are first collapsed with a
    map-side ``max`` per (user, item); the per-user top-n then uses a plain ``row_number``
    filter, which Spark plans as a group limit before the window sort.
    """
    from cartwheel.operators.ranking import top_n_per_key

    log = load_user_log(spark, data_dir)
    latest = log.groupBy("user_id", "item_id").agg(F.max("seq").alias("last_seq"))
    ranked = top_n_per_key(latest, ["user_id"], [F.col("last_seq").desc()], n)
    return ranked.select("user_id", F.col("pos").cast("int").alias("pos"), "item_id")


def top_merchants_by_purchases(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` merchants per category by purchase rows, ties to the larger merchant id."""
    from cartwheel.operators.ranking import top_n_per_key

    log = load_user_log(spark, data_dir)
    scores = (
        log.where(F.col("action_type") == ft.PURCHASE)
        .groupBy("cat_id", "merchant_id")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    ranked = top_n_per_key(scores, ["cat_id"], [F.col("purchases").desc(), F.col("merchant_id").desc()], k)
    return ranked.select("cat_id", "pos", "merchant_id", "purchases")


def page_records(spark: SparkSession, data_dir: str, page: int = 1, size: int = 10) -> DataFrame:
    """One page of the log in log order as JSON records with all eight log columns.

    Planned as a global top-k (each task keeps its first ``page * size`` rows), not a full sort.
    """
    from cartwheel.operators.ranking import page as page_of

    log = load_user_log(spark, data_dir)
    rows = page_of(log, ["seq"], page, size)
    cols = ["user_id", "item_id", "cat_id", "merchant_id", "brand_id", "time_stamp", "action_type", "seq"]
    return rows.select(
        F.col("pos").cast("int").alias("pos"),
        F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("record"),
    )

