"""Nightly feature-store refresh: features, scores, and an upsert of scores into the keyed store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import keyed
from cartwheel.plans.common import store_and_reload, table
from cartwheel.plans.models import score_test_pairs
from cartwheel.plans.store import score_key, score_state
from cartwheel.session import job_dir

DEFAULT_TTL_MS = 7 * 24 * 3600 * 1000


def feature_store_refresh(spark: SparkSession, data_dir: str, ttl_ms: int = DEFAULT_TTL_MS, out_dir: str | None = None) -> DataFrame:
    """Recompute pair features, score every test pair and upsert the scores with a lifetime.

    The refresh runs as of the latest write in the store.  Every scored pair becomes a SET of
    ``score:{user}:{merchant}`` with value ``prob`` rounded to 4 places and deadline
    ``as_of + ttl_ms``, sequenced after the last existing write.  Keys whose deadline has passed
    at ``as_of`` are dropped first and reported as 'expired'; each applied SET is reported as
    'set' with the value it replaced.  The new state is stored and returned with an ``event``
    column (null for untouched keys).
    """
    base = out_dir or job_dir(spark, "feature_store_refresh")
    kv = table(spark, data_dir, "kv_writes")
    bounds = kv.agg(F.max("ts").alias("as_of"), F.max("seq").alias("max_seq"))
    as_of, max_seq = bounds.select("as_of").scalar(), bounds.select("max_seq").scalar()
    scores = score_test_pairs(spark, data_dir, out_dir=f"{base}/scoring")
    updates = scores.select(
        score_key(F.col("user_id"), F.col("merchant_id")).alias("key"),
        F.format_number(F.col("prob"), 4).alias("value"),
        (as_of + F.expr(f"make_dt_interval(0, 0, 0, {ttl_ms / 1000.0})")).alias("expires_at"),
        (max_seq + 1 + F.monotonically_increasing_id()).alias("seq"),
    )
    state = score_state(kv)
    alive = state.where(F.col("expires_at").isNull() | (as_of <= F.col("expires_at")))
    expired = state.join(alive.select("key"), "key", "left_anti").select("key", F.lit("expired").alias("event"))
    merged = keyed.upsert(alive, updates, ["key"], "seq", "set")
    previous = alive.select("key", F.col("value").alias("previous_value"))
    touched = updates.select("key").distinct().withColumn("_set", F.lit(True))
    new_state = (
        merged.join(touched, "key", "left")
        .join(previous, "key", "left")
        .select(
            "key", "value", "expires_at", "previous_value",
            F.when(F.col("_set"), F.lit("set")).alias("event"),
        )
    )
    stored = store_and_reload(spark, new_state, "feature_store_refresh", f"{base}/state")
    events = stored.where(F.col("event").isNotNull()).select("key", "event", "value", "previous_value").unionByName(
        expired.select("key", "event", F.lit(None).cast("string").alias("value"), F.lit(None).cast("string").alias("previous_value"))
    )
    events.write.mode("overwrite").parquet(f"{base}/events")
    return stored
