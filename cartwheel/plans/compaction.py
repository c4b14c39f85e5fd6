"""Compaction of the store's write log: the fewest writes that rebuild what is left of it."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import keyed
from cartwheel.plans import store
from cartwheel.plans.common import table
from cartwheel.session import job_dir

COLUMNS = {"key": "string", "op": "string", "pos": "long", "field": "string", "value": "string", "amount": "double", "expires_at": "timestamp"}


def _writes(state: DataFrame, op: str | Column, **values: str) -> DataFrame:
    """One write ``op`` per row of ``state``; ``values`` names the column behind each part of the write."""
    parts = {"key": F.col("key"), "op": F.lit(op) if isinstance(op, str) else op} | {part: F.col(c) for part, c in values.items()}
    return state.select(*[parts.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in COLUMNS.items()])


def compacted(kv: DataFrame, as_of: Column) -> DataFrame:
    """The writes that rebuild, in an empty store, the state that all of ``kv`` gives at ``as_of``.

    Each live score, counter, note, list item, set or leaderboard member and profile field takes one
    write.  List items are pushed to the tail in the order of ``pos``.
    """
    totals = keyed.distinct_writes(keyed.writes_of(kv, ["INCRBY", "INCRBYFLOAT"])).groupBy("key").agg(
        F.sum("amount").alias("total"), F.bool_or(F.col("op") == "INCRBYFLOAT").alias("fractional")
    )
    return reduce(DataFrame.unionByName, [
        _writes(keyed.live_at(store.score_state(kv), as_of), "SET", value="value", expires_at="expires_at"),
        _writes(totals, F.when(F.col("fractional"), "INCRBYFLOAT").otherwise("INCRBY"), amount="total"),
        _writes(store.notes(kv), "APPEND", value="text"),
        _writes(store.recent_lists(kv), "RPUSH", pos="pos", value="value"),
        _writes(store.audience_set(kv), "SADD", field="member"),
        _writes(store.leaderboard(kv), "ZADD", field="member", amount="score"),
        _writes(store.profile_fields(kv), "HSET", field="field", value="value"),
    ])


def publish_log(writes: DataFrame, log_dir: str) -> None:
    """Make ``writes`` the current log of ``log_dir``.

    They go to a folder of their own, and only when that is complete is it listed in ``versions``.  So
    readers see the old log or the new one, also if the job dies half-way.
    """
    path = f"{log_dir}/log-{uuid.uuid4().hex}"
    writes.write.parquet(path)
    writes.sparkSession.range(1).select(F.current_timestamp().alias("published_at"), F.lit(path).alias("path")).coalesce(1).write.mode("append").parquet(f"{log_dir}/versions")


def current_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The log that was published last to ``log_dir``."""
    return spark.read.parquet(spark.read.parquet(f"{log_dir}/versions").agg(F.max_by("path", "published_at")).first()[0])


def compact_store_writes(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Replace the write log by its shortest form as of a time (default: the latest write)."""
    kv = table(spark, data_dir, "kv_writes")
    log_dir = out_dir or job_dir(spark, "compacted_writes")
    publish_log(compacted(kv, store.as_of_time(kv, as_of)), log_dir)
    return current_log(spark, log_dir)
