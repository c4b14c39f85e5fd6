"""The nightly refresh upserts one live score per test pair with the configured lifetime."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cartwheel.plans.refresh import feature_store_refresh
from tests.conftest import DATA_ROOT

DATA = os.path.join(DATA_ROOT, "sf0.01")


def test_refresh_sets_every_test_pair(spark):
    out = feature_store_refresh(spark, DATA, ttl_ms=3_600_000)
    pairs = spark.read.parquet(f"{DATA}/test_pairs.parquet").select(
        F.concat(F.lit("score:"), F.col("user_id").cast("string"), F.lit(":"), F.col("merchant_id").cast("string")).alias("key")
    ).distinct()
    sets = out.where(F.col("event") == "set")
    assert {r.key for r in sets.collect()} == {r.key for r in pairs.collect()}
    as_of = spark.read.parquet(f"{DATA}/kv_writes.parquet").agg(F.max("ts")).collect()[0][0]
    for r in sets.collect():
        assert r.expires_at == as_of + dt.timedelta(hours=1)
        assert 0.0 <= float(r.value) <= 1.0 and len(r.value.split(".")[1]) == 4
    assert out.groupBy("key").count().where("count > 1").count() == 0
