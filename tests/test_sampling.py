"""Repeatable sampling and splitting do not depend on partitioning."""

import math

from pyspark.sql import functions as F

from cartwheel.operators import sampling
from cartwheel.operators.sampling import poisson_sample, possible_draws, split_by_key


def test_poisson_sample_bounds_and_partition_independence(spark):
    df = spark.range(20000).select(F.col("id").alias("seq"), (F.col("id") % 13).alias("v"))
    f = 0.3
    a = poisson_sample(df, f, 100)
    b = poisson_sample(df.repartition(7), f, 100)
    n = a.count()
    assert abs(n - f * 20000) <= 5 * math.sqrt(f * 20000) + 5
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sorted(map(tuple, poisson_sample(df, f, 101).collect())) != sorted(map(tuple, a.collect()))


def test_poisson_sample_counts_copies_separately(spark):
    # 4000 exact copies of one row: the draws add up to Poisson(4000 * f).
    df = spark.createDataFrame([(1, 7)] * 4000, "seq long, v long")
    n = poisson_sample(df, 0.5, 3).count()
    assert abs(n - 2000) <= 5 * math.sqrt(2000) + 5


def test_dropping_impossible_rows_keeps_the_sample(spark, monkeypatch):
    df = spark.range(30000).select(F.col("id").alias("seq"), F.when(F.col("id") % 5 > 0, F.col("id") % 7 * -0.0).alias("v"))
    df = df.union(df.where("seq % 10 = 0")).union(df.where("seq % 50 = 0"))
    assert 0 < possible_draws(df, 0.01, 9, df.columns).count() < 0.05 * df.count()
    found = {f: sorted(map(str, poisson_sample(df, f, 9).collect())) for f in (0.01, 2.0)}
    monkeypatch.setattr(sampling, "possible_draws", lambda df, *_: df)
    for f, sample in found.items():
        assert sample and sample == sorted(map(str, poisson_sample(df, f, 9).collect()))
    assert poisson_sample(df.limit(0), 0.5, 9).count() == 0


def test_split_keeps_pairs_together(spark):
    rows = [(u, m, u % 2) for u in range(300) for m in range(3)] * 2
    df = spark.createDataFrame(rows, "user_id long, merchant_id long, label int")
    out = split_by_key(df, ["user_id", "merchant_id"], 0.7, 7)
    sides = out.groupBy("user_id", "merchant_id").agg(F.count_distinct("side").alias("n"), F.first("side").alias("s"))
    assert sides.where("n > 1").count() == 0
    p = sides.count()
    share = sides.where("s = 'train'").count() / p
    assert abs(share - 0.7) <= 4 * math.sqrt(0.21 / p)
