"""Pair feature table: one row per labelled or test pair with profile, user, merchant and pair counts.

Built from two partial aggregates of the log - per (user, merchant) action counts and the
per-user stacked distinct counts - so the log is read twice and each shuffle carries
pre-combined rows.  Merchant features are folded from the pair counts (a pair row with a
positive click count is one distinct clicking user), which keeps a hot merchant spread over
its users until the final, tiny per-merchant combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.features import FEATURE_ACTIONS, user_features, user_merchant_features

COUNT_COLUMNS = (
    [f"u_item_{a}" for a, _ in FEATURE_ACTIONS]
    + [f"u_merchant_{a}" for a, _ in FEATURE_ACTIONS]
    + [f"u_cat_{a}" for a, _ in FEATURE_ACTIONS]
    + [f"u_num_{a}" for a, _ in FEATURE_ACTIONS]
    + [f"m_num_{a}" for a, _ in FEATURE_ACTIONS]
    + [f"m_users_{a}" for a, _ in FEATURE_ACTIONS]
    + [f"um_{a}" for a, _ in FEATURE_ACTIONS]
)
OUTPUT_COLUMNS = ["split", "user_id", "merchant_id", "label", "age_range", "gender"] + COUNT_COLUMNS


def one_profile_per_user(profiles: DataFrame) -> DataFrame:
    """One profile row per user (the smallest (age_range, gender) when a user has several)."""
    best = profiles.groupBy("user_id").agg(F.min(F.struct("age_range", "gender")).alias("p"))
    return best.select("user_id", "p.age_range", "p.gender")


def labelled_and_test_pairs(train_pairs: DataFrame, test_pairs: DataFrame) -> DataFrame:
    """Distinct train pairs (label = largest non-null label) and distinct test pairs (label null)."""
    train = train_pairs.groupBy("user_id", "merchant_id").agg(F.max("label").alias("label"))
    train = train.withColumn("split", F.lit("train"))
    test = test_pairs.select("user_id", "merchant_id").distinct()
    test = test.withColumn("label", F.lit(None).cast("int")).withColumn("split", F.lit("test"))
    return train.unionByName(test)


def count_tables(log: DataFrame, users: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Counts per user, per merchant and per pair of them; those per user only for ``users``, if given."""
    total = log.count()
    pair_counts = user_merchant_features(log, total)
    merchant = pair_counts.groupBy("merchant_id").agg(
        *[F.sum(f"{a}_action").cast("long").alias(f"m_num_{a}") for a, _ in FEATURE_ACTIONS],
        *[F.count_if(F.col(f"{a}_action") > 0).alias(f"m_users_{a}") for a, _ in FEATURE_ACTIONS],
    )
    users = user_features(log, total, users)
    renames = {}
    for a, _ in FEATURE_ACTIONS:
        renames[f"item_{a}"] = f"u_item_{a}"
        renames[f"merchant_{a}"] = f"u_merchant_{a}"
        renames[f"category_{a}"] = f"u_cat_{a}"
        renames[f"num_of_{a}"] = f"u_num_{a}"
    users = users.select("user_id", *[F.col(k).alias(v) for k, v in renames.items()])
    um = pair_counts.select(
        "user_id", "merchant_id", *[F.col(f"{a}_action").alias(f"um_{a}") for a, _ in FEATURE_ACTIONS]
    )
    return users, merchant, um


def with_counts(pairs: DataFrame, users: DataFrame, merchants: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Pairs, stored or streaming, with all ``COUNT_COLUMNS``; 0 where the log has nothing.

    The pairs are few beside the users and pairs of the log.  Hash joins keep them in memory and let the
    counts pass, where merge joins would sort all counts.
    """
    joined = pairs.hint("shuffle_hash").join(users, "user_id", "left").join(merchants, "merchant_id", "left")
    return joined.hint("shuffle_hash").join(pair_counts, ["user_id", "merchant_id"], "left").na.fill(0, COUNT_COLUMNS)


def pair_feature_table(log: DataFrame, profiles: DataFrame, train_pairs: DataFrame, test_pairs: DataFrame) -> DataFrame:
    pairs = labelled_and_test_pairs(train_pairs, test_pairs)
    profiled = pairs.join(one_profile_per_user(profiles), "user_id", "left")
    return with_counts(profiled, *count_tables(log, pairs.select("user_id"))).select(*OUTPUT_COLUMNS)
