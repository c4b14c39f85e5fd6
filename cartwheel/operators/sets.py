"""Set algebra over keyed member tables ``(key, member)`` and weighted sorted-set blends.

An absent input is an empty set: it empties an intersection and adds or removes nothing
otherwise.  Set semantics throughout: a member appears at most once in a result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def set_members(writes: DataFrame, add_op: str = "SADD", remove_op: str = "SREM") -> DataFrame:
    """Final ``(key, member)`` rows after adds and removals: a member is in when its last write adds it."""
    rows = writes.where(F.col("op").isin(add_op, remove_op) & F.col("field").isNotNull())
    last = rows.groupBy("key", F.col("field").alias("member")).agg(F.max_by(F.col("op"), F.col("seq")).alias("_op"))
    return last.where(F.col("_op") == add_op).select("key", "member")


def distinct_members(df: DataFrame, key: str = "key", member: str = "member") -> DataFrame:
    return df.select(key, member).dropDuplicates([key, member])


def set_union(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    return members.where(F.col("key").isin(list(keys))).select("member").distinct()


def set_intersect(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Members of every listed key; repeating a key changes nothing."""
    wanted = sorted(set(keys))
    hits = members.where(F.col("key").isin(wanted)).groupBy("member").agg(F.count_distinct("key").alias("_n"))
    return hits.where(F.col("_n") == len(wanted)).select("member")


#: Keys of one member paired by a task; a member with more is split.
MEMBER_KEYS = 1000


def similar_keys(sets: DataFrame, key: str, member: str) -> DataFrame:
    """All pairs of sets ``a < b`` that share a member: how many they share, and their Jaccard similarity.

    ``sets`` has one row per (key, member).  A member of very many sets meets itself in blocks: its
    keys are dealt into enough parts, and each part is paired with all of them in a task of its own.
    """
    parts = sets.groupBy(member).agg((1 + F.floor(F.count(F.lit(1)) / MEMBER_KEYS)).alias("_parts")).where("_parts > 1")
    dealt = sets.join(parts, member, "left").select(
        F.col(member).alias("_m"), F.col(key).alias("_k"), F.coalesce("_parts", F.lit(1)).alias("_parts")
    )
    left = dealt.select("_m", F.col("_k").alias("a"), F.pmod(F.xxhash64("_k"), F.col("_parts")).alias("_part"))
    right = dealt.select("_m", F.col("_k").alias("b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)).alias("_part"))
    shared = left.join(right, ["_m", "_part"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    sizes = sets.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    for side in ("a", "b"):
        shared = shared.join(sizes.select(F.col(key).alias(side), F.col("_n").alias(f"_n{side}")), side)
    return shared.select("a", "b", "shared", (F.col("shared") / (F.col("_na") + F.col("_nb") - F.col("shared"))).alias("similarity"))


def set_difference(members: DataFrame, first: str, others: Sequence[str]) -> DataFrame:
    """Members of ``first`` that are in none of ``others``."""
    base = members.where(F.col("key") == first).select("member")
    rest = members.where(F.col("key").isin(list(others))).select("member")
    return base.join(rest, "member", "left_anti").distinct()


def listing(spark: SparkSession, keys: Sequence[str], weights: Sequence[float] | None) -> DataFrame:
    """The listed inputs as ``(idx, key, weight)``; a key listed twice appears twice."""
    weights = list(weights) if weights is not None else [1.0] * len(keys)
    if len(weights) != len(keys):
        raise ValueError("one weight per key is required")
    rows = [(i, k, float(w)) for i, (k, w) in enumerate(zip(keys, weights))]
    return spark.createDataFrame(rows, "idx int, key string, weight double")


def _combine(listed: DataFrame, zset: DataFrame, mode: str) -> DataFrame:
    joined = zset.join(listed, "key")
    prod = F.col("weight") * F.col("score")
    joined = joined.withColumn("_w", F.when(F.isnan(prod), F.lit(0.0)).otherwise(prod))
    agg = {"sum": F.sum("_w"), "min": F.min("_w"), "max": F.max("_w")}[mode]
    return joined.groupBy("member").agg(agg.alias("score"), F.count(F.lit(1)).alias("_n"))


def weighted_union(listed: DataFrame, zset: DataFrame, mode: str = "sum") -> DataFrame:
    """Per member of any listed key: sum, min or max of ``weight * score``; NaN counts as 0."""
    out = _combine(listed, zset, mode)
    return out.select("member", F.when(F.isnan("score"), 0.0).otherwise(F.col("score")).alias("score"))


def weighted_intersect(listed: DataFrame, n_listed, zset: DataFrame, mode: str = "sum") -> DataFrame:
    """As ``weighted_union`` for members present in every listing (a key listed twice counts twice)."""
    out = _combine(listed, zset, mode).where(F.col("_n") == n_listed)
    return out.select("member", F.when(F.isnan("score"), 0.0).otherwise(F.col("score")).alias("score"))


def sample_members(members: DataFrame, n: int, seed: int, key: str = "key", member: str = "member") -> DataFrame:
    """Up to ``n`` distinct random members per key; with a negative ``n``, exactly ``|n|``
    members drawn with replacement.  Repeatable for a seed; every member is equally likely.

    Members are ranked by a hash uniform of (seed, key, member) and the first ``n`` kept, a
    per-key top-n that Spark limits before the shuffle.  Draws with replacement pick
    positions ``floor(u * size)`` and join them to the members numbered in member order.
    """
    from cartwheel.functions.hashing import hash_uniform
    from cartwheel.operators.ranking import top_n_per_key

    if n >= 0:
        ranked = top_n_per_key(members, [key], [hash_uniform(seed, key, member), F.col(member)], n)
        return ranked.select(key, member)
    positioned = top_n_per_key(members, [key], [F.col(member)], None)
    sizes = members.groupBy(key).agg(F.count(F.lit(1)).alias("_s"))
    draws = sizes.select(key, "_s", F.explode(F.sequence(F.lit(0), F.lit(-n - 1))).alias("_j"))
    draws = draws.withColumn("pos", F.floor(hash_uniform(seed, key, "_j") * F.col("_s")).cast("long"))
    return draws.join(positioned, [key, "pos"]).select(key, member)
