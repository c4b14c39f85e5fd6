"""Repeatable sampling and splitting.

Poisson sampling with replacement gives each input row ``k ~ Poisson(f)`` copies.  Rows are
first collapsed with their exact copies (a map-side ``count`` per distinct row), and a group
of ``m`` copies draws ``K ~ Poisson(m * f)`` once: a sum of independent Poisson draws is
Poisson with the summed mean, so the law is unchanged while a huge group of copies becomes one
row.  Large means are split into sub-draws of mean at most ``MAX_SUB_MEAN`` so the inverse-CDF
loop stays short and never underflows.

Before the rows are grouped, those that cannot be drawn are dropped: a row's first random number
depends on its values alone, and the largest group of copies bounds how often any row is expected.
So a small sample of a large table moves one hash per row and, in full width, little more than the
sample itself.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.hashing import hash_uniform

MAX_SUB_MEAN = 4.0
# Enough terms that P(K > terms) is below 1e-18 for a mean of at most MAX_SUB_MEAN.
POISSON_TERMS = 32


def poisson_thresholds(mean: float) -> list[float]:
    """CDF values P(K <= k) of a Poisson(mean) for k = 0, 1, ... until the tail is negligible."""
    p = math.exp(-mean)
    cdf, out = p, [p]
    k = 0
    while 1.0 - cdf > 1e-18 and k < POISSON_TERMS:
        k += 1
        p *= mean / k
        cdf += p
        out.append(cdf)
    return out


def poisson_count_fixed(mean: float, u_col):
    """Inverse-CDF Poisson draw for a mean known up front: a native CASE over literal thresholds."""
    thresholds = poisson_thresholds(mean)
    expr = F.when(u_col < F.lit(thresholds[0]), F.lit(0))
    for k, t in enumerate(thresholds[1:], start=1):
        expr = expr.when(u_col < F.lit(t), F.lit(k))
    return expr.otherwise(F.lit(len(thresholds)))


def poisson_count(mean_col, u_col):
    """Inverse-CDF Poisson draw: the number of k with CDF(k) < u, for k in 0..POISSON_TERMS."""
    init = F.struct(
        F.exp(-mean_col).alias("p"),
        F.exp(-mean_col).alias("cdf"),
        F.lit(0).alias("k"),
    )
    steps = F.sequence(F.lit(1), F.lit(POISSON_TERMS))

    def step(acc, i):
        below = acc["cdf"] < u_col
        p_next = acc["p"] * mean_col / i.cast("double")
        return F.struct(
            p_next.alias("p"),
            (acc["cdf"] + p_next).alias("cdf"),
            (acc["k"] + F.when(below, 1).otherwise(0)).alias("k"),
        )

    return F.aggregate(steps, init, step)["k"]


def possible_draws(df: DataFrame, fraction: float, seed: int, id_cols: Sequence[str]) -> DataFrame:
    """Rows that a Poisson sample may hold; every row that it does hold is among them.

    Copies are counted by a hash of the row, so a collision can only raise the bound.
    """
    copies = df.groupBy(F.xxhash64(*df.columns).alias("row")).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    most = (copies or 0) * float(fraction)
    if most > MAX_SUB_MEAN:  # a group may draw several times, and any of its draws may count
        return df
    return df.where(hash_uniform(seed, *id_cols, F.lit(0)) >= math.exp(-most) - 1e-12)


def poisson_sample(df: DataFrame, fraction: float, seed: int, id_cols: Sequence[str] | None = None) -> DataFrame:
    """Each row appears ``k ~ Poisson(fraction)`` times, the same for a given seed and input.

    ``id_cols`` identify a row's group of exact copies (default: all columns).
    """
    cols = list(df.columns)
    id_cols = list(id_cols or cols)
    # Grouping treats -0.0 as 0.0, so the hashes must see it that way too.
    fractional = {c for c, kind in df.dtypes if kind in ("float", "double")}
    df = df.select(*[F.when(F.col(c) == 0, F.lit(0).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c) if c in fractional else c for c in cols])
    grouped = possible_draws(df, fraction, seed, id_cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    mean = F.col("_m").cast("double") * F.lit(float(fraction))
    n_sub = F.greatest(F.lit(1), F.ceil(mean / F.lit(MAX_SUB_MEAN))).cast("int")
    # The uniforms come out of a generator, so the optimizer cannot inline the hash into the
    # inverse-CDF loop; rows drawing k = 0 simply explode to nothing.
    draws = F.transform(
        F.sequence(F.lit(0), n_sub - 1),
        lambda s: F.struct(
            (mean / n_sub.cast("double")).alias("lam"),
            hash_uniform(seed, *[F.col(c) for c in id_cols], s).alias("u"),
        ),
    )
    subs = grouped.select(*cols, "_m", F.explode(draws).alias("_d"))
    # A row without copies has the same mean as every other such row, so its draw is a CASE
    # over precomputed thresholds; only groups of copies take the general loop.
    single = float(fraction) / max(1, math.ceil(float(fraction) / MAX_SUB_MEAN))
    k = F.when(F.col("_m") == 1, poisson_count_fixed(single, F.col("_d.u"))).otherwise(
        poisson_count(F.col("_d.lam"), F.col("_d.u"))
    )
    return subs.select(*cols, F.explode(F.array_repeat(F.lit(0), k)).alias("_rep")).select(*cols)


def split_by_key(df: DataFrame, keys: Sequence[str], share: float = 0.7, seed: int = 7, col: str = "side") -> DataFrame:
    """Label every row 'train' or 'test' from a hash of its key columns; a key never straddles sides."""
    return df.withColumn(col, F.when(hash_uniform(seed, *keys) < share, "train").otherwise("test"))
