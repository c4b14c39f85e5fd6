"""Mergeable distinct-count sketches (HyperLogLog with 2^14 registers) from built-in expressions.

Each value hashes with ``xxhash64``; the low 14 bits pick a register and the position of the
first set bit in the remaining 50 bits gives the register value (1..51).  Registers are kept as
rows ``(keys..., bucket, rho)`` reduced with ``max`` - a map-side partial aggregate, so a hot
key spreads over all tasks - and merging sketches is again a register-wise ``max``.

Stored form (at most 1 + 12,288 bytes): a header byte, then 3-byte big-endian units.
``S`` (sparse): each unit is ``bucket << 6 | rho`` for one non-empty register, used while at
most 4,095 registers are set.  ``D`` (dense): unit ``g`` packs registers 4g..4g+3, six bits
each, lowest register in the lowest bits.  The estimate is the standard HyperLogLog formula with
linear counting for small cardinalities; its relative standard error is 1.04 / 128 = 0.81%.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.bits import band, shl, shr, shru

P = 14
M = 1 << P
SPARSE_LIMIT = 4095
ALPHA = 0.7213 / (1 + 1.079 / M)


def _bit_length(x: Column) -> Column:
    return F.when(x == 0, F.lit(0)).otherwise(F.length(F.bin(x)))


def registers(df: DataFrame, keys: Sequence[str], value: Column | str) -> DataFrame:
    """Non-empty registers ``(keys..., bucket, rho)`` of the values of each key group."""
    v = F.col(value) if isinstance(value, str) else value
    h = F.xxhash64(v.cast("string"))
    bucket = band(h, F.lit(M - 1)).cast("int")
    rest = shru(h, P)
    rho = (F.lit(64 - P + 1) - _bit_length(rest)).cast("int")
    rows = df.where(v.isNotNull()).select(*keys, bucket.alias("bucket"), rho.alias("rho"))
    return rows.groupBy(*keys, "bucket").agg(F.max("rho").alias("rho"))


def _estimate_expr(nz, s) -> Column:
    zeros = F.lit(M) - nz
    raw = F.lit(ALPHA * M * M) / (zeros + s)
    linear = F.lit(float(M)) * F.log(F.lit(float(M)) / zeros)
    return F.when((raw <= 2.5 * M) & (zeros > 0), linear).otherwise(raw)


def estimate(reg: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct-count estimate ``est`` per key group from its register rows."""
    agg = reg.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_nz"),
        F.sum(F.pow(F.lit(2.0), -F.col("rho"))).alias("_s"),
    )
    return agg.select(*keys, _estimate_expr(F.col("_nz"), F.col("_s")).alias("est"))


def _hex_unit(v: Column) -> Column:
    return F.lpad(F.hex(v), 6, "0")


def encode(reg: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One ``sketch`` binary and its estimate ``est`` per key group, from its register rows.

    One aggregation per key yields the register count, the estimate and the sorted sparse
    units.  Only keys with more than ``SPARSE_LIMIT`` registers take the dense branch, which
    re-explodes their units, sums each 4-register unit and fills the 4,096-unit grid, so no
    per-unit lookup into a large collection is ever evaluated.
    """
    keys = list(keys)
    agg = reg.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_nz"),
        F.sum(F.pow(F.lit(2.0), -F.col("rho"))).alias("_s"),
        F.array_sort(F.collect_list(shl(F.col("bucket"), 6) + F.col("rho"))).alias("_units"),
    ).withColumn("est", _estimate_expr(F.col("_nz"), F.col("_s")))
    sparse = agg.where(F.col("_nz") <= SPARSE_LIMIT).select(
        *keys,
        F.unhex(F.concat(F.lit("53"), F.array_join(F.transform("_units", _hex_unit), ""))).alias("sketch"),
        "est",
    )
    big = agg.where(F.col("_nz") > SPARSE_LIMIT)
    regs = big.select(*keys, "est", F.explode("_units").alias("_u")).select(
        *keys, "est", shr(F.col("_u"), 6).alias("bucket"), band(F.col("_u"), F.lit(63)).alias("rho")
    )
    units = regs.groupBy(*keys, "est", F.floor(F.col("bucket") / 4).cast("int").alias("_g")).agg(
        F.sum(shl(F.col("rho").cast("long"), F.pmod(F.col("bucket"), F.lit(4)) * 6)).alias("_v")
    )
    grid = big.select(*keys, "est", F.explode(F.sequence(F.lit(0), F.lit(M // 4 - 1))).alias("_g"))
    full = grid.join(units, keys + ["est", "_g"], "left").select(
        *keys, "est", "_g", _hex_unit(F.coalesce(F.col("_v"), F.lit(0).cast("long"))).alias("_h")
    )
    dense = full.groupBy(*keys, "est").agg(F.array_sort(F.collect_list(F.struct("_g", "_h"))).alias("_a")).select(
        *keys,
        F.unhex(F.concat(F.lit("44"), F.array_join(F.transform("_a", lambda x: x["_h"]), ""))).alias("sketch"),
        "est",
    )
    return sparse.unionByName(dense)


def decode(df: DataFrame, keys: Sequence[str], sketch: str = "sketch") -> DataFrame:
    """Register rows ``(keys..., bucket, rho)`` of stored sketches (non-empty registers only)."""
    keys = list(keys)
    base = df.select(*keys, F.hex(F.col(sketch)).alias("_hx"))
    n_units = ((F.length("_hx") - 2) / 6).cast("int")
    cut = F.transform(
        F.when(n_units > 0, F.sequence(F.lit(0), n_units - 1)).otherwise(F.array().cast("array<int>")),
        lambda g: F.struct(g.alias("_g"), F.conv(F.substring(F.col("_hx"), g * 6 + 3, F.lit(6)), 16, 10).cast("int").alias("_u")),
    )
    units = base.select(*keys, F.substring("_hx", 1, 2).alias("_kind"), F.inline(cut))
    sparse = units.where(F.col("_kind") == "53").select(
        *keys, shr(F.col("_u"), 6).alias("bucket"), band(F.col("_u"), F.lit(63)).alias("rho")
    )
    dense = units.where((F.col("_kind") == "44") & (F.col("_u") != 0)).select(
        *keys, "_g", "_u", F.explode(F.sequence(F.lit(0), F.lit(3))).alias("_j")
    ).select(
        *keys,
        (F.col("_g") * 4 + F.col("_j")).alias("bucket"),
        band(shr(F.col("_u"), F.col("_j") * 6), F.lit(63)).alias("rho"),
    )
    return sparse.unionByName(dense).where(F.col("rho") > 0)


def distinct_sketch(df: DataFrame, keys: Sequence[str], value: Column | str) -> DataFrame:
    """Per key group: the stored ``sketch`` and its estimate ``est``."""
    return encode(registers(df, keys, value), keys)


def merge_sketches(df: DataFrame, keys: Sequence[str], sketch: str = "sketch") -> DataFrame:
    """Estimate of the union of all sketches in each ``keys`` group, from the sketches alone."""
    reg = decode(df, keys, sketch).groupBy(*keys, "bucket").agg(F.max("rho").alias("rho"))
    return estimate(reg, keys)


STANDARD_ERROR = 1.04 / math.sqrt(M)
