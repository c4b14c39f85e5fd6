"""A one-hash Bloom filter that keeps rows out of a shuffle.

Joining documents with a short list of keys would send every text through the network.  A bitmap
of fixed size, whatever the list has, tells each task which rows cannot be on the list.  It errs
on one side only: a row on the list always passes, and a join after it settles the others.  The
longer the list, the more rows pass; results never depend on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24
WORD = 64


def key_bits(keys: DataFrame) -> DataFrame:
    """The remainders of the keys (one long column) by ``BITS``, as the bits of at most ``BITS / WORD`` words."""
    places = keys.select(F.pmod(F.col(keys.columns[0]), F.lit(BITS)).alias("place"))
    return places.selectExpr(f"place div {WORD} AS word", f"shiftleft(1L, cast(place % {WORD} AS int)) AS bit").groupBy("word").agg(F.bit_or("bit").alias("bits"))


def possible(df: DataFrame, key: str, listed: DataFrame, inside: bool = True) -> DataFrame:
    """Rows of ``df`` whose key may be on the list, or with ``inside=False`` all the others; null is not on it."""
    word, bits = "_word", "_bits"
    while {word, bits} & set(df.columns):
        word, bits = word + "_", bits + "_"
    place = F.pmod(F.col(key), F.lit(BITS))
    held = F.broadcast(listed.select(F.col("word").alias(word), F.col("bits").alias(bits)))
    on = F.expr(f"shiftright(`{bits}`, cast(pmod(`{key}`, {WORD}) AS int)) & 1 = 1")
    found = df.join(held, F.floor(place / WORD) == F.col(word), "left").where(F.coalesce(on, F.lit(False)) == inside)
    return found.select(*[found[c] for c in df.columns])
