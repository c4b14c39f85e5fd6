"""Bitmaps per key stored as 64-bit words ``(key, word_idx, word, n_bytes)``.

Offset ``o`` lives in byte ``o div 8`` with the most significant bit first, and word ``w``
packs bytes 8w..8w+7 big-endian as a signed long, so offset ``o`` is bit ``63 - o % 64`` of
word ``o div 64``.  Words are built with ``bit_or`` - associative, so combined map-side - and
only non-zero words are stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.bits import shl, shr
from cartwheel.functions.indexes import byte_range


def _bit(offset: Column) -> Column:
    return shl(F.lit(1).cast("long"), F.lit(63) - F.pmod(offset, F.lit(64)).cast("int"))


def build_bitmap(df: DataFrame, keys: Sequence[str], offset: str) -> DataFrame:
    """Set the bit at every ``offset`` of each key; ``n_bytes`` = largest offset div 8 + 1."""
    words = df.where(F.col(offset).isNotNull()).groupBy(
        *keys, F.floor(F.col(offset) / 64).cast("long").alias("word_idx")
    ).agg(F.bit_or(_bit(F.col(offset))).alias("word"), F.max(offset).alias("_max"))
    size = Window.partitionBy(*keys)
    out = words.withColumn("n_bytes", (F.floor(F.max("_max").over(size) / 8) + 1).cast("long"))
    return out.drop("_max")


def written_bitmap(writes: DataFrame, keys: Sequence[str], offset: str, bit: str, order: str = "seq") -> DataFrame:
    """Bitmaps after all writes of single bits (boolean ``bit``), the last write to an offset winning.

    Words that were written and hold no bit are kept, so that every written key has a row.
    ``n_bytes`` reaches to the largest offset ever written, set or cleared.
    """
    last = writes.groupBy(*keys, F.col(offset).alias("_o")).agg(F.max_by(F.col(bit), F.col(order)).alias("_on"))
    words = last.groupBy(*keys, F.floor(F.col("_o") / 64).alias("word_idx")).agg(
        F.bit_or(F.when(F.col("_on"), _bit(F.col("_o"))).otherwise(0)).alias("word"), F.max("_o").alias("_max")
    )
    lengths = words.groupBy(*keys).agg((F.floor(F.max("_max") / 8) + 1).alias("n_bytes"))
    return words.drop("_max").join(lengths, list(keys))


def read_bits(bitmap: DataFrame, requests: DataFrame, keys: Sequence[str], offset: str = "offset") -> DataFrame:
    """Requests with ``bit``, 0 or 1, at their offset; a missing key and an offset past the end read 0."""
    at = requests.withColumn("word_idx", F.floor(F.col(offset) / 64))
    found = at.join(bitmap.select(*keys, "word_idx", "word"), [*keys, "word_idx"], "left")
    bit = F.coalesce(F.col("word").bitwiseAND(_bit(F.col(offset))) != 0, F.lit(False)).cast("int")
    return found.select(*[found[c] for c in requests.columns], bit.alias("bit"))


def bitmap_lengths(bitmap: DataFrame, keys: Sequence[str]) -> DataFrame:
    return bitmap.groupBy(*keys).agg(F.max("n_bytes").alias("n_bytes"))


def _byte_mask(word_idx: Column, lo: Column, hi: Column) -> Column:
    """Mask of the bytes of word ``word_idx`` that lie in byte range lo..hi."""
    mask = F.lit(0).cast("long")
    for i in range(8):
        b = word_idx * 8 + i
        byte_bits = shl(F.lit(255).cast("long"), (7 - i) * 8)
        mask = mask.bitwiseOR(F.when((b >= lo) & (b <= hi), byte_bits).otherwise(F.lit(0).cast("long")))
    return mask


def bitmap_count(bitmap: DataFrame, keys: Sequence[str], start: int = 0, end: int = -1) -> DataFrame:
    """Set bits per key within an inclusive byte range (negatives count from the end)."""
    lo, hi, empty = byte_range(start, end, F.col("n_bytes"))
    masked = F.bit_count(F.col("word").bitwiseAND(_byte_mask(F.col("word_idx"), lo, hi)))
    counted = bitmap.select(*keys, F.when(empty, F.lit(0)).otherwise(masked).alias("_c"))
    return counted.groupBy(*keys).agg(F.sum("_c").cast("long").alias("count"))


def _leading_zeros(x: Column) -> Column:
    """Leading zero bits of a 64-bit word (64 for 0)."""
    return F.when(x == 0, F.lit(64)).when(x < 0, F.lit(0)).otherwise(F.lit(64) - F.length(F.bin(x)))


def bitmap_first(bitmap: DataFrame, keys: Sequence[str], bit: int = 1) -> DataFrame:
    """First offset holding ``bit`` per key.  For 0, a missing word is all zeros and, when every
    bit up to the end is 1, the answer is ``8 * n_bytes``, the first offset past the end."""
    if bit == 1:
        first = bitmap.where(F.col("word") != 0).select(
            *keys, (F.col("word_idx") * 64 + _leading_zeros(F.col("word"))).alias("_o")
        )
        return first.groupBy(*keys).agg(F.min("_o").cast("long").alias("first_offset"))
    inv = F.bitwise_not(F.col("word"))
    in_word = bitmap.where(inv != 0).select(*keys, (F.col("word_idx") * 64 + _leading_zeros(inv)).alias("_o"))
    order = Window.partitionBy(*keys).orderBy("word_idx")
    gaps = bitmap.select(
        *keys,
        F.when(F.lag("word_idx").over(order).isNull() & (F.col("word_idx") > 0), F.lit(0))
        .alias("_first_gap"),
        F.when(
            F.coalesce(F.lead("word_idx").over(order), F.lit(-1)) != F.col("word_idx") + 1,
            (F.col("word_idx") + 1) * 64,
        ).alias("_next_gap"),
    )
    cands = gaps.select(*keys, F.least("_first_gap", "_next_gap").alias("_o")).unionByName(in_word)
    lengths = bitmap_lengths(bitmap, keys)
    best = cands.groupBy(*keys).agg(F.min("_o").alias("_o")).join(lengths, list(keys))
    return best.select(*keys, F.least(F.col("_o"), F.col("n_bytes") * 8).cast("long").alias("first_offset"))


#: Words searched together for one that is missing.
GAP_BLOCK = 4096


def first_in_range(bitmap: DataFrame, keys: Sequence[str], start: int, end: int) -> DataFrame:
    """First set and first clear offset of each key within the bytes ``start..end``, -1 if there is none.

    Negative bytes count from the end of the bitmap; bytes outside it are left out.  Missing words
    hold clear bits: the first of them is found per block of words, then among whole blocks, so a
    long bitmap is never sorted in one task.
    """
    lo = F.greatest(F.lit(start) + F.when(F.lit(start) < 0, F.col("n_bytes")).otherwise(0), F.lit(0))
    hi = F.least(F.greatest(F.lit(end) + F.when(F.lit(end) < 0, F.col("n_bytes")).otherwise(0), F.lit(0)), F.col("n_bytes") - 1)
    words = bitmap.select(*keys, "word_idx", "word", lo.alias("_lo"), hi.alias("_hi"))
    first, last = F.floor(F.col("_lo") / 8), F.floor(F.col("_hi") / 8)

    mask = _byte_mask(F.col("word_idx"), F.col("_lo"), F.col("_hi"))

    def offset_of(bits: Column) -> Column:
        return F.when(bits != 0, F.col("word_idx") * 64 + _leading_zeros(bits))

    block = F.floor(F.col("word_idx") / GAP_BLOCK)
    blocks = words.groupBy(*keys, "_lo", "_hi", block.alias("_block")).agg(
        F.min(offset_of(F.col("word").bitwiseAND(mask))).alias("_set"),
        F.min(offset_of(F.bitwise_not("word").bitwiseAND(mask))).alias("_clear"),
        F.collect_list("word_idx").alias("_held"),
    )

    def absent(least: Column, most: Column, held: str) -> Column:
        return F.when(least <= most, F.array_min(F.array_except(F.sequence(least, most), F.col(held))))

    begin = F.col("_block") * GAP_BLOCK
    gap = absent(F.greatest(first, begin), F.least(last, begin + GAP_BLOCK - 1), "_held")
    found = blocks.withColumn("_gap", gap).groupBy(*keys, "_lo", "_hi").agg(
        *[F.min(c).alias(c) for c in ("_set", "_clear", "_gap")], F.collect_list("_block").alias("_blocks")
    )
    missing = F.least("_gap", absent(F.floor(first / GAP_BLOCK), F.floor(last / GAP_BLOCK), "_blocks") * GAP_BLOCK)
    in_gap = F.greatest(missing * 64, F.when(missing.isNotNull(), F.col("_lo") * 8))
    return found.select(*keys, F.coalesce("_set", F.lit(-1)).alias("first_set"), F.coalesce(F.least("_clear", in_gap), F.lit(-1)).alias("first_clear"))


def combine_bitmaps(a: DataFrame, b: DataFrame, op: str) -> DataFrame:
    """AND, OR or XOR of two word tables ``(word_idx, word)``; the shorter is zero-padded."""
    j = a.select("word_idx", F.col("word").alias("_a")).join(
        b.select("word_idx", F.col("word").alias("_b")), "word_idx", "full"
    )
    x, y = F.coalesce(F.col("_a"), F.lit(0).cast("long")), F.coalesce(F.col("_b"), F.lit(0).cast("long"))
    word = {"and": x.bitwiseAND(y), "or": x.bitwiseOR(y), "xor": x.bitwiseXOR(y)}[op]
    return j.select("word_idx", word.alias("word")).where(F.col("word") != 0)


def set_offsets(words: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The offsets of all set bits of a word table, as ``offset``."""
    bits = words.select(*keys, "word_idx", "word", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("_j"))
    hit = shr(F.col("word"), F.lit(63) - F.col("_j")).bitwiseAND(F.lit(1)) == 1
    return bits.where(hit).select(*keys, (F.col("word_idx") * 64 + F.col("_j")).alias("offset"))


def invert_bitmap(bitmap: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flip every bit of each key's ``n_bytes``: missing words become all ones, and the last
    word is masked to the bitmap's length."""
    lengths = bitmap_lengths(bitmap, keys)
    grid = lengths.select(*keys, "n_bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_bytes") - 1) / 8).cast("long"))).alias("word_idx"))
    j = grid.join(bitmap.select(*keys, "word_idx", "word"), list(keys) + ["word_idx"], "left")
    inv = F.bitwise_not(F.coalesce(F.col("word"), F.lit(0).cast("long")))
    mask = _byte_mask(F.col("word_idx"), F.lit(0), F.col("n_bytes") - 1)
    out = j.select(*keys, "word_idx", inv.bitwiseAND(mask).alias("word"), "n_bytes")
    return out.where(F.col("word") != 0)
