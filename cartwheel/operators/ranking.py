"""Rankings, top-k, paging and score or text ranges over keyed sorted sets.

A sorted set is a table ``(key, member, score)`` with one row per (key, member); writes are
always collapsed to that form before ranking, so a key's window holds its distinct members,
never its raw writes.  Orders are (score, member) with members compared as UTF-8 bytes, the
default binary collation.  Top-k filters use a plain ``row_number() <= k``, which Spark turns
into a partial group limit ahead of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.indexes import list_range
from cartwheel.operators.ordered import sorted_position


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int | None) -> DataFrame:
    """The first ``n`` rows per key in ``order`` (all rows when ``n`` is None), with 0-based ``pos``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w))
    if n is not None:
        ranked = ranked.where(F.col("_rn") <= n)
    return ranked.withColumn("pos", (F.col("_rn") - 1).cast("long")).drop("_rn")


def page(df: DataFrame, order: Sequence[str], page_no: int = 1, size: int = 10) -> DataFrame:
    """Rows ``(page-1)*size`` to ``page*size-1`` in ``order``; pages below 1 act as 1.

    ``orderBy().offset().limit()`` plans as a global top-k; ``pos`` is numbered on the page.
    """
    page_no = max(int(page_no), 1)
    start = (page_no - 1) * size
    rows = df.orderBy(*order).offset(start).limit(size) if start else df.orderBy(*order).limit(size)
    w = Window.orderBy(*order)
    return rows.withColumn("pos", (F.row_number().over(w) - 1).cast("long"))


def member_rank(zset: DataFrame, key: str = "key") -> DataFrame:
    """0-based ascending rank by (score, member) and the rank in the exact reverse order."""
    ranked = sorted_position(zset, [key], [F.col("score"), F.col("member")], "rank")
    return ranked.join(key_sizes(zset, key), key).select(*ranked.columns, (F.col("n") - 1 - F.col("rank")).alias("rev_rank"))


def key_sizes(df: DataFrame, key: str = "key", name: str = "n") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def range_by_rank(zset: DataFrame, start: int, stop: int, reverse: bool = False, key: str = "key") -> DataFrame:
    """Members whose rank lies in ``start..stop`` (inclusive, negatives from the end).

    Only negative indexes need the key's size; non-negative ones filter on ``row_number``.
    """
    order = [F.col("score").desc(), F.col("member").desc()] if reverse else [F.col("score"), F.col("member")]
    if start >= 0 and stop >= 0:
        if start > stop:
            return top_n_per_key(zset, [key], order, 0).withColumn("rank", F.col("pos")).drop("pos")
        ranked = top_n_per_key(zset, [key], order, stop + 1)
        return ranked.where(F.col("pos") >= start).withColumnRenamed("pos", "rank")
    ranked = top_n_per_key(zset, [key], order, None).withColumnRenamed("pos", "rank")
    sized = ranked.join(key_sizes(zset, key), key)
    lo, hi, empty = list_range(start, stop, F.col("n"))
    return sized.where(~empty & F.col("rank").between(lo, hi)).drop("n")


def prune_range_by_rank(zset: DataFrame, start: int, stop: int, key: str = "key") -> DataFrame:
    """Members left after removing ascending ranks ``start..stop`` from every key.

    Removing all but the top is a top-k per key, cut down before the shuffle.
    """
    if start == 0 and stop < 0:
        return top_n_per_key(zset, [key], [F.col("score").desc(), F.col("member").desc()], -1 - stop).drop("pos")
    ranked = sorted_position(zset, [key], [F.col("score"), F.col("member")])
    sized = ranked.join(key_sizes(zset, key), key)
    lo, hi, empty = list_range(start, stop, F.col("n"))
    return sized.where(empty | ~F.col("pos").between(lo, hi)).drop("n", "pos")


def prune_range_by_score(zset: DataFrame, lo, hi, lo_open: bool = False, hi_open: bool = False) -> DataFrame:
    """Members left after removing a score band from every key."""
    return zset.where(~score_bound(F.col("score"), lo, hi, lo_open, hi_open))


def prune_range_by_text(zset: DataFrame, lo, hi, lo_open: bool = False, hi_open: bool = False) -> DataFrame:
    """Members left after removing a bytewise text range from every key."""
    return zset.where(~text_bound(F.col("member"), lo, hi, lo_open, hi_open))


def score_bound(col: Column, lo: float | None, hi: float | None, lo_open: bool, hi_open: bool) -> Column:
    """Predicate for a score band; ``None`` is an infinite bound."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((col > lo) if lo_open else (col >= lo))
    if hi is not None:
        cond = cond & ((col < hi) if hi_open else (col <= hi))
    return cond


def text_bound(col: Column, lo: str | None, hi: str | None, lo_open: bool, hi_open: bool) -> Column:
    """Predicate for a bytewise text range; ``None`` is an unbounded side."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((col > F.lit(lo)) if lo_open else (col >= F.lit(lo)))
    if hi is not None:
        cond = cond & ((col < F.lit(hi)) if hi_open else (col <= F.lit(hi)))
    return cond


def range_by_score(
    zset: DataFrame,
    lo: float | None,
    hi: float | None,
    lo_open: bool = False,
    hi_open: bool = False,
    offset: int = 0,
    limit: int = -1,
    key: str = "key",
) -> DataFrame:
    """Members in a score band, ordered by (score, member), paged per key with ``pos``."""
    band = zset.where(score_bound(F.col("score"), lo, hi, lo_open, hi_open))
    keep = None if limit < 0 else offset + limit
    ranked = top_n_per_key(band, [key], [F.col("score"), F.col("member")], keep)
    return ranked.where(F.col("pos") >= offset).withColumn("pos", F.col("pos") - offset)


def range_by_text(
    zset: DataFrame,
    lo: str | None,
    hi: str | None,
    lo_open: bool = False,
    hi_open: bool = False,
    offset: int = 0,
    limit: int = -1,
    key: str = "key",
) -> DataFrame:
    """Members in a bytewise text range, ordered by member bytes, paged per key with ``pos``."""
    band = zset.where(text_bound(F.col("member"), lo, hi, lo_open, hi_open))
    keep = None if limit < 0 else offset + limit
    ranked = top_n_per_key(band, [key], [F.col("member")], keep)
    return ranked.where(F.col("pos") >= offset).withColumn("pos", F.col("pos") - offset)


def range_counts(zset: DataFrame, lo: float | None, hi: float | None, lo_open=False, hi_open=False, key="key") -> DataFrame:
    """Members per key inside a score band, and all members per key."""
    return zset.groupBy(key).agg(
        F.count_if(score_bound(F.col("score"), lo, hi, lo_open, hi_open)).alias("n_in_band"),
        F.count(F.lit(1)).alias("n_members"),
    )


def text_counts(zset: DataFrame, lo: str | None, hi: str | None, lo_open=False, hi_open=False, key="key") -> DataFrame:
    """Members per key inside a bytewise text range, and all members per key."""
    within = F.count_if(text_bound(F.col("member"), lo, hi, lo_open, hi_open))
    return zset.groupBy(key).agg(within.alias("n_in_range"), F.count(F.lit(1)).alias("n_members"))


def sort_by_lookup(
    members: DataFrame,
    weights: DataFrame,
    attributes: DataFrame | None = None,
    descending: bool = False,
    offset: int = 0,
    limit: int = 20,
    alpha: bool = False,
) -> DataFrame:
    """Sort members by a looked-up weight and attach looked-up attribute columns, paged.

    ``members`` has ``member``; ``weights`` has ``member, weight``; ``attributes`` has
    ``member`` and any extra columns.  A missing numeric weight is 0; ties go to member bytes
    ascending.  With ``alpha`` the weight is compared as text and missing weights sort first.
    One page (``offset``, ``limit``) is planned as a global top-k and its rows are numbered alone.  A
    negative limit means all members after ``offset``, which many tasks sort together.
    """
    joined = members.join(weights, "member", "left")
    if alpha:
        w = F.col("weight").cast("string")
    else:
        w = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    joined = joined.withColumn("weight", w)
    wcol = F.col("weight").desc_nulls_last() if descending else F.col("weight").asc_nulls_first()
    order = [wcol, F.col("member").asc()]
    if limit < 0:
        placed = sorted_position(joined, [], order)
        rows = placed.where(F.col("pos") >= offset).withColumn("pos", F.col("pos") - offset)
    else:
        rows = joined.orderBy(*order).offset(offset).limit(limit)
        rows = rows.withColumn("pos", (F.row_number().over(Window.orderBy(*order)) - 1).cast("long"))
    if attributes is not None:
        rows = rows.join(attributes, "member", "left")
    return rows
