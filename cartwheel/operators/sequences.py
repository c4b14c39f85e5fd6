"""Ordered histories per key (lists) as rows ``(key, pos, value)``.

Positions come from the chunked ordered-position helper, so a key with a huge history is
numbered in parallel pieces rather than in one sorted window.  Edits renumber with running
counts of removed or inserted rows, never by collecting a list into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.indexes import list_range
from cartwheel.operators.ordered import ordered_position


def build_sequence(pushes: DataFrame, head_op: str = "LPUSH", tail_op: str = "RPUSH") -> DataFrame:
    """The list each key holds after its pushes in ``seq`` order (pushes must be one row per write).

    Head pushes end up in reverse push order in front of the tail pushes in push order.  Ordered
    by ``-seq - 1`` for head pushes and by ``seq`` (0 or more) for tail pushes, all get their
    positions from one running count.
    """
    place = F.when(F.col("op") == head_op, -F.col("seq") - 1).when(F.col("op") == tail_op, F.col("seq"))
    placed = pushes.select("key", place.alias("_place"), "value").where("_place is not null")
    return ordered_position(placed, ["key"], "_place").select("key", "pos", "value")


def lengths(seq: DataFrame) -> DataFrame:
    return seq.groupBy("key").agg(F.count(F.lit(1)).alias("_len"))


def slice_sequence(seq: DataFrame, start: int, stop: int) -> DataFrame:
    """Elements at positions ``start..stop`` (inclusive; negatives from the end) per key."""
    sized = seq.join(lengths(seq), "key")
    lo, hi, empty = list_range(start, stop, F.col("_len"))
    return sized.where(~empty & F.col("pos").between(lo, hi)).drop("_len")


def take_from_end(seq: DataFrame, n: int, from_tail: bool = True) -> DataFrame:
    """Split ``n`` end elements per key from the rest: ``popped`` rows get their pop order as
    ``pos`` (0 first); remaining rows keep (tail) or shift down to (head) their new positions."""
    sized = seq.join(lengths(seq), "key")
    if from_tail:
        popped = F.col("pos") >= F.col("_len") - n
        new_pos = F.when(popped, F.col("_len") - 1 - F.col("pos")).otherwise(F.col("pos"))
    else:
        popped = F.col("pos") < n
        new_pos = F.when(popped, F.col("pos")).otherwise(F.col("pos") - n)
    return sized.select("key", popped.alias("popped"), new_pos.cast("long").alias("pos"), "value")


def push_if_present(seq: DataFrame, pushes: DataFrame) -> DataFrame:
    """Lists after head pushes (``key, seq, value``) in ``seq`` order; pushes to a key without a list are dropped."""
    known = pushes.join(seq.select("key").distinct(), "key", "left_semi")
    placed = seq.select("key", F.col("pos").alias("_place"), "value").union(known.select("key", -F.col("seq") - 1, "value"))
    return ordered_position(placed, ["key"], "_place").select("key", "pos", "value")


def move_from_tail(seq: DataFrame, keep: int, prefix: str, new_prefix: str) -> DataFrame:
    """Lists cut to ``keep`` elements; the rest moves, one by one from the tail, to the head of an empty list.

    That list's key has ``new_prefix`` in place of ``prefix``, and holds the moved elements in their old order.
    """
    stays = F.col("pos") < keep
    other = F.concat(F.lit(new_prefix), F.substring("key", len(prefix) + 1, 2**31 - 1))
    return seq.select(F.when(stays, F.col("key")).otherwise(other).alias("key"), F.when(stays, F.col("pos")).otherwise(F.col("pos") - keep).alias("pos"), "value")


def renumber(seq: DataFrame) -> DataFrame:
    """Positions 0..n-1 in the current order (after removals left gaps)."""
    return ordered_position(seq.withColumnRenamed("pos", "_old"), ["key"], "_old", "pos").drop("_old")


def remove_occurrences(seq: DataFrame, target: DataFrame, count: int) -> DataFrame:
    """Remove elements equal to each key's target (``target``: ``key, target``): the first
    ``count`` from the head if positive, the last ``|count|`` if negative, all if 0."""
    marked = seq.join(target, "key", "left").withColumn(
        "_hit", F.coalesce(F.col("value") == F.col("target"), F.lit(False))
    )
    if count == 0:
        kept = marked.where(~F.col("_hit"))
    else:
        hits = marked.where(F.col("_hit"))
        if count > 0:
            ranked = ordered_position(hits, ["key"], "pos", "_k")
        else:
            ranked = ordered_position(hits.withColumn("_neg", -F.col("pos")), ["key"], "_neg", "_k").drop("_neg")
        removed = ranked.where(F.col("_k") < abs(count)).select("key", "pos")
        kept = marked.join(removed, ["key", "pos"], "left_anti")
    return renumber(kept.select("key", "pos", "value"))


def insert_beside_first(seq: DataFrame, pivots: DataFrame, marker: str, after: bool = True) -> DataFrame:
    """Insert ``marker`` after (or before) the first element equal to each key's pivot
    (``pivots``: ``key, pivot``); keys whose pivot is absent are unchanged."""
    first = (
        seq.join(pivots, "key")
        .where(F.col("value") == F.col("pivot"))
        .groupBy("key")
        .agg(F.min("pos").alias("_p"))
    )
    at = (F.col("_p") + 1) if after else F.col("_p")
    shifted = seq.join(first, "key", "left").select(
        "key",
        F.when(F.col("_p").isNotNull() & (F.col("pos") >= at), F.col("pos") + 1).otherwise(F.col("pos")).alias("pos"),
        "value",
    )
    inserted = first.select("key", at.cast("long").alias("pos"), F.lit(marker).alias("value"))
    return shifted.unionByName(inserted)


def last_value(seq: DataFrame, name: str) -> DataFrame:
    return seq.groupBy("key").agg(F.max_by("value", "pos").alias(name))


def first_value(seq: DataFrame, name: str) -> DataFrame:
    return seq.groupBy("key").agg(F.min_by("value", "pos").alias(name))



def set_position(seq: DataFrame, edits: DataFrame) -> DataFrame:
    """Replace the element at each key's position ``index`` (``edits``: ``key, index, new_value``;
    negatives count from the end).  An index outside the list is an error."""
    sized = edits.join(lengths(seq), "key", "left")
    pos = F.when(F.col("index") < 0, F.col("index") + F.col("_len")).otherwise(F.col("index"))
    bad = F.col("_len").isNull() | (pos < 0) | (pos >= F.col("_len"))
    checked = sized.select(
        "key",
        F.when(bad, F.raise_error(F.lit("index out of range"))).otherwise(pos).cast("long").alias("pos"),
        "new_value",
    )
    out = seq.join(checked, ["key", "pos"], "left")
    return out.select("key", "pos", F.coalesce(F.col("new_value"), F.col("value")).alias("value"))
