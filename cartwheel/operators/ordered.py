"""Positions and running totals within a key, ordered by a sequence number, without putting a
hot key in one task.

A plain window over ``partitionBy(key)`` sorts a key's rows in a single task.  Here each
key's rows are cut into chunks of ``chunk`` consecutive sequence numbers; every chunk is
numbered (or summed) on its own, in parallel, and a small per-key prefix over chunk totals
gives each chunk its starting offset.  A chunk holds at most ``chunk`` rows because sequence
numbers are unique within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import job_dir

DEFAULT_CHUNK = 1 << 20


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: Column,
    out_col: str,
    inclusive: bool = True,
    chunk: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = sum of ``value`` over the key's rows up to this one in ``order_col`` order.

    With ``inclusive=False`` the row's own value is left out (an exclusive prefix).
    """
    keys = list(keys)
    chunk = chunk or DEFAULT_CHUNK
    d = df.withColumn("_v", value).withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk)))
    totals = d.groupBy(*keys, "_chunk").agg(F.sum("_v").alias("_t"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_t").over(before), F.lit(0))).drop("_t")
    upper = Window.currentRow if inclusive else -1
    within = (
        Window.partitionBy(*keys, "_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, upper)
    )
    joined = d.join(offsets, keys + ["_chunk"])
    out = joined.withColumn(out_col, F.col("_off") + F.coalesce(F.sum("_v").over(within), F.lit(0)))
    return out.drop("_v", "_chunk", "_off")


def ordered_position(
    df: DataFrame, keys: Sequence[str], order_col: str, out_col: str = "pos", chunk: int | None = None
) -> DataFrame:
    """0-based position of each row within its key in ``order_col`` order (values unique per key)."""
    out = running_total(df, keys, order_col, F.lit(1).cast("long"), out_col, inclusive=False, chunk=chunk)
    return out.withColumn(out_col, F.col(out_col).cast("long"))


def sorted_position(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out_col: str = "pos") -> DataFrame:
    """0-based position of each row within its key, for any order (ties in no fixed order).

    The rows are sorted over all tasks by ranges of (key, order) and stored with their places.  A
    key's rows then follow one another through consecutive tasks, so counts per key and task give
    every position, and a key of any size is sorted by many tasks.
    """
    keys = list(keys)
    path = job_dir(df.sparkSession, "sorted_rows")
    by = [F.col(k) for k in keys] + list(order)
    df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_task", F.shiftright("_at", 33))
    runs = rows.groupBy(*keys, "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(*keys, "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.join(offsets, [*keys, "_task"]).select(*df.columns, (F.col("_at") + F.col("_shift")).alias(out_col))
