"""Shards of nearly equal size that keep equal texts together.

Longest-processing-time scheduling: parcels of documents, sorted by size, go one after the other
to the least-loaded shard, which a heap holds on top.  A group of equal texts with more than one
``PARCELS``-th of all bytes is a parcel of its own, and the other groups are dealt into ``PARCELS``
parcels by their digest.  So the schedule has fewer than twice that many entries however many
documents there are, and a shard differs from another by about one parcel, unless a single group
exceeds a fair share.

A document weighs the UTF-8 bytes of its text and eight more; null text weighs eight and equals
empty text.  Repeated rows are placed one by one, in the same shard.  An empty table gives no rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.texts import read
from cartwheel.plans.common import store_and_reload

SHARDS = 24
PARCELS = 20_000
#: Bytes that a document takes besides its text.
OVERHEAD = 8


def schedule(sizes: Sequence[int], shards: int) -> list[int]:
    """The shard of each parcel: the largest first, each to the shard with the least load so far."""
    loads = [(0, shard) for shard in range(shards)]
    chosen = [0] * len(sizes)
    for parcel in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = loads[0]
        chosen[parcel] = shard
        heapq.heapreplace(loads, (load + sizes[parcel], shard))
    return chosen


def balanced_shards(spark: SparkSession, docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, text_crc32, shard, and slot, its place in the shard from 0."""
    text = F.coalesce("text", F.lit(""))
    rows = store_and_reload(
        spark,
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(OVERHEAD)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "sharding_rows",
    ).withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(PARCELS)).cast("int"))

    fair = (rows.agg(F.sum("size")).first()[0] or 0) // PARCELS
    large = F.col("bytes") > fair
    groups = rows.groupBy("digest", "bucket").agg(F.sum("size").alias("bytes"))
    parcels = (
        groups.groupBy(F.when(large, F.col("digest")).alias("digest"), F.when(~large, F.col("bucket")).alias("bucket"))
        .agg(F.sum("bytes").alias("bytes")).orderBy("digest", "bucket").collect()
    )
    placed = list(zip(parcels, schedule([p.bytes for p in parcels], shards)))
    alone = spark.createDataFrame([(p.digest, s) for p, s in placed if p.digest is not None], "digest binary, own int")
    dealt = spark.createDataFrame([(p.bucket, s) for p, s in placed if p.digest is None], "bucket int, common int")

    # both tables have at most PARCELS rows
    part = F.shiftright("row", 33)
    rows = rows.join(F.broadcast(alone), "digest", "left").join(F.broadcast(dealt), "bucket", "left").select(
        "doc_id", "size", "text_crc32", F.coalesce("own", "common").alias("shard"), part.alias("part"), "row"
    )
    # slots: rows are counted within each part of the input, and parts follow one another in a shard
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return rows.withColumn("within", within).join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("within")).alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, by the law that sizes are nearly equal."""
    return balanced_shards(spark, read(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
