"""Exact deduplication with content-defined chunk recipes, in DataFrame operations only.

Every text is cut into chunks at places that its own characters choose, so equal passages
give equal chunks wherever they stand.  Each distinct chunk crosses the network once, to verify
that its 64-bit identifier stands for no other chunk; after that documents are compared by their
ordered lists of identifiers, a few bytes for a long text.  A document that holds an identifier
shared by different chunks also carries its SHA-256 into the comparison, so the result never rests
on a 64-bit hash.

Null text counts as empty, and all empty texts are equal.  Of equal texts the row with the
largest doc_id stays (null is smallest); of rows that repeat that doc_id too, exactly one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.texts import read
from cartwheel.plans.common import store_and_reload

#: A chunk has 256 to 4096 characters and ends after a space and two letters of a fixed half of
#: the alphabet; the rest of a text, or a stretch without such a place, is cut by length.
CHUNK = r"(?s).{253,4093}?\s[acegikmoqsuwy]{2}|.{1,4096}"


def chunks(text: Column) -> Column:
    """The chunks of a text in order; joined, they are the text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(CHUNK), F.lit(0))


def copy_groups(spark: SparkSession, docs: DataFrame, row: Column | None = None) -> DataFrame:
    """One row per row of ``docs``: row, doc_id, keep_id, group_size, kept and text_sha256.

    ``row`` is a unique number of each row, made here if not given.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    recipes = store_and_reload(
        spark,
        docs.select(
            (F.monotonically_increasing_id() if row is None else row).alias("row"),
            F.col("doc_id"),
            F.sha2(text, 256).alias("text_sha256"),
            F.transform(chunks(text), lambda c: F.xxhash64(c)).alias("recipe"),
        ),
        "chunk_recipes",
    )
    stored = docs.select(F.explode(chunks(text)).alias("chunk")).select(F.xxhash64("chunk").alias("id"), "chunk").distinct()
    ambiguous = stored.groupBy("id").count().where("count > 1").select("id")
    doubtful = recipes.select("row", F.explode("recipe").alias("id")).join(ambiguous, "id", "left_semi").select("row").distinct()
    keyed = recipes.join(doubtful.withColumn("doubtful", F.lit(True)), "row", "left").select(
        "row", "doc_id", "text_sha256", "recipe", F.when(F.col("doubtful"), F.col("text_sha256")).otherwise("").alias("proof")
    )
    groups = keyed.groupBy("recipe", "proof").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    return keyed.join(groups, ["recipe", "proof"]).select(
        "row", "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256",
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns."""
    row = "_row"
    while row in docs.columns:
        row += "_"
    numbered = store_and_reload(spark, docs.withColumn(row, F.monotonically_increasing_id()), "numbered_documents")
    kept = copy_groups(spark, numbered, F.col(row)).where("kept").select(F.col("row").alias(row))
    return numbered.join(kept, row, "left_semi").select(*[numbered[c] for c in docs.columns])


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which equal document stays and how many are equal to it."""
    return copy_groups(spark, read(spark, data_dir, "documents")).drop("row")
