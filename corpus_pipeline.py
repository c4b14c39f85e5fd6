"""A training corpus from raw documents, in five stages.

Toxic documents go first, then exact copies, near copies and documents that leak benchmark items;
the last stage encodes what is left.  Each stage reads the documents that the one before it kept,
as a stored table, so a lost executor repeats one stage at most.  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm import bpe, decontamination, exact_copies, near_copies, toxicity
from cartwheel.llm.texts import read
from cartwheel.plans.common import store_and_reload


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones among them, does not reject."""
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, read(spark, sf_dir, "labels")))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts the one with the largest doc_id."""
    return exact_copies.drop_exact_copies(spark, docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group linked by a similarity of 0.8 on five-word shingles, the smallest doc_id."""
    return near_copies.drop_near_copies(spark, docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    return decontamination.drop_leaks(spark, docs, read(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids, as four bytes each, and the decoded text of every document."""
    return bpe.encode_texts(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_and_reload(spark, stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
