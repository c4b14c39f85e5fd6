"""How the word use of a language's sources differs.

``bytes.translate`` with one table lowers A-Z and blanks every ASCII character that is no letter,
``bytes.split`` then gives the terms of a text, and a Counter per document their frequencies.
Tasks add up the Counters per language and source before anything is shuffled, so a frequent term
crosses the network once a task and a hot source is spread over all tasks.

A language keeps the terms in at least ``MIN_DOCUMENTS`` of its documents.  Within a source, and
within the language as a whole, a kept term with ``n`` of ``N`` occurrences has the smoothed
frequency ``1 + floor(SCALE * (n + 5) / (N + 5 * V))``, V being the number of kept terms.  Two sources
are as far apart as the sum of their differences over all kept terms.  All numbers are whole.

Null text, language and source count as empty strings.  Repeated rows count as often as they
occur.  A source whose texts have no terms still has distances; an empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.texts import limit_batches, read
from cartwheel.plans.common import store_and_reload

MIN_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
#: Terms of a source reported as typical for it.
TOP_TERMS = 50
#: A task hands on its counts once it holds so many.
HELD_TERMS = 300_000
#: Terms of a language compared at once in a task.
TERMS_PER_TASK = 10_000

#: Every byte as it counts: letters lowered, bytes of non-ASCII characters kept, others blank.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(LETTERS).split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the Counters of a task's documents by language and source."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def result() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, documents) in groups.items():
            n = len(uses)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.repeat(lang, n), pa.repeat(source, n), pa.array(uses, pa.binary()).cast(pa.string()),
                    pa.array(uses.values(), pa.int64()), pa.array([documents[t] for t in uses], pa.int64()),
                ],
                ["lang", "source", "term", "n", "documents"],
            )
        groups.clear()

    held = 0
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
            found = Counter(terms(text.as_py()))
            uses, documents = groups[lang, source]
            held -= len(uses)
            uses.update(found)
            documents.update(found.keys())
            held += len(uses)
            if held > HELD_TERMS:
                yield from result()
                held = 0
    yield from result()


def _frequency(n: Column, total: Column) -> Column:
    """The smoothed frequency; products of long counts need decimals."""
    raised = (n + SMOOTHING).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", raised, total.cast("decimal(19,0)")) + 1


def _distances(terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Sum the differences between all sources of a language over some of its terms."""
    row, found = pd.factorize(terms["term"])
    frequencies = np.tile(sources["unused"].to_numpy(np.int64), (len(found), 1))
    frequencies[row, pd.Index(sources["source"]).get_indexer(terms["source"])] = terms["p"]
    names, out = sources["source"].to_numpy(object), []
    for i, name in enumerate(names):
        value = np.abs(frequencies - frequencies[:, i : i + 1]).sum(0)
        other = np.arange(len(names)) != i
        out.append(pd.DataFrame({"source": name, "item": names[other], "value": value[other]}))
    return pd.concat(out).assign(lang=sources["lang"].iloc[0])[["lang", "source", "item", "value"]]


def audit_sources(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """lang, source, part, item, value and rank, from the text, lang and source of ``docs``.

    Part ``pair`` has the distance to every other source of the language, part ``term`` the terms
    that the source uses more than its language does, by how much, the first ``TOP_TERMS`` of them.
    The sources of one language are compared in one task, so their number squared has to fit there.
    """
    limit_batches(spark)
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = docs.mapInArrow(_counted, "lang string, source string, term string, n long, documents long")
    by_source = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    kept = store_and_reload(
        spark,
        by_source.groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("n").alias("all"), F.collect_list(F.struct("source", "n")).alias("uses"))
        .where(F.col("documents") >= MIN_DOCUMENTS).select("lang", "term", "all", F.inline("uses")),
        "source_terms",
    )

    languages = kept.groupBy("lang").agg(F.count_distinct("term").alias("kept"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    smoothed = SMOOTHING * F.coalesce("kept", F.lit(0))
    groups = store_and_reload(
        spark,
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left").select(
            "lang", "source", F.coalesce("kept", F.lit(0)).alias("kept"),
            (F.coalesce("total", F.lit(0)) + smoothed).alias("total"), (F.coalesce("lang_total", F.lit(0)) + smoothed).alias("lang_total"),
        ),
        "source_totals",
    )
    tasks = F.expr(f"1 + kept div {TERMS_PER_TASK}")
    frequencies = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _frequency(F.col("n"), F.col("total")).alias("p"), _frequency(F.col("all"), F.col("lang_total")).alias("q"),
        F.pmod(F.xxhash64("term"), tasks).alias("task"),
    )

    sources = groups.select(
        "lang", "source", F.when(F.col("total") > 0, _frequency(F.lit(0), F.col("total"))).otherwise(0).alias("unused"),
        F.explode(F.sequence(F.lit(0).cast("long"), tasks - 1)).alias("task"),
    )
    pairs = (
        frequencies.groupBy("lang", "task").cogroup(sources.groupBy("lang", "task"))
        .applyInPandas(_distances, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = frequencies.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumns({"part": F.lit("pair"), "rank": F.row_number().over(order)}).select(columns).union(
        typical.withColumns({"part": F.lit("term"), "rank": F.row_number().over(order)}).where(F.col("rank") <= TOP_TERMS).select(columns)
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources of all documents, language by language."""
    return audit_sources(spark, read(spark, data_dir, "documents"))
