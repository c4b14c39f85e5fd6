"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two sets of shingles with similarity of at least ``t`` share an element among the first
``(1 - t) * size + 1`` of each, in any fixed order of all shingles.  Here candidates must do so in
three orders.  Each order puts shingles that are frequent in the corpus last, by a sketch of
counts with its own hash, so a passage found in very many documents stays out of the prefixes.

Documents with equal sets form one class, and only classes are compared.  Within a posting (the
classes that share a prefix shingle) each class is compared with one hub; links found that way
join most of a group of near copies at once.  Then only pairs that are still in different
components are compared, and of those, pairs within the hub's component never arise.  So no link
between components is lost, and a group of n copies costs about n comparisons instead of n * n.  Before a
text is fetched, the parity bits of both sets must be close enough: each shingle flips one bit, so
two sets differ in at least as many shingles as they do in bits.

Null and empty texts, and texts of white space, have no shingles and link with nothing.  A text
with fewer words than a shingle has one shingle: all its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.components import components
from cartwheel.llm.key_filter import key_bits, possible
from cartwheel.llm.texts import map_batches, mix, read, slices, word_grams, word_hashes
from cartwheel.plans.common import store_and_reload

ORDERS = 3
#: Counters of each order's sketch: the sketches have this size whatever the corpus has.
SLOTS = 1 << 16


def _sets(texts: pa.Array, k: int) -> list[np.ndarray]:
    grams, bounds = word_grams(*word_hashes(texts), k)
    return [np.unique(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _slots(shingles: np.ndarray, order: int) -> np.ndarray:
    return (mix(shingles, order) >> np.uint64(48)).astype(np.int64)


def shingle_counts(docs: DataFrame, k: int) -> np.ndarray:
    """For each order, how many shingles of the corpus fall in each slot."""

    def count(batches):
        total = np.zeros(ORDERS * SLOTS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                sets = _sets(part.column("text"), k)
                together = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
                for order in range(ORDERS):
                    total[order * SLOTS : (order + 1) * SLOTS] += np.bincount(_slots(together, order), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    found = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(ORDERS * SLOTS, np.int64)
    counts[found.slot.to_numpy(np.int64)] = found.n.to_numpy(np.int64)
    return counts.reshape(ORDERS, SLOTS)


def _prefix(shingles: np.ndarray, counts: np.ndarray, order: int, similarity: float) -> np.ndarray:
    """The first shingles of a set in one order, as many as the similarity asks for."""
    n = len(shingles)
    size = min(n, n - int(np.ceil(similarity * n - 1e-9)) + 1)
    mixed = mix(shingles, order)
    rank = counts[order][(mixed >> np.uint64(48)).astype(np.int64)].astype(np.float64)
    first = np.argpartition(rank, size - 1)[:size] if size < n else np.arange(n)
    edge = rank[first].max()  # ties at the edge are settled by the mixed value
    near = np.flatnonzero(rank <= edge)
    return shingles[near[np.lexsort((mixed[near], rank[near]))][:size]]


def _spread(shingles: np.ndarray) -> int:
    """How many shingles fall in each of eight hash parts, modulo 256, one byte each."""
    parts = np.bincount((mix(shingles, 21) >> np.uint64(61)).astype(np.int64), minlength=8)
    return int(parts.astype(np.uint8).view(np.int64)[0])


def _parity(shingles: np.ndarray) -> np.ndarray:
    """For each of at least as many slots as there are shingles, whether it holds an odd number of them."""
    slots = 64
    while slots < len(shingles):
        slots *= 2
    held = np.bincount((mix(shingles, 22) & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    return np.packbits((held & 1).astype(np.uint8), bitorder="little").view(np.uint64)


def _close(similarity: float) -> Column:
    """Whether the part counts allow a difference as small as the similarity asks for; never false for a link."""
    apart = F.lit(0)
    for shift in range(0, 64, 8):
        a, b = (F.shiftrightunsigned(F.col(c), shift).bitwiseAND(F.lit(255)) for c in ("spread", "other_spread"))
        apart = apart + F.least(F.abs(a - b), 256 - F.abs(a - b))
    return apart <= (1 - similarity) / (1 + similarity) * (F.col("n") + F.col("other_n")) + 1e-6


def _folded(bits: Column, other: Column) -> Column:
    """Parity bits over as few slots as the other set has, if that is the smaller one."""
    words = F.size(other)
    folded = F.transform(F.sequence(F.lit(0), words - 1), lambda first: F.aggregate(
        F.sequence(first, F.size(bits) - 1, words), F.lit(0).cast("long"), lambda odd, i: odd.bitwiseXOR(F.get(bits, i))
    ))
    return F.when(F.size(bits) > words, folded).otherwise(bits)


def _close_pairs(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (a, b) whose parity bits allow the similarity; no link is lost."""
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("class").alias(side), F.col("n").alias(f"n_{side}"), F.col("parity").alias(f"parity_{side}")), side)
    a, b = F.col("parity_a"), F.col("parity_b")
    flips = F.zip_with(_folded(a, b), _folded(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(flips, F.lit(0), lambda total, x: total + x)
    return pairs.where(apart <= (1 - similarity) / (1 + similarity) * (F.col("n_a") + F.col("n_b")) + 1e-6).select("a", "b")


def _longs(arrays: list[np.ndarray]) -> pa.Array:
    values = np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32), values)


def _signatures(docs: DataFrame, counts, k: int, similarity: float) -> DataFrame:
    """doc_id, text_key, size, a 128-bit sum and parity bits of each document's set, and its prefix in the first order."""

    def make():
        def step(batch):
            out = []
            for part in slices(batch, "text"):
                sets = _sets(part.column("text"), k)
                sums = [np.array([mix(s, seed).sum() for s in sets], np.uint64).view(np.int64) for seed in (11, 12)]
                prefixes = [_prefix(s, counts.value, 0, similarity) if len(s) else s for s in sets]
                out.append(pa.Table.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(sums[0]), pa.array(sums[1]), pa.array([_spread(s) for s in sets], pa.int64()),
                     _longs([_parity(s) for s in sets]), _longs(prefixes)],
                    ["doc_id", "text_key", "n", "set_a", "set_b", "spread", "parity", "prefix"],
                ))
            return pa.concat_tables(out).combine_chunks().to_batches()[0]

        return step

    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    columns = "doc_id long, text_key long, n long, set_a long, set_b long, spread long, parity array<long>, prefix array<long>"
    return map_batches(keyed, make, columns)


def _records(texts: DataFrame, counts, k: int, similarity: float) -> DataFrame:
    """Per class its whole set and its prefixes in the other orders."""

    def make():
        def step(batch):
            out = []
            for part in slices(batch, "text"):
                sets = _sets(part.column("text"), k)
                others = [_longs([_prefix(s, counts.value, order, similarity) for s in sets]) for order in range(1, ORDERS)]
                out.append(pa.Table.from_arrays([part.column("class"), _longs(sets), *others], ["class", "shingles", "second", "third"]))
            return pa.concat_tables(out).combine_chunks().to_batches()[0]

        return step

    return map_batches(texts, make, "class long, shingles array<long>, second array<long>, third array<long>")


def _can_link(similarity: float) -> Column:
    """Whether two classes that share a shingle at these positions of their prefixes can be similar enough."""
    most = F.least(F.col("n") - F.col("pos"), F.col("other_n") - F.col("other_pos"))
    need = similarity / (1 + similarity) * (F.col("n") + F.col("other_n")) - 1e-6
    alike = F.least("n", "other_n") >= similarity * F.greatest("n", "other_n") - 1e-6
    return alike & (most >= need)


def _links(spark: SparkSession, pairs: DataFrame, classes: DataFrame, docs: DataFrame, counts, k: int, similarity: float) -> DataFrame:
    """Those of the candidate pairs (a, b) that also share a prefix shingle in the other orders and are similar."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    held = store_and_reload(spark, classes.join(wanted, "class", "left_semi").select("class", "rep.*"), "candidate_texts")
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    texts = possible(keyed, "text_key", key_bits(held.select("text_key"))).alias("d").join(
        held.alias("h"), F.col("d.text_key").eqNullSafe(F.col("h.text_key")) & F.col("d.doc_id").eqNullSafe(F.col("h.doc_id"))
    ).select("class", "text")
    records = store_and_reload(spark, _records(texts, counts, k, similarity), "shingle_sets")

    def sides(kept: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            kept = kept.join(records.select(F.col("class").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
        return kept

    shared = store_and_reload(spark, sides(pairs, "second", "third").where(
        F.arrays_overlap("second_a", "second_b") & F.arrays_overlap("third_a", "third_b")
    ).select("a", "b"), "verified_pairs")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - both
    return store_and_reload(spark, sides(shared, "shingles").where(both >= similarity * union - 1e-9).select("a", "b"), "links")


def _labelled(classes: DataFrame, roots: DataFrame) -> DataFrame:
    """Classes with the root of their component; a class without links is its own."""
    return classes.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))


def near_copy_groups(spark: SparkSession, docs: DataFrame, k: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key (xxhash64 of the text), n_shingles and component_id.

    component_id is the smallest doc_id that links reach; null only where all of them are null.
    """
    counts = spark.sparkContext.broadcast(shingle_counts(docs, k))
    rows = store_and_reload(spark, _signatures(docs, counts, k, similarity), "shingle_signatures")
    same_set = ["set_a", "set_b", "n"]
    classes = store_and_reload(
        spark,
        rows.where("n > 0").groupBy(*same_set).agg(
            F.min("doc_id").alias("least"), F.min(F.struct("doc_id", "text_key")).alias("rep"),
            *[F.first(c).alias(c) for c in ("spread", "parity", "prefix")],
        ).withColumn("class", F.monotonically_increasing_id()),
        "shingle_classes",
    )
    entries = classes.select("class", "n", F.posexplode("prefix").alias("pos", "shingle"))
    hubs = entries.groupBy("shingle").agg(F.min(F.struct("pos", "n", "class")).alias("hub"), F.count(F.lit(1)).alias("holders"))
    postings = store_and_reload(spark, entries.join(hubs.where("holders > 1"), "shingle").drop("holders"), "shared_shingles")

    hub_pairs = postings.where(F.col("class") != F.col("hub.class")).withColumns(
        {"other": F.col("hub.class"), "other_n": F.col("hub.n"), "other_pos": F.col("hub.pos")}
    ).where(_can_link(similarity)).select(F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b")).distinct()
    hub_pairs = store_and_reload(spark, _close_pairs(hub_pairs, classes, similarity), "hub_pairs")
    links = _links(spark, hub_pairs, classes, docs, counts, k, similarity)

    labels = _labelled(classes.select("class", "spread"), components(spark, links))
    member = postings.join(labels, "class").withColumn("hub_class", F.col("hub.class")).drop("hub").join(
        labels.select(F.col("class").alias("hub_class"), F.col("root").alias("hub_root")), "hub_class"
    )
    member = store_and_reload(spark, member.drop("hub_class"), "labelled_shingles")
    apart = member.where("root != hub_root").drop("hub_root")
    others = member.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("class", "n", "pos", "spread", "root", "hub_root")])
    rest = apart.join(others, "shingle").where(
        (F.col("root") != F.col("other_root")) & ((F.col("other_root") == F.col("other_hub_root")) | (F.col("class") < F.col("other_class")))
        & _can_link(similarity) & _close(similarity)
    ).select(F.least("class", "other_class").alias("a"), F.greatest("class", "other_class").alias("b")).distinct()
    rest = _close_pairs(rest.join(hub_pairs, ["a", "b"], "left_anti"), classes, similarity)
    more = _links(spark, store_and_reload(spark, rest, "remaining_pairs"), classes, docs, counts, k, similarity)

    rooted = _labelled(classes.select("class", "least", *same_set), components(spark, links.union(more)))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    by_set = rooted.join(least, "root").select(*same_set, "component_id")
    return rows.join(by_set, same_set, "left").select(
        "doc_id", "text_key", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, k: int = 5, similarity: float = 0.8) -> DataFrame:
    """The document with the smallest doc_id of each group, and all that link with nothing.

    Rows that repeat a doc_id and its text count as one document and stay or go together.
    """
    groups = near_copy_groups(spark, docs, k, similarity).where("n_shingles > 0 and doc_id != component_id")
    key, near = "_text_key", "_near"
    while {key, near, f"{near}_key"} & set(docs.columns):
        key, near = key + "_", near + "_"
    gone = store_and_reload(spark, groups.select(F.col("doc_id").alias(near), F.col("text_key").alias(f"{near}_key")).distinct(), "near_copies")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    listed = key_bits(gone.select(f"{near}_key"))
    here = (F.col("doc_id").cast("long") == F.col(near)) & (F.col(key) == F.col(f"{near}_key"))
    kept = possible(keyed, key, listed).join(gone, here, "left_anti")
    return possible(keyed, key, listed, inside=False).union(kept).drop(key)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and component of every document's set of three-word shingles, linked from 0.9 on."""
    docs = read(spark, data_dir, "documents")
    return near_copy_groups(spark, docs, k=3, similarity=0.9).select("doc_id", "n_shingles", "component_id")
