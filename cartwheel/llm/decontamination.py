"""Benchmark decontamination: rare n-gram seeds, then Smith-Waterman alignment.

A passage and a test item meet where they share a seed, a run of ``SEED_WORDS`` words of the item.
Of any ``SEED_SPAN`` neighbouring runs of an item the one that is rarest in the corpus is a seed,
so every stretch of ``SEED_WORDS + SEED_SPAN - 1`` words copied intact holds one, however often
the item leaked.  The text around the seeds is aligned with the item word by word; a local
alignment tolerates replaced, added and missing words, so edited copies score high as well.  Long
items are compared in overlapping pieces of one length, so a copied part of an item is found too.

Items are handled in blocks of bounded size, each sent to the tasks that scan the corpus once per
block.  Words are runs of letters and digits in lower case.  Null and empty texts, and items with
fewer words than a seed, match nothing.  An item that occurs twice in a text gives its best
alignment.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.texts import map_batches, read, slices, word_grams, word_hashes
from cartwheel.plans.common import store_and_reload

SEED_WORDS = 4
SEED_SPAN = 3
MATCH, MISMATCH, GAP = 2, -1, -1
#: Share of an item's full score from which on a passage counts as a copy.
MIN_SCORE = 0.5
#: A copy also scores at least as much as this many copied words; a shorter item must be there in full.
MIN_WORDS = 8
#: Test items in one block; longer items are cut into pieces of this many words, which overlap by half or more.
BLOCK_ITEMS = 20_000
ITEM_WORDS = 128
#: Alignments computed together in a task.
TOGETHER = 512

_BREAKS = np.zeros(256, bool)
_BREAKS[:128] = [not chr(i).isalnum() for i in range(128)]


@dataclass
class Items:
    """Test items (long ones in pieces) as word hashes, and their seeds sorted by hash."""

    item_ids: list[int]
    words: list[np.ndarray]
    grams: np.ndarray
    gram_item: np.ndarray
    gram_at: np.ndarray


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(pa.array([(t or "").lower() for t in texts.to_pylist()], pa.large_string()), _BREAKS)


def _items(ids: list[int], texts: list[str | None]) -> Items:
    words, bounds = _words(pa.array(texts, pa.string()))
    owners, pieces = [], []
    for item, a, b in zip(ids, bounds[:-1], bounds[1:]):
        more = max(0, b - a - ITEM_WORDS)
        for start in np.linspace(a, a + more, 1 - (-more // (ITEM_WORDS // 2))).astype(int):
            piece = words[start : min(b, start + ITEM_WORDS)]
            if len(piece) >= SEED_WORDS:
                owners.append(item)
                pieces.append(piece)
    counts = [len(p) - SEED_WORDS + 1 for p in pieces]
    grams, _ = word_grams(np.concatenate([*pieces, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64), SEED_WORDS)
    of = np.repeat(np.arange(len(pieces)), counts)
    at = np.concatenate([np.arange(n) for n in counts] or [np.zeros(0, np.int64)])
    return Items(owners, pieces, grams, of, at)


def _corpus_counts(docs: DataFrame, grams: np.ndarray) -> np.ndarray:
    """How often each of the sorted distinct hashes occurs in the corpus."""

    def count(batches):
        total = np.zeros(len(grams), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                found, _ = word_grams(*_words(part.column("text")), SEED_WORDS)
                at = np.searchsorted(grams, found)
                at[at == len(grams)] = 0
                total += np.bincount(at[grams[at] == found], minlength=len(grams))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["gram", "n"])

    if not len(grams):
        return np.zeros(0, np.int64)
    rows = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(grams), np.int64)
    counts[rows.gram.to_numpy(np.int64)] = rows.n.to_numpy(np.int64)
    return counts


def _seeded(items: Items, docs: DataFrame) -> Items:
    """The items with only the rarest of every few neighbouring grams."""
    distinct, which = np.unique(items.grams, return_inverse=True)
    rarity = _corpus_counts(docs, distinct)[which]
    keep = np.zeros(len(rarity), bool)
    starts = np.flatnonzero(items.gram_at == 0)
    for a, b in zip(starts, [*starts[1:], len(rarity)]):
        for i in range(a, max(a + 1, b - SEED_SPAN + 1)):
            keep[i + np.argmin(rarity[i : min(b, i + SEED_SPAN)])] = True
    kept = np.flatnonzero(keep)
    kept = kept[np.argsort(items.grams[kept], kind="stable")]
    return Items(items.item_ids, items.words, items.grams[kept], items.gram_item[kept], items.gram_at[kept])


def align(texts: list[np.ndarray], items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each text with its item: score, and position after its last word in the text.

    All pairs advance together by one item word at a time; gaps within a row are resolved by a
    running maximum.
    """
    wide, deep = max(map(len, texts)), max(map(len, items))
    a = np.zeros((len(texts), wide), np.uint64)
    b = np.zeros((len(texts), deep), np.uint64)
    inside, used = np.zeros(a.shape, bool), np.zeros(b.shape, bool)
    for i, (t, q) in enumerate(zip(texts, items)):
        a[i, : len(t)], inside[i, : len(t)], b[i, : len(q)], used[i, : len(q)] = t, True, q, True
    slope = -GAP * np.arange(wide + 1, dtype=np.int32)
    row = np.zeros((len(texts), wide + 1), np.int32)
    best, end = np.zeros(len(texts), np.int32), np.zeros(len(texts), np.int64)
    for j in range(deep):
        same = (a == b[:, j : j + 1]) & inside & used[:, j : j + 1]
        new = np.zeros_like(row)
        new[:, 1:] = np.maximum(row[:, :-1] + np.where(same, MATCH, MISMATCH), row[:, 1:] + GAP)
        row = np.maximum(np.maximum.accumulate(np.maximum(new, 0) + slope, axis=1) - slope, 0)
        at = row.argmax(axis=1)
        top = row[np.arange(len(row)), at]
        better = top > best
        best[better], end[better] = top[better], at[better]
    return best, end


def _found(texts: pa.Array, items: Items, min_score: float) -> list[tuple[int, int, float, int]]:
    """(row, item_id, score, last word) of every text and item that align well enough."""
    words, bounds = _words(texts)
    grams, starts = word_grams(words, bounds, SEED_WORDS)
    if not len(items.grams) or not len(grams):
        return []
    first = np.searchsorted(items.grams, grams, "left")
    shared = np.flatnonzero(items.grams[np.minimum(first, len(items.grams) - 1)] == grams)
    last = np.searchsorted(items.grams, grams[shared], "right")
    regions = set()
    for at, lo, hi in zip(shared, first[shared], last):
        row = int(np.searchsorted(starts, at, "right")) - 1
        if bounds[row + 1] - bounds[row] < SEED_WORDS:
            continue
        place = int(at - starts[row])
        for seed in range(lo, hi):
            piece = int(items.gram_item[seed])
            size = len(items.words[piece])
            regions.add((row, piece, max(0, place - int(items.gram_at[seed])) // size, size))
    regions = sorted(regions)
    best: dict[tuple[int, int], tuple[float, int]] = {}
    for k in range(0, len(regions), TOGETHER):
        block = regions[k : k + TOGETHER]
        cuts = [(bounds[r] + max(0, (n - 1) * size), min(bounds[r + 1], bounds[r] + (n + 3) * size)) for r, _, n, size in block]
        scores, ends = align([words[a:b] for a, b in cuts], [items.words[p] for _, p, _, _ in block])
        for (row, piece, _, size), (a, _), score, end in zip(block, cuts, scores, ends):
            share = float(score) / (MATCH * size)
            key = (row, items.item_ids[piece])
            if share >= min_score and score >= MATCH * min(MIN_WORDS, size) and share > best.get(key, (0.0, 0))[0]:
                best[key] = (share, int(a - bounds[row] + end))
    return [(row, item, share, end) for (row, item), (share, end) in sorted(best.items())]


def _blocks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame):
    """The test items block by block, ready to be sent to tasks."""
    numbered = store_and_reload(
        spark, benchmark.select(F.col("item_id").cast("long"), "text", F.abs(F.xxhash64("item_id", "text")).alias("part")), "benchmark_items"
    )
    parts = max(1, -(-numbered.count() // BLOCK_ITEMS))
    for part in range(parts):
        rows = numbered.where(F.col("part") % parts == part).orderBy("item_id", "text").toPandas()
        yield spark.sparkContext.broadcast(_seeded(_items(rows.item_id.tolist(), rows.text.tolist()), docs))


def benchmark_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """One row per text and test item found in it: doc_id, item_id, score (0 to 1) and end_word, the count of words up to its end."""
    found = None
    for items in _blocks(spark, docs, benchmark):

        def make(items=items):
            def step(batch):
                rows = []
                for part in slices(batch, "text"):
                    ids = part.column("doc_id").to_pylist()
                    rows += [(ids[row], *rest) for row, *rest in _found(part.column("text"), items.value, min_score)]
                columns = list(zip(*rows)) or [[]] * 4
                types = [pa.int64(), pa.int64(), pa.float64(), pa.int64()]
                return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "score", "end_word"])

            return step

        part = map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, item_id long, score double, end_word long")
        found = part if found is None else found.union(part)
    return found


def drop_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` in which no test item is found, with their columns."""
    kept = docs
    for items in _blocks(spark, docs, benchmark):

        def make(items=items):
            def step(batch):
                clean, start = np.ones(batch.num_rows, bool), 0
                for part in slices(batch, "text"):
                    clean[[start + row for row, *_ in _found(part.column("text"), items.value, min_score)]] = False
                    start += part.num_rows
                return batch.filter(pa.array(clean))

            return step

        kept = map_batches(kept, make, docs.schema)
    return kept


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a copy of a benchmark item, edited copies included."""
    return benchmark_leaks(spark, read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
