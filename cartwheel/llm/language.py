"""Language identification by unigram pieces, summed over all segmentations.

The pieces are those of a fixed public vocabulary.  Each language has a probability for every
piece, learned by expectation maximisation from a bounded labelled sample of its own, however rare it is.  The likelihood of a word
sums all ways to cut it into pieces, by a forward pass over its letters; a text's is the product
over its words.  Words are runs of letters in lower case.

A task scores each distinct word once and remembers it.  Texts without letters, null and empty
ones included, get ``und`` and score 0, as do all texts if there is no labelled text.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.texts import map_batches, mix, read

VOCABULARY = "piece_bpe_32k.model"
#: Labelled texts used at most of each language, the first in the order of a hash of doc_id.  With many
#: languages each has an equal part of ``TRAIN_ROWS``, but ``LEAST_ROWS`` or more.
LANGUAGE_ROWS = 500
TRAIN_ROWS = 10_000
LEAST_ROWS = 50
ROUNDS = 3
LONGEST_PIECE = 12
#: Longer words are scored in parts of this many letters.
LONGEST_WORD = 40
#: Distinct words remembered by a task.
REMEMBERED = 300_000
UNKNOWN = 1e-7
#: Keeps products of piece probabilities near 1; taken out again in the end.
_SCALE = 16.0

_LETTERS = re.compile(r"[^\W\d_]+")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[str]:
    """The words of a text in lower case; only letters count, not digits written as ² or ½."""
    found = _LETTERS.findall(text.lower())
    if all(map(str.isalpha, found)):
        return found
    return " ".join("".join(c if c.isalpha() else " " for c in w) for w in found).split()


def _hash(codes: np.ndarray) -> np.ndarray:
    """Hashes of rows of code points."""
    h = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        h = (h + column.astype(np.uint64) + np.uint64(1)) * _MULTIPLIER
    return h


def _codes(words: list[str]) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.array(words, f"<U{len(words[0])}").view(np.uint32).reshape(len(words), -1)


def _by_length(words: list[str]) -> dict[int, list[int]]:
    groups: dict[int, list[int]] = {}
    for i, w in enumerate(words):
        groups.setdefault(len(w), []).append(i)
    return groups


def _parts(rows: list[int]) -> list[list[int]]:
    """Rows in runs that are scored together."""
    return [rows[k : k + 20_000] for k in range(0, len(rows), 20_000)]


class PieceTable:
    """Vocabulary pieces by hash: numbers from 0; then one number for unknown letters and one for no piece."""

    def __init__(self, pieces: list[str]) -> None:
        pieces = sorted({p for p in pieces if 0 < len(p) <= LONGEST_PIECE and (p.strip("▁").isalpha() or p == "▁")})
        hashes = np.zeros(len(pieces), np.uint64)
        for rows in _by_length(pieces).values():
            hashes[rows] = _hash(_codes([pieces[i] for i in rows]))
        self.hashes = np.sort(hashes)
        self.unknown, self.none = len(pieces), len(pieces) + 1
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(mix(self.hashes) >> np.uint64(44)).astype(np.int64)] = True

    def spans(self, words: list[str]) -> np.ndarray:
        """For words of one length: the piece that ends after letter j and has l letters, at [word, j, l - 1]."""
        codes = _codes(words)
        n, width = codes.shape
        found = np.full((n, width, min(width, LONGEST_PIECE)), self.none, np.int32)
        h = np.zeros((n, width), np.uint64)
        for size in range(1, found.shape[2] + 1):
            h = (h[:, : width - size + 1] + codes[:, size - 1 :].astype(np.uint64) + np.uint64(1)) * _MULTIPLIER
            flat = h.ravel()
            hit = np.flatnonzero(self.maybe[(mix(flat) >> np.uint64(44)).astype(np.int64)])
            at = np.minimum(np.searchsorted(self.hashes, flat[hit]), len(self.hashes) - 1)
            right = self.hashes[at] == flat[hit]
            ids = np.full(len(flat), self.unknown if size == 1 else self.none, np.int32)
            ids[hit[right]] = at[right]
            found[:, size - 1 :, size - 1] = ids.reshape(n, -1)
        return found


def _forward(spans: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Summed probability of every beginning of each word, per language: [word, letters so far, language]."""
    n, width, longest = spans.shape
    sums = np.zeros((n, width + 1, odds.shape[1]))
    sums[:, 0] = 1
    for j in range(width):
        for size in range(1, min(j + 1, longest) + 1):
            sums[:, j + 1] += sums[:, j + 1 - size] * odds[spans[:, j, size - 1]] * _SCALE**size
    return sums


def _backward(spans: np.ndarray, odds: np.ndarray) -> np.ndarray:
    n, width, longest = spans.shape
    sums = np.zeros((n, width + 1, odds.shape[1]))
    sums[:, width] = 1
    for i in range(width - 1, -1, -1):
        for size in range(1, min(width - i, longest) + 1):
            sums[:, i] += sums[:, i + size] * odds[spans[:, i + size - 1, size - 1]] * _SCALE**size
    return sums


def word_parts(text: str) -> list[str]:
    """The letter runs of a text with a mark for the start of a word; long ones in parts."""
    marked = ["▁" + w for w in words_of(text)]
    return [w[i : i + LONGEST_WORD] for w in marked for i in range(0, len(w), LONGEST_WORD)]


@dataclass
class LanguageModel:
    languages: list[str]
    prior: np.ndarray
    table: PieceTable
    odds: np.ndarray
    numbers: dict[str, int] = field(default_factory=dict)
    logs: np.ndarray | None = None

    def word_logs(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word per language."""
        out = np.zeros((len(words), len(self.languages)))
        for width, rows in _by_length(words).items():
            for part in _parts(rows):
                last = _forward(self.table.spans([words[i] for i in part]), self.odds)[:, -1]
                out[part] = np.log(np.maximum(last, 1e-300)) - width * np.log(_SCALE)
        return out

    def _learn(self, tokens: set[str]) -> None:
        """Score unseen tokens; a token's value is that of all its letter runs, and its last column counts them."""
        if self.logs is None or len(self.numbers) > REMEMBERED:
            self.numbers, self.logs = {}, np.zeros((0, len(self.languages) + 1))
        new = sorted(tokens.difference(self.numbers))
        if new:
            parts = [word_parts(t) for t in new]
            distinct = sorted({p for ps in parts for p in ps})
            value = self.word_logs(distinct) if distinct else np.zeros((0, len(self.languages)))
            where = {p: i for i, p in enumerate(distinct)}
            rows = np.zeros((len(new), len(self.languages) + 1))
            of = np.repeat(np.arange(len(new)), [len(p) for p in parts])
            which = np.array([where[p] for ps in parts for p in ps], np.int64)
            np.add.at(rows, of, np.hstack([value[which], np.ones((len(which), 1))]))
            self.numbers.update(zip(new, range(len(self.logs), len(self.logs) + len(new))))
            self.logs = np.vstack([self.logs, rows])

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        split = [(t or "").split() for t in texts]
        out = []
        for start in range(0, len(split), 500):
            block = split[start : start + 500]
            self._learn(set().union(*block))
            for words in block:
                total = self.logs[[self.numbers[w] for w in words]].sum(axis=0) if words else np.zeros(1)
                if not self.languages or total[-1] == 0:
                    out.append(("und", 0.0))
                    continue
                score = total[:-1] + self.prior
                share = np.exp(score - score.max())
                out.append((self.languages[int(score.argmax())], float(1 / share.sum())))
        return out


def fit_language(texts: list[str | None], langs: list[str], pieces: list[str], totals: dict[str, int] | None = None) -> LanguageModel:
    """Fit on labelled texts; ``totals`` has the texts of each language in the corpus, if these are not a fair sample."""
    table, languages = PieceTable(pieces), sorted(set(langs))
    counts: dict[str, Counter] = {lang: Counter() for lang in languages}
    for text, lang in zip(texts, langs):
        counts[lang].update(word_parts(text or ""))
    words = sorted(set().union(*counts.values())) if languages else []
    weight = np.array([[counts[lang][w] for lang in languages] for w in words], float).reshape(len(words), len(languages))
    odds = np.full((table.none + 1, len(languages)), 1 / (table.none + 1))
    odds[table.unknown], odds[table.none] = UNKNOWN, 0
    groups = [(table.spans([words[i] for i in rows]), weight[rows]) for all_rows in _by_length(words).values() for rows in _parts(all_rows)]
    for _ in range(ROUNDS):
        expected = np.full(odds.shape, 0.05)
        for spans, seen in groups:
            before, after = _forward(spans, odds), _backward(spans, odds)
            each = seen / np.maximum(before[:, -1], 1e-300)
            for j in range(spans.shape[1]):
                for size in range(1, min(j + 1, spans.shape[2]) + 1):
                    piece = spans[:, j, size - 1]
                    real = piece < table.unknown
                    part = (before[:, j + 1 - size] * odds[piece] * _SCALE**size * after[:, j + 1] * each)[real]
                    for k in range(len(languages)):
                        expected[:, k] += np.bincount(piece[real], part[:, k], minlength=len(expected))
        odds = expected / expected.sum(axis=0)
        odds[table.unknown], odds[table.none] = UNKNOWN, 0
    totals = totals or Counter(langs)
    share = np.array([totals[lang] for lang in languages], float)
    return LanguageModel(languages, np.log(share / max(1, share.sum())), table, odds)


def train_language(docs: DataFrame, vocabulary: str) -> LanguageModel:
    """Fit on labelled texts whose crc32(doc_id) leaves a remainder by 5.

    Texts are drawn by hash first, about twice as many as needed, so that only few of a common
    language are shuffled and ranked.
    """
    known = docs.where("lang is not null and text is not null and doc_id is not null and crc32(cast(doc_id as string)) % 5 != 0")
    totals = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    most = min(LANGUAGE_ROWS, max(LEAST_ROWS, TRAIN_ROWS // max(1, len(totals))))
    shares = docs.sparkSession.createDataFrame([(lang, 2 * most / n) for lang, n in totals.items()], "lang string, share double")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    drawn = known.select("doc_id", "text", "lang", draw.alias("draw")).join(F.broadcast(shares), "lang").where("draw < share")
    order = Window.partitionBy("lang").orderBy("draw", "doc_id", "text")
    rows = drawn.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).select("text", "lang").toPandas()
    reader = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    return fit_language(rows.text.tolist(), rows.lang.tolist(), [reader.id_to_piece(i) for i in range(reader.get_piece_size())], totals)


def detect_languages(spark: SparkSession, docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (the share of the likelihood) of every row."""
    sent = spark.sparkContext.broadcast(model)

    def make():
        def step(batch):
            langs, scores = zip(*sent.value.predict(batch.column("text").to_pylist()))
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs), pa.array(scores)], ["doc_id", "lang_pred", "score"])

        return step

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, lang_pred string, score double")


def language(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Language of every document; the vocabulary defaults to the file in TOKENIZER_DIR."""
    docs = read(spark, data_dir, "documents")
    model = train_language(docs, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return detect_languages(spark, docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
