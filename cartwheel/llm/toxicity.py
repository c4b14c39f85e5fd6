"""Toxicity scores from a learned lexicon that also catches misspelled terms.

A bounded sample of labelled texts gives the lexicon: words and word stems far more frequent in
toxic texts.  The terms form a trie; a Levenshtein automaton runs over that trie, and every
distinct word of a task passes it once.  A misspelling is a word one edit away from a term that
is not an ordinary word of clean texts.  Each hit is then weighed by a window of words around it:
inside quotation marks it counts little, as a quotation is not abuse.  A logistic regression turns
the weighed hits of a text into a score.

Null and empty texts get the score of a text without hits.  With no toxic or no clean training
text the lexicon is empty and every score is the share of toxic labels, 0 without labels.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.texts import map_batches, read

#: Labelled texts that a model is fitted on at most, the first in the order of a hash of doc_id.
TRAIN_ROWS = 6000
REJECT = 0.7
WINDOW = 8
QUOTED_WEIGHT = 0.2
MIN_TERM = 4
MIN_FUZZY = 5
#: Distinct words remembered by a task.
REMEMBERED = 400_000

_PART = re.compile(r"[^\W_]+")
_QUOTES = re.compile("[\"“”„«»]")


class FuzzyLexicon:
    """Terms in a trie, matched by an automaton that allows one edit; its states are built as words reach them."""

    def __init__(self, words: list[str], stems: list[str], ordinary: set[str] = frozenset()) -> None:
        self.ordinary = ordinary
        self.children: list[dict[str, int]] = [{}]
        self.word_end: set[int] = set()
        self.stem_end: set[int] = set()
        self.fuzzy: set[int] = set()  # nodes on the way to a word that may be misspelled
        for terms, ends in ((words, self.word_end), (stems, self.stem_end)):
            for term in terms:
                node, path = 0, [0]
                for c in term:
                    if c not in self.children[node]:
                        self.children.append({})
                        self.children[node][c] = len(self.children) - 1
                    node = self.children[node][c]
                    path.append(node)
                ends.add(node)
                if ends is self.word_end and len(term) >= MIN_FUZZY:
                    self.fuzzy.update(path)
        self.states: list[frozenset] = []
        self.numbers: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.accepts: list[tuple[bool, bool, bool]] = []
        self.start = self._state({(0, 0)})

    def _state(self, points: set[tuple[int, int]]) -> int:
        for node, edits in list(points):
            if edits == 0:  # a letter of the term is missing
                points.update((child, 1) for child in self.children[node].values() if child in self.fuzzy)
        key = frozenset(points)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
            self.accepts.append((
                any(n in self.stem_end and e == 0 for n, e in key),
                any(n in self.word_end and e == 0 for n, e in key),
                any(n in self.word_end and n in self.fuzzy and e == 1 for n, e in key),
            ))
        return self.numbers[key]

    def _move(self, state: int, c: str) -> int:
        points = set()
        for node, edits in self.states[state]:
            child = self.children[node].get(c)
            if child is not None and (edits == 0 or child in self.fuzzy):
                points.add((child, edits))
            if edits == 0 and node in self.fuzzy:
                points.add((node, 1))  # a letter too many
                points.update((other, 1) for other in self.children[node].values() if other in self.fuzzy)  # another letter
        return self._state(points) if points else -1

    def match(self, word: str) -> int:
        """2 for a term or a word with a listed stem, 1 for a misspelled term, else 0."""
        state = self.start
        for c in word:
            found = self.moves[state].get(c)
            if found is None:
                found = self.moves[state][c] = self._move(state, c)
            if found < 0:
                return 0
            state = found
            if self.accepts[state][0]:
                return 2
        _, exact, near = self.accepts[state]
        return 2 if exact else int(near and word not in self.ordinary)


def learn_lexicon(texts: list[str], toxic: np.ndarray) -> FuzzyLexicon:
    """Words and stems at least eight times as frequent in toxic texts, found in several of them."""
    words = [_PART.findall((t or "").lower()) for t in texts]
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for parts, label in zip(words, toxic):
        seen[int(label)].update(parts)
    totals = [max(1, sum(c.values())) for c in seen]
    docs, contexts, begins = Counter(), Counter(), (Counter(), Counter())
    pairs = set()  # a passage copied from text to text gives one context only
    for parts, label in zip(words, toxic):
        if label:
            docs.update({w[:i] for w in set(parts) for i in range(MIN_TERM, len(w) + 1)})
            pairs.update(zip(["", *parts], parts))
    for _, w in pairs:
        contexts.update(w[:i] for i in range(MIN_TERM, len(w) + 1))
    for label in (0, 1):
        for w, n in seen[label].items():
            for i in range(MIN_TERM, len(w) + 1):
                if w[:i] in docs:
                    begins[label][w[:i]] += n
    longer = Counter()
    for p, n in begins[1].items():
        longer[p[:-1]] = max(longer[p[:-1]], n)
    least = max(5, 0.015 * float(np.sum(toxic)))
    terms: list[str] = []
    for p in sorted(docs, key=len):
        ratio = (begins[1][p] / totals[1]) / ((begins[0][p] + 0.5) / totals[0])
        if min(docs[p], contexts[p]) >= least and ratio >= 8 and longer[p] < 0.9 * begins[1][p] and not any(p[:i] in terms for i in range(MIN_TERM, len(p))):
            terms.append(p)
    whole = [p for p in terms if seen[1][p] >= 0.9 * begins[1][p]]
    ordinary = {w for w in seen[0] if len(w) >= MIN_TERM - 1}
    lexicon = FuzzyLexicon(whole, [p for p in terms if p not in whole])
    lexicon.ordinary = {w for w in ordinary if lexicon.match(w) == 1}
    return lexicon


@dataclass
class ToxicityModel:
    lexicon: FuzzyLexicon
    weights: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    hits: dict[str, int] = field(default_factory=dict)

    def features(self, text: str | None) -> list[float]:
        """Logarithms of the weighed hits, of hits per thousand words and of misspelled hits."""
        words = (text or "").lower().split()
        if len(self.known) > REMEMBERED:
            self.known, self.hits = {}, {}
        for w in set(words).difference(self.known):
            self.known[w] = found = max(map(self.lexicon.match, _PART.findall(w)), default=0)
            if found:
                self.hits[w] = found
        total = misspelled = 0.0
        if self.hits and not self.hits.keys().isdisjoint(words):
            for i, w in enumerate(words):
                if w in self.hits:
                    weight = QUOTED_WEIGHT if self._quoted(words, i) else 1.0
                    total += weight
                    misspelled += weight * (self.hits[w] == 1)
        return [np.log1p(total), np.log1p(1000 * total / max(len(words), 20)), np.log1p(misspelled)]

    @staticmethod
    def _quoted(words: list[str], i: int) -> bool:
        before = len(_QUOTES.findall(" ".join(words[max(0, i - WINDOW) : i])))
        own, after = words[i], " ".join(words[i + 1 : i + 1 + WINDOW])
        opened = before % 2 == 1 or bool(_QUOTES.match(own))
        return opened and bool(_QUOTES.search(own[1:]) or _QUOTES.search(after))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        x = np.array([[1.0, *self.features(t)] for t in texts]).reshape(-1, 4)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def fit_toxicity(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    toxic = np.asarray(toxic, float)
    share = toxic.mean() if len(toxic) else 0.0
    if share in (0.0, 1.0):
        return ToxicityModel(FuzzyLexicon([], []), np.array([30.0 if share else -30.0, 0, 0, 0]))
    model = ToxicityModel(learn_lexicon(texts, toxic), np.zeros(4))
    x = np.array([[1.0, *model.features(t)] for t in texts])
    for _ in range(30):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
        ridge = np.diag([1e-6, 0.1, 0.1, 0.1])
        model.weights = model.weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ model.weights)
    model.known, model.hits = {}, {}
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on labelled texts whose crc32(doc_id) leaves no remainder 1 by 3; a doc_id with both labels counts as toxic."""
    rows = labels.where("toxic is not null and doc_id is not null and crc32(cast(doc_id as string)) % 3 != 1")
    rows = rows.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS)
    sample = docs.select("doc_id", "text").join(rows, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS).toPandas()
    return fit_toxicity(sample.text.tolist(), sample.toxic.to_numpy())


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score and predicted (1 from 0.7 on) of every row."""

    def make():
        def step(batch):
            scores = model.scores(batch.column("text").to_pylist())
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= REJECT).astype(np.int32))], ["doc_id", "score", "predicted"]
            )

        return step

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that score below 0.7, with their columns."""

    def make():
        return lambda batch: batch.filter(pa.array(model.scores(batch.column("text").to_pylist()) < REJECT))

    return map_batches(docs, make, docs.schema)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled ones outside the held-out third."""
    docs = read(spark, data_dir, "documents")
    model = train_toxicity(docs, read(spark, data_dir, "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return toxicity_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
