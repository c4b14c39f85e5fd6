"""Byte-pair encoding and decoding with a public vocabulary file.

The symbols of a word form a doubly linked list.  A priority queue holds the possible merges by
rank and position; merging two symbols links their neighbours anew and queues the new pairs, and
entries whose symbols have changed meanwhile are skipped when they come up.  Ids equal those of
the file's own library for tokenizer files of this kind: BPE with a word-end suffix, NFC and lower
case first, then words, single digits and runs of other characters.  Decoding joins the
vocabulary strings of the ids by spaces, as that file names no decoder.

A task remembers the ids of words it has seen.  Null text counts as empty and has no ids.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.texts import map_batches, read

VOCABULARY = "word_bpe_49k.json"
#: Words remembered by a task.
REMEMBERED = 500_000


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BytePairEncoder:
    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        model = file["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): rank for rank, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.strings = {i: s for s, i in (self.ids | self.special).items()}
        self.special_parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.word_parts = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
        self.letters = _byte_letters()
        self.parts: dict[str, bytes] = {}
        self.words: dict[bytes, bytes] = {}

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply the merges of lowest rank first, leftmost first among equals."""
        n = len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        queue = [(rank, i, symbols[i], symbols[i + 1]) for i in range(n - 1) if (rank := self.ranks.get((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if j < 0 or symbols[i] != left or symbols[j] != right:
                continue  # stale: one of the two was merged meanwhile
            symbols[i], symbols[j] = left + right, ""
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (rank := self.ranks.get((symbols[a], symbols[b]))) is not None:
                    heapq.heappush(queue, (rank, a, symbols[a], symbols[b]))
        return [s for s in symbols if s]

    def _part(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            symbols = [self.letters[b] for b in part.encode()]
            symbols[-1] += self.suffix
            ids = [self.ids[s] for s in self.merge(symbols) if s in self.ids]
            found = self.parts[part] = np.array(ids, "<u4").tobytes()
        return found

    def _word(self, word: bytes) -> bytes:
        out = []
        for piece in self.special_parts.split(word.decode()):
            if piece in self.special:
                out.append(np.uint32(self.special[piece]).astype("<u4").tobytes())
            elif piece:
                lower = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                out += map(self._part, self.word_parts.findall(lower))
        return b"".join(out)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, each as four bytes, lowest first."""
        words = (text or "").encode().split()
        if len(self.words) > REMEMBERED or len(self.parts) > REMEMBERED:
            self.words, self.parts = {}, {}
        known = self.words
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return b"".join([known[w] for w in words])

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_encoders: dict[str, BytePairEncoder] = {}


def encode_texts(spark: SparkSession, docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, ids (binary, four bytes each) and decoded text of every row."""
    return _encoded(spark, docs, vocabulary, "ids binary, decoded string", lambda ids, text: (ids, text))


def _encoded(spark: SparkSession, docs: DataFrame, vocabulary: str, columns: str, result) -> DataFrame:
    spark.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)
    schema = f"doc_id long, {columns}"
    names = [c.split()[0] for c in schema.split(", ")]
    types = [{"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}[c.split()[1]] for c in columns.split(", ")]

    def make():
        path = SparkFiles.get(name)
        encoder = _encoders.get(path) or _encoders.setdefault(path, BytePairEncoder(path))

        def step(batch):
            rows = []
            for text in batch.column("text"):
                ids = encoder.encode(text.as_py())
                rows.append(result(ids, encoder.decode(ids)))
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(zip(*rows), types)]], names)

        return step

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make, schema)


def encoding_digests(spark: SparkSession, docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_tokens, and the SHA-256 of the ids and of the decoded text of every row."""
    return _encoded(
        spark, docs, vocabulary, "n_tokens long, ids_sha256 string, decoded_sha256 string",
        lambda ids, text: (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest()),
    )


def bpe(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document; the vocabulary defaults to the file in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encoding_digests(spark, read(spark, data_dir, "documents"), path)
