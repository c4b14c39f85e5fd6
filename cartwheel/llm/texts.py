"""Shared helpers for text columns: readers, Arrow batches and vectorised word hashes.

Words are maximal runs of bytes other than ASCII white space, with A-Z lower-cased.  Hashing
works on the whole Arrow text buffer at once, so a task spends a few nanoseconds per byte and
no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Bytes of text handled at once inside a task; a longer text is handled alone.
SLICE_BYTES = 500_000
#: Rows that a function sees and returns at once, so that long texts do not pile up in a task.
BATCH_ROWS = 512
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | _U(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def limit_batches(spark: SparkSession) -> None:
    """Hand at most ``BATCH_ROWS`` rows to Python at once, also in the jobs that follow."""
    if int(spark.conf.get(ARROW_ROWS)) > BATCH_ROWS:
        spark.conf.set(ARROW_ROWS, BATCH_ROWS)


def map_batches(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply a function to Arrow batches of at most ``BATCH_ROWS`` rows; ``make`` builds it once per task.

    The session's Arrow batches shrink to that size too: Spark's default of 10,000 long texts
    would be held several times over, in the JVM and in Python.  At the end of a task Python
    gives back the memory that Arrow keeps for reuse, as idle workers live on.
    """
    limit_batches(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                yield step(batch.slice(start, BATCH_ROWS))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding at most ``limit`` bytes of text, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finalizer: spreads every input bit over the whole word."""
    x = x + _U((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_powers = _Powers()


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets between them; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = memoryview(data)[offsets[0] : offsets[-1]].tobytes() if data is not None else b""
    return raw, offsets - offsets[0]


def word_hashes(texts: pa.Array, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the offsets of each text's words.

    ``separators`` says for each byte value whether it divides words.
    """
    raw, offsets = text_bytes(texts)
    codes = np.frombuffer(raw.lower(), np.uint8)
    if not len(codes):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = ~separators[codes]
    first = np.zeros(len(codes) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    stops = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    up, down = _powers.upto(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[codes] * up[: len(codes)], out=sums[1:])
    words = mix((sums[stops] - sums[starts]) * down[starts], 1)
    return words, np.searchsorted(starts, offsets)


def word_grams(words: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``k``-word runs of each text, and their offsets.

    A text with fewer words, but at least one, has one run: all of its words.
    """
    counts = np.diff(bounds)
    runs = np.maximum(counts - k + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(runs)])
    result = np.empty(out[-1], np.uint64)
    grams = words
    for size in range(1, k + 1):
        if size > 1:
            grams = mix(grams[:-1] * _U(3) + words[size - 1 :], size)
        if size < k:
            short = np.flatnonzero(counts == size)
            result[out[:-1][short]] = grams[bounds[:-1][short]]
    long = np.flatnonzero(counts >= k)
    if len(long):
        at = np.repeat(bounds[:-1][long] - np.concatenate([[0], np.cumsum(runs[long])[:-1]]), runs[long])
        at += np.arange(len(at))
        to = np.repeat(out[:-1][long] - np.concatenate([[0], np.cumsum(runs[long])[:-1]]), runs[long])
        to += np.arange(len(to))
        result[to] = grams[at]
    return result, out
