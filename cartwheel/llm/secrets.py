"""Secret scan: Aho-Corasick prefilter, anchored patterns near its hits, then embedded checksums.

One pass of the automaton finds where a secret may begin: key names such as ``token``, key
prefixes, and any four hexadecimal digits.  Only there is a pattern tried.  Access tokens that
carry a checksum count only if it is right, so random text of the same shape is no finding.

Spans are those of whole matches, in code points.  Null and empty texts have none.
"""

from __future__ import annotations

import re
import zlib
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.texts import map_batches, read

#: Kinds in the order of equal starts: pattern, and length of its group 1 from which on it counts.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
    "checked": (r"((?:gh[pousr]|npm)_[A-Za-z0-9]{36})(?![A-Za-z0-9])", 40),
}
KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "hex": ["".join(p) for p in product("0123456789abcdef", repeat=4)],
    "checked": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"],
}
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def has_valid_checksum(token: str) -> bool:
    """Whether the last six characters are the CRC-32 of the thirty before them, in base 62."""
    value, digits = zlib.crc32(token[-36:-6].encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits == token[-6:]


class SecretScanner:
    def __init__(self) -> None:
        self.patterns = {kind: (re.compile(p, re.ASCII), least) for kind, (p, least) in PATTERNS.items()}
        self.automaton = ahocorasick.Automaton()
        for kind, words in KEYWORDS.items():
            for word in words:
                self.automaton.add_word(word, (kind, len(word)))
        self.automaton.make_automaton()

    def scan(self, text: str | None) -> list[tuple[str, int, int]]:
        """(kind, start, end) of every secret by start, then kind."""
        if not text:
            return []
        lower = text.encode().lower().decode()  # A-Z only, so positions stay
        done = dict.fromkeys(self.patterns, 0)
        found = []
        for last, (kind, size) in self.automaton.iter(lower):
            start = last - size + 1
            if start < done[kind]:
                continue
            pattern, least = self.patterns[kind]
            match = pattern.match(text, start)
            if match:
                done[kind] = match.end()
                if len(match[1]) >= least and (kind != "checked" or has_valid_checksum(match[1])):
                    found.append((kind, start, match.end()))
        order = list(PATTERNS)
        return sorted(found, key=lambda s: (s[1], order.index(s[0])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and an array of (kind, start, end) for every row."""

    def make():
        scanner = SecretScanner()
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

        def step(batch):
            found = [[dict(zip(("kind", "start", "end"), s)) for s in scanner.scan(t.as_py())] for t in batch.column("text")]
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "secrets"])

        return step

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>"
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by kind of every document's secrets, their positions, and a digest of those without checksum."""
    found = find_secrets(read(spark, data_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s.kind != "checked")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
    )
