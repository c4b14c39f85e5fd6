"""Personal data: fixed patterns, and a character-level bidirectional LSTM with CRF transitions.

The patterns find e-mail addresses, IP addresses, card and phone numbers over the whole text.  Their
spans in a bounded sample of texts are the labelled data on which the network is trained, each also
in a rewritten form that no pattern knows, such as ``name at host dot org`` for an address.
So the network finds further spans, and adds those that touch no pattern's span.

It reads windows of ``WINDOW`` characters that start every half window.  Every kind has a digit, an
``@`` or a written-out ``at``, so windows without any of these are left out.  Where two windows
overlap, the tag of a character comes from the one in which it stands further from the edge;
spans are then read off the joined tags, across windows.

Null and empty texts have no spans.  Positions are code points.  Without labelled spans only the
patterns work.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.texts import map_batches, read

KINDS = ("email", "ip", "card", "phone")
WINDOW = 64
HIDDEN = 16
STEPS = 160
BATCH = 64
#: Texts that give labelled spans at most, the first in the order of a hash of doc_id.
TRAIN_ROWS = 1000
#: Windows decoded together.
TOGETHER = 1024
#: Mean probability from which on a span of the network counts.
SURE = 0.9

_ALPHABET = {c: i for i, c in enumerate("\0 0aA@.-+()_%:,;/=\"'|[]<>#&*$\n", 1)}
_TRIGGER = re.compile(r"[0-9@]|\b[aA][tT]\b")
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind, then start."""
    wanted = [k for k in KINDS if {"email": "@", "phone": "+"}.get(k, "") in text]
    return [(k, m.start(), m.end()) for k in wanted for m in _PATTERNS[k].finditer(text) if _valid(k, m[0])]


def _codes(text: str) -> np.ndarray:
    """Character classes: digits, small and capital letters are one class each, rare signs are 0."""
    return np.array([_ALPHABET.get("0" if "0" <= c <= "9" else "a" if c.islower() else "A" if c.isupper() else c, 0) for c in text], np.int64)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Bidirectional LSTM over character classes, with a linear-chain CRF over the tags: 0 for none, then the kinds."""

    def __init__(self, seed: int = 1) -> None:
        random = np.random.default_rng(seed)
        tags, inputs = len(KINDS) + 1, len(_ALPHABET) + 1
        self.p = {"out": random.normal(0, 0.2, (2 * HIDDEN, tags)), "bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
        for way in "fb":
            self.p["in" + way] = random.normal(0, 0.3, (inputs, 4 * HIDDEN))
            self.p["in" + way][:, HIDDEN : 2 * HIDDEN] += 1  # remember at first
            self.p["re" + way] = random.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))

    def _lstm(self, codes: np.ndarray, way: str):
        """Hidden states by step; gates are input, forget, output and candidate."""
        n, width = codes.shape
        h, c, kept = np.zeros((n, HIDDEN)), np.zeros((n, HIDDEN)), []
        out = np.empty((n, width, HIDDEN))
        for t in range(width) if way == "f" else range(width - 1, -1, -1):
            z = self.p["in" + way][codes[:, t]] + h @ self.p["re" + way]
            gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            i, f, o = np.split(gates, 3, axis=1)
            before, h_before = c, h
            c = f * c + i * new
            h = o * np.tanh(c)
            out[:, t] = h
            kept.append((t, i, f, o, new, before, c, h_before))
        return out, kept

    def _lstm_back(self, codes: np.ndarray, way: str, kept: list, out_grad: np.ndarray, grads: dict) -> None:
        d_h = d_c = np.zeros((len(codes), HIDDEN))
        for t, i, f, o, new, before, c, h_before in reversed(kept):
            d_h = d_h + out_grad[:, t]
            tanh = np.tanh(c)
            d_c = d_c + d_h * o * (1 - tanh**2)
            z = np.hstack([d_c * new * i * (1 - i), d_c * before * f * (1 - f), d_h * tanh * o * (1 - o), d_c * i * (1 - new**2)])
            np.add.at(grads["in" + way], codes[:, t], z)
            grads["re" + way] += h_before.T @ z
            d_h, d_c = z @ self.p["re" + way].T, d_c * f

    def _marginals(self, scores: np.ndarray):
        """Log forward and backward sums of the chain, and the log of its total."""
        n, width, tags = scores.shape
        before, after = np.empty(scores.shape), np.zeros(scores.shape)
        before[:, 0] = scores[:, 0]
        for t in range(1, width):
            before[:, t] = scores[:, t] + _logsum(before[:, t - 1, :, None] + self.p["moves"], 1)
        for t in range(width - 2, -1, -1):
            after[:, t] = _logsum(self.p["moves"] + (scores[:, t + 1] + after[:, t + 1])[:, None, :], 2)
        return before, after, _logsum(before[:, -1], 1)

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of the tags, and its gradients."""
        (f, kept_f), (b, kept_b) = self._lstm(codes, "f"), self._lstm(codes, "b")
        hidden = np.concatenate([f, b], axis=2)
        scores = hidden @ self.p["out"] + self.p["bias"]
        before, after, total = self._marginals(scores)
        n, width, k = scores.shape
        truth = np.eye(k)[tags]
        grads = {name: np.zeros_like(v) for name, v in self.p.items()}
        d_scores = (np.exp(before + after - total[:, None, None]) - truth) / n
        pairs = before[:, :-1, :, None] + self.p["moves"] + (scores[:, 1:] + after[:, 1:])[:, :, None, :] - total[:, None, None, None]
        grads["moves"] = (np.exp(pairs).sum(axis=(0, 1)) - np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])) / n
        grads["out"] = np.einsum("nth,ntk->hk", hidden, d_scores)
        grads["bias"] = d_scores.sum(axis=(0, 1))
        d_hidden = d_scores @ self.p["out"].T
        self._lstm_back(codes, "f", kept_f, d_hidden[:, :, :HIDDEN], grads)
        self._lstm_back(codes, "b", kept_b, d_hidden[:, :, HIDDEN:], grads)
        path = (scores * truth).sum(axis=(1, 2)) + self.p["moves"][tags[:, :-1], tags[:, 1:]].sum(axis=1)
        return float((total - path).mean()), grads

    def train(self, codes: np.ndarray, tags: np.ndarray, steps: int = STEPS, seed: int = 2) -> "Tagger":
        """Adam on random batches."""
        random = np.random.default_rng(seed)
        first, second = ({n: np.zeros_like(v) for n, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = random.integers(0, len(codes), BATCH)
            _, grads = self.gradients(codes[rows], tags[rows])
            for name, g in grads.items():
                first[name] = 0.9 * first[name] + 0.1 * g
                second[name] = 0.99 * second[name] + 0.01 * g**2
                self.p[name] -= 0.02 * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
        return self

    def decode(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tags of each window (Viterbi), and the probability of each of them."""
        hidden = np.concatenate([self._lstm(codes, "f")[0], self._lstm(codes, "b")[0]], axis=2)
        scores = hidden @ self.p["out"] + self.p["bias"]
        before, after, total = self._marginals(scores)
        n, width, _ = scores.shape
        best, back = scores[:, 0], []
        for t in range(1, width):
            options = best[:, :, None] + self.p["moves"]
            back.append(options.argmax(axis=1))
            best = options.max(axis=1) + scores[:, t]
        tags = np.empty((n, width), np.int64)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(width - 1, 0, -1):
            tags[:, t - 1] = back[t - 1][np.arange(n), tags[:, t]]
        sure = np.exp(before + after - total[:, None, None])
        return tags, np.take_along_axis(sure, tags[:, :, None], 2)[:, :, 0]


def rewritten(kind: str, found: str, way: int) -> str:
    """A labelled span in a form that the patterns miss; ``way`` picks one."""
    if kind == "email":
        at, dot = ((" at ", " dot "), (" (at) ", "."), ("[at]", "[dot]"))[way % 3]
        return found.replace("@", at).replace(".", dot)
    if kind == "phone":
        return (found[1:], "00" + found[1:], found.lstrip("+0123456789 ") or found)[way % 3]
    return found


def training_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Windows around labelled spans as found and rewritten, and one of other text for each."""
    random = np.random.default_rng(3)
    codes, tags = [], []

    def add(text: str, labels: np.ndarray, middle: int) -> None:
        start = max(0, middle - int(random.integers(8, WINDOW - 8)))
        row, label = _codes(text[start : start + WINDOW]), labels[start : start + WINDOW]
        codes.append(np.pad(row, (0, WINDOW - len(row)), constant_values=_ALPHABET["\0"]))
        tags.append(np.pad(label, (0, WINDOW - len(label))))

    for text in texts:
        spans = pattern_spans(text)
        for kind, start, end in spans:
            near = [s for s in spans if s[1] < end + WINDOW and s[2] > start - WINDOW]
            left = max(0, start - 2 * WINDOW)
            part = text[left : end + 2 * WINDOW]
            labels = np.zeros(len(part), np.int64)
            for other, a, b in near:
                labels[max(0, a - left) : max(0, b - left)] = KINDS.index(other) + 1
            add(part, labels, (start + end) // 2 - left)
            new = rewritten(kind, text[start:end], int(random.integers(3)))
            a, b = start - left, end - left
            label = np.full(len(new), KINDS.index(kind) + 1)
            add(part[:a] + new + part[b:], np.concatenate([labels[:a], label, labels[b:]]), a + len(new) // 2)
        if spans and len(text) > WINDOW:
            labels = np.zeros(len(text), np.int64)
            for kind, a, b in spans:
                labels[a:b] = KINDS.index(kind) + 1
            for middle in [int(random.integers(len(text))), *[m.start() for m in _TRIGGER.finditer(text)][:: max(1, len(text) // 500)]]:
                add(text, labels, middle)
    return np.array(codes).reshape(-1, WINDOW), np.array(tags).reshape(-1, WINDOW)


@dataclass
class PersonalDataFinder:
    tagger: Tagger | None

    def _windows(self, text: str) -> list[int]:
        half = WINDOW // 2
        return sorted({max(0, k * half) for m in _TRIGGER.finditer(text) for k in (m.start() // half - 1, m.start() // half)})

    def find(self, texts: list[str | None]) -> list[list[tuple[str, int, int]]]:
        """The spans of each text that the patterns or the network find, by kind and start."""
        texts = [t or "" for t in texts]
        found = [pattern_spans(t) for t in texts]
        if self.tagger is None:
            return found
        places = ((row, start) for row, text in enumerate(texts) for start in self._windows(text))
        joined: dict[int, dict[int, tuple[int, int, float]]] = {}
        block: list[tuple[int, int]] = []

        def flush() -> None:
            codes = [_codes(texts[row][start : start + WINDOW]) for row, start in block]
            padded = np.array([np.pad(c, (0, WINDOW - len(c)), constant_values=_ALPHABET["\0"]) for c in codes])
            distinct, which = np.unique(padded, axis=0, return_inverse=True)
            tags, sure = self.tagger.decode(distinct)
            for (row, start), c, k in zip(block, codes, which.ravel()):
                mine = joined.setdefault(row, {})
                for i in np.flatnonzero(tags[k, : len(c)] >= 0):
                    inside = min(int(i), WINDOW - 1 - int(i))
                    if start + i not in mine or mine[start + i][0] < inside:
                        mine[int(start + i)] = (inside, int(tags[k, i]), float(sure[k, i]))
            block.clear()

        for place in places:
            block.append(place)
            if len(block) == TOGETHER:
                flush()
        if block:
            flush()
        for row, tags in joined.items():
            found[row] = sorted(found[row] + self._added(texts[row], tags, found[row]), key=lambda s: (KINDS.index(s[0]), s[1]))
        return found

    @staticmethod
    def _added(text: str, tags: dict[int, tuple[int, int, float]], known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """Runs of one tag that are sure, well formed and apart from known spans."""
        added, run = [], []
        for at in [*sorted(tags), len(text) + 2]:
            tag = tags[at][1] if at in tags else 0
            if run and (at != run[-1] + 1 or tag != tags[run[0]][1]):
                kind, start, end = KINDS[tags[run[0]][1] - 1], run[0], run[-1] + 1
                while start < end and text[start].isspace():
                    start += 1
                while end > start and text[end - 1].isspace():
                    end -= 1
                sure = float(np.mean([tags[i][2] for i in run]))
                part = text[start:end]
                if sure >= SURE and PersonalDataFinder._plausible(kind, part) and not any(a < end and start < b for _, a, b in known):
                    added.append((kind, start, end))
                run = []
            if tag:
                run.append(at)
        return added

    @staticmethod
    def _plausible(kind: str, part: str) -> bool:
        digits = sum(c.isdigit() for c in part)
        if kind == "email":
            return bool(re.search(r"\w.*(@|\bat\b).*(\.|\bdot\b).*\w", part, re.IGNORECASE | re.DOTALL))
        return kind == "phone" and 8 <= digits <= 15 or kind != "phone" and _valid(kind, part) and bool(_PATTERNS[kind].fullmatch(part))


def train_finder(docs: DataFrame) -> PersonalDataFinder:
    some = docs.where(F.col("text").rlike(r"@|\+[0-9]|[0-9]\.[0-9]|[0-9]{4}")).select("text", F.xxhash64("doc_id", "text").alias("place"))
    # hashes first, so that tasks send no texts that are not used
    last = some.select("place").orderBy("place").limit(TRAIN_ROWS).agg(F.max("place")).first()[0]
    rows = some.where(F.col("place") <= F.lit(last)).orderBy("place").limit(TRAIN_ROWS).toPandas()
    codes, tags = training_windows(rows.text.tolist())
    return PersonalDataFinder(Tagger().train(codes, tags) if len(codes) else None)


def find_personal_data(docs: DataFrame, finder: PersonalDataFinder) -> DataFrame:
    """doc_id and an array of (kind, start, end, pattern) for every row; pattern says which of the two found it."""

    def make():
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())])

        def step(batch):
            texts = batch.column("text").to_pylist()
            found = []
            for text, spans in zip(texts, finder.find(texts)):
                base = set(pattern_spans(text or ""))
                found.append([{"kind": k, "start": a, "end": b, "pattern": (k, a, b) in base} for k, a, b in spans])
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "found"])

        return step

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), make,
        "doc_id long, found array<struct<kind: string, start: long, end: long, pattern: boolean>>",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by kind of every document's personal data, the positions, and a digest of what the patterns found."""
    docs = read(spark, data_dir, "documents")
    found = find_personal_data(docs, train_finder(docs))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    base = F.filter("found", lambda s: s.pattern)

    def count(kind):
        return F.size(F.filter(base, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
