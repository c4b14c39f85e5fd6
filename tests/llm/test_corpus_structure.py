"""Shards, conversation trees and source comparisons, against plain versions of each."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa

from cartwheel.llm import conversation_trie as trie
from cartwheel.llm import sharding, source_divergence

CLASHING = {"size": 1, "row": 2, "digest": "x", "shard": 3, "p": 4, "n": 5, "path": "y"}


def with_clashing_columns(df):
    from pyspark.sql import functions as F

    return df.withColumns({name: F.lit(value) for name, value in CLASHING.items()})


# --- shards ---------------------------------------------------------------------------------


def test_schedule_gives_the_largest_parcel_to_the_least_loaded_shard():
    rng = random.Random(4)
    sizes = [rng.choice([1, 1, 2, 3, 50, 400]) for _ in range(300)]
    loads, expected = [0] * 7, {}
    for i in sorted(range(300), key=lambda i: (-sizes[i], i)):
        shard = min(range(7), key=lambda s: (loads[s], s))
        expected[i] = shard
        loads[shard] += sizes[i]
    assert sharding.schedule(sizes, 7) == [expected[i] for i in range(300)]


def test_shards_keep_copies_together_and_sizes_equal(spark):
    rng = random.Random(5)
    texts = ["é" * rng.randint(0, 400) + str(i) for i in range(600)]
    rows = [(i, t) for i, t in enumerate(texts + ["copy"] * 300)] + [(5000, None), (5001, ""), (5002, "x" * 9000), (None, "copy"), (0, texts[0])]
    docs = with_clashing_columns(spark.createDataFrame(rows, "doc_id long, text string"))
    found = sharding.balanced_shards(spark, docs, 5).collect()
    assert len(found) == len(rows)
    shard_of, loads, slots = defaultdict(set), Counter(), defaultdict(list)
    text_of = dict(rows)
    for r in found:
        text = (text_of[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 8, zlib.crc32(text))
        shard_of[text].add(r.shard)
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in shard_of.values())
    assert max(loads.values()) - min(loads.values()) <= 100
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_group_beyond_a_fair_share_fills_a_shard_alone(spark):
    docs = spark.createDataFrame([(i, "same words") for i in range(500)] + [(1000 + i, str(i)) for i in range(50)], "doc_id long, text string")
    found = sharding.balanced_shards(spark, docs, 3).collect()
    assert len({r.shard for r in found if r.doc_id < 1000}) == 1
    assert len({r.shard for r in found}) == 3


def test_no_documents_no_shards(spark):
    assert sharding.balanced_shards(spark, spark.createDataFrame([], "doc_id long, text string")).collect() == []


# --- conversation trees ----------------------------------------------------------------------


def plain_tree(conversations):
    """Every node by its sequence, from whole lists of turns."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^ \t-\r]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return {
        (
            min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(m) if conversations[c] == node).encode()).hexdigest(),
        )
        for node, m in members.items()
    }


def test_conversation_trie_equals_a_plain_tree(spark):
    rng = random.Random(6)
    turns = [("user", "hello there you"), ("bot", "hello there you"), ("user", ""), ("", "a b c"), ("user", "one\x0btwo"), ("bot", "ü " * 500)]
    conversations = {c: tuple(rng.choices(turns, [9, 3, 2, 1, 1, 1], k=rng.randint(1, 7))) for c in range(400)}
    conversations |= {c: (turns[0], turns[1]) for c in range(400, 700)} | {700: (), 701: (), 702: (turns[0],) * 90}
    rows = [(c, i if i else None, r or None, t or None) for c, seq in conversations.items() for i, (r, t) in enumerate(seq)]
    rng.shuffle(rows)
    table = with_clashing_columns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    named = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in trie.conversation_trie(spark, table, named).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_tree(conversations)


def test_repeated_turns_and_an_empty_table(spark):
    schema = "conv_id long, turn int, role string, text string"
    found = trie.conversation_trie(spark, spark.createDataFrame([(3, 1, "u", "x"), (3, 1, "u", "x")], schema)).collect()
    assert sorted((r.depth, r.n_convs, r.n_leaves) for r in found) == [(0, 1, 1), (1, 1, 1), (2, 1, 1)]
    assert trie.conversation_trie(spark, spark.createDataFrame([], schema)).collect() == []


def test_double_array_holds_exactly_its_sequences():
    rng = random.Random(7)
    words = [bytes([i]) for i in range(40)]
    sequences = sorted({tuple(rng.choices(words, k=rng.randint(0, 5))) for _ in range(2000)})
    packed = trie.DoubleArrayTrie(sequences)
    prefixes = {s[:d] for s in sequences for d in range(len(s) + 1)}
    assert len(packed.order) == len(prefixes)
    assert len({packed.walk(p)[-1] for p in prefixes}) == len(prefixes)
    for _ in range(500):
        s = tuple(rng.choices([*words, b"?"], k=4))
        assert len(packed.walk(s)) - 1 == max(d for d in range(5) if s[:d] in prefixes)


# --- sources ---------------------------------------------------------------------------------


def plain_audit(rows):
    uses, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        terms = ["".join(c.lower() if c < "\x80" else c for c in t) for t in terms]
        uses[lang, source].update(terms)
        documents[lang].update(set(terms))
        groups.add((lang, source))
    out = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 30]
        sources = sorted(s for at, s in groups if at == lang)
        whole = sum((uses[lang, s] for s in sources), Counter())

        def p(counts, term):
            return 1 + 10**9 * (counts[term] + 5) // (sum(counts[t] for t in kept) + 5 * len(kept))

        for a in sources:
            pairs = [(-sum(abs(p(uses[lang, a], t) - p(uses[lang, b], t)) for t in kept), b.encode()) for b in sources if b != a]
            typical = [(p(whole, t) - p(uses[lang, a], t), t.encode()) for t in kept if uses[lang, a][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(i for i in typical if i[0] < 0)[:50])):
                out |= {(lang, a, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return out


def test_a_task_hands_on_its_counts_whenever_it_holds_many(monkeypatch):
    rows = [{"lang": "en", "source": rng, "text": t} for rng in "ab" for t in ("One two two", "two\tthree", "", "é é")]
    expected = {("en", s, t): n for s in "ab" for t, n in {"one": (1, 1), "two": (3, 2), "three": (1, 1), "é": (2, 1)}.items()}
    for held in (0, 2, 1000):
        monkeypatch.setattr(source_divergence, "HELD_TERMS", held)
        sums = defaultdict(lambda: (0, 0))
        for batch in source_divergence._counted(pa.RecordBatch.from_pylist(rows[i : i + 3]) for i in range(0, 8, 3)):
            for r in batch.to_pylist():
                n, documents = sums[r["lang"], r["source"], r["term"]]
                sums[r["lang"], r["source"], r["term"]] = n + r["n"], documents + r["documents"]
        assert sums == expected


def test_source_audit_equals_exact_counting(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "TERMS_PER_TASK", 20)
    rng = random.Random(8)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90)] + ["ÄRGER", "It's", "naïve", "İx", "a b", "x1y", "\U0001f600"]
    rows = [
        (rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "é", None]), " ".join(rng.choices(words, range(97, 0, -1), k=rng.randint(0, 60))))
        for _ in range(500)
    ]
    rows += [("en", "quiet", None), ("en", "quiet", "12 34"), ("few", "a", "rare words"), ("few", "b", ""), ("en", "s1", "long " * 5000)] + rows[:5]
    found = source_divergence.audit_sources(spark, with_clashing_columns(spark.createDataFrame(rows, "lang string, source string, text string")))
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_audit(rows)


def test_no_documents_no_sources(spark):
    assert source_divergence.audit_sources(spark, spark.createDataFrame([], "lang string, source string, text string")).collect() == []
