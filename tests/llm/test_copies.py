"""Exact and near copies against brute force, on small tables with odd rows."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cartwheel.llm.components import components
from cartwheel.llm.exact_copies import chunks, copy_groups, drop_exact_copies
from cartwheel.llm.key_filter import key_bits, possible
from cartwheel.llm.near_copies import drop_near_copies, near_copy_groups

SCHEMA = "doc_id long, text string, row string"


def made_up_documents():
    """Invented prose: copies with a few words changed, repeated rows, nulls, and a passage that many texts share."""
    rng = random.Random(5)
    words = [a + b for a in "ba ke li mo nu".split() for b in "da fe gi ho ju sk".split()]
    passage = " ".join(rng.choices(words, k=30))
    texts = [None, "", " \n", "one", "one two", "One TWO", "É b c d", "é b c d"]
    for _ in range(6):
        base = rng.choices(words, k=rng.randint(30, 90))
        for edits in (0, 0, 1, 1, 2, 4, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        texts.append(passage + " " + " ".join(rng.choices(words, k=20)))
    texts.append(" ".join(rng.choices(words, k=6000)))
    whole = rng.choices(words, k=150)
    texts += [" ".join(whole), " ".join(whole[:60])]  # linked only at a low similarity, by sets of very different size
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return rows + [(9, rows[9][1], "again"), (None, rows[10][1], None), (None, None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return made_up_documents()


def test_chunks_join_to_the_text(spark, documents):
    rows = spark.createDataFrame(documents, SCHEMA).select("text", chunks(F.col("text")).alias("c")).collect()
    assert all("".join(r.c) == (r.text or "") for r in rows)
    assert max(len(r.c) for r in rows) > 3


def test_exact_copies(spark, documents):
    docs = spark.createDataFrame(documents, SCHEMA)
    found = copy_groups(spark, docs).collect()
    groups = {}
    for i, text, _ in documents:
        groups.setdefault(text or "", []).append(-1 if i is None else i)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.keep_id, r.group_size) for r in found) == sorted(
        (i, max(ids), len(ids)) for ids in groups.values() for i in ids
    )
    assert sum(r.kept for r in found) == len(groups)
    kept = drop_exact_copies(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(groups)


@pytest.mark.parametrize("k, similarity", [(3, 0.9), (5, 0.8), (2, 0.5), (3, 0.3)])
def test_near_copies_match_brute_force(spark, documents, k, similarity):
    docs = spark.createDataFrame(documents, SCHEMA)
    sets, root = {}, {}
    for i, (doc_id, text, _) in enumerate(documents):
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j : j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
        root[i] = i
    for a, b in combinations(sets, 2):
        if sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) - 1e-9:
            old, new = root[b], root[a]
            root = {i: new if r == old else r for i, r in root.items()}
    expected = []
    for i, (doc_id, _, _) in enumerate(documents):
        ids = [documents[j][0] for j in sets if root[j] == root[i] and documents[j][0] is not None]
        expected.append((str(doc_id), len(sets[i]), min(ids) if ids else None))
    found = near_copy_groups(spark, docs, k, similarity).collect()
    assert sorted(map(str, expected)) == sorted(str((str(r.doc_id), r.n_shingles, r.component_id)) for r in found)


def test_one_of_each_near_copy_group_stays(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words), "a"), (2, " ".join(words[:-1]), "b"), (3, " ".join(reversed(words)), "c"), (4, None, "d")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name in ("_id", "_text_key", "_near", "_word", "bits", "class"):
        docs = docs.withColumn(name, F.lit(7))
    kept = drop_near_copies(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_key_filter_lets_every_listed_key_pass(spark):
    keys = [0, 5, -5, 2**62, -(2**63), 63, 64, None]
    docs = spark.createDataFrame([(k, i) for i, k in enumerate(keys + [1, 2, 3])], "key long, word int")
    listed = key_bits(spark.createDataFrame([(k,) for k in keys[:7]], "k long"))
    assert sorted(r.word for r in possible(docs, "key", listed).collect()) == list(range(7))
    assert sorted(r.word for r in possible(docs, "key", listed, inside=False).collect()) == [7, 8, 9, 10]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert copy_groups(spark, docs).count() == drop_exact_copies(spark, docs).count() == 0
    assert near_copy_groups(spark, docs).count() == drop_near_copies(spark, docs).count() == 0


def test_components(spark):
    edges = [(i + 1, i) for i in range(20)] + [(40, 30), (40, 50), (7, 7), (30, 40)]
    found = {r.node: r.root for r in components(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(21), 0) | dict.fromkeys((30, 40, 50), 30)
