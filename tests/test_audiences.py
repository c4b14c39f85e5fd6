"""Audience bitmaps that change, are read and searched; set similarity; sorts over many tasks."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from cartwheel.operators import bitmaps, ranking, sets
from cartwheel.plans import audiences


def model(writes):
    """Per key its bits as a dict, and its length in bytes."""
    bits = {}
    for key, offset, on, _ in sorted(writes, key=lambda w: w[3]):
        bits.setdefault(key, {})[offset] = on
    return {k: ({o for o, on in b.items() if on}, max(b) // 8 + 1) for k, b in bits.items()}


def made_up_writes():
    rng = random.Random(2)
    writes = [(k, rng.choice([rng.randrange(200), rng.randrange(9000)]), rng.random() < 0.7, s) for s, k in enumerate("abc" * 300)]
    writes += [("full", o, True, 5000 + o) for o in range(64 * 5)] + [("full", 64 * 7, True, 9000), ("off", 77, True, 9001), ("off", 77, False, 9002)]
    return writes + [("far", o, True, 9100 + i) for i, o in enumerate((0, 4_294_967_295, 2**31))]


def bitmap(spark, writes):
    return bitmaps.written_bitmap(spark.createDataFrame(writes, "key string, offset long, on boolean, seq long"), ["key"], "offset", "on")


def test_bits_are_set_cleared_and_read(spark, tmp_path):
    writes = made_up_writes()
    expected = model(writes)
    words = bitmap(spark, writes)
    held = {(r.key, r.offset) for r in bitmaps.set_offsets(words, ["key"]).collect()}
    assert held == {(k, o) for k, (on, _) in expected.items() for o in on}
    assert {r.key: r.n_bytes for r in words.collect()} == {k: n for k, (_, n) in expected.items()}
    words.where("word != 0").write.parquet(str(tmp_path / "bits"))
    asked = [(k, o, i) for i, (k, o) in enumerate([("a", o) for o in range(300)] + [("none", 3), ("off", 77), ("off", 10**6), ("far", 4_294_967_295)])]
    found = audiences.read_audience_bits(spark, str(tmp_path / "bits"), spark.createDataFrame(asked, "key string, offset long, id int")).collect()
    assert {(r.id, r.bit) for r in found} == {(i, int(o in expected.get(k, (set(), 0))[0])) for k, o, i in asked}


def test_search_within_bytes_matches_a_plain_scan(spark, monkeypatch):
    writes = [w for w in made_up_writes() if w[0] != "far"]
    words = bitmap(spark, writes).cache()
    for block in (2, 4096):
        monkeypatch.setattr(bitmaps, "GAP_BLOCK", block)
        for start, end in ((0, -1), (-128, -1), (3, 3), (5, 39), (-3, -2), (-5000, -4000), (40, 41), (9, 4), (10**6, -1), (-1, 0)):
            expected = {}
            for key, (on, n) in model(writes).items():
                lo, hi = (max(x + n if x < 0 else x, 0) for x in (start, end))
                offsets = range(lo * 8, min(hi, n - 1) * 8 + 8)
                expected[key] = (next((o for o in offsets if o in on), -1), next((o for o in offsets if o not in on), -1))
            assert {r.key: (r.first_set, r.first_clear) for r in bitmaps.first_in_range(words, ["key"], start, end).collect()} == expected


def test_search_of_the_longest_bitmap(spark):
    words = bitmap(spark, [w for w in made_up_writes() if w[0] == "far"])
    assert tuple(bitmaps.first_in_range(words, ["key"], 0, -1).first()) == ("far", 0, 1)
    assert tuple(bitmaps.first_in_range(words, ["key"], 1, -1).first()) == ("far", 2**31, 8)


def test_similar_keys_match_brute_force_with_a_member_of_very_many_sets(spark, monkeypatch):
    monkeypatch.setattr(sets, "MEMBER_KEYS", 7)
    rng = random.Random(3)
    of = {k: {0} | {rng.randrange(1, 40) for _ in range(rng.randrange(6))} for k in range(60)} | {99: {100}}
    found = sets.similar_keys(spark.createDataFrame([(k, m) for k, ms in of.items() for m in ms], "key long, member long"), "key", "member")
    expected = {(a, b, len(of[a] & of[b]), len(of[a] & of[b]) / len(of[a] | of[b])) for a, b in combinations(of, 2) if of[a] & of[b]}
    assert {tuple(r) for r in found.collect()} == expected


def test_a_large_key_is_sorted_by_many_tasks(spark):
    rng = random.Random(4)
    rows = [("big", str(i), float(rng.randrange(50))) for i in range(3000)] + [("small", "x", 1.0)]
    ranked = ranking.member_rank(spark.createDataFrame(rows, "key string, member string, score double").repartition(4))
    expected = {m: i for i, (_, m) in enumerate(sorted((s, m) for k, m, s in rows if k == "big"))}
    assert {r.member: (r["rank"], r.rev_rank) for r in ranked.where("key = 'big'").collect()} == {m: (i, 2999 - i) for m, i in expected.items()}
    assert ranked.where("key = 'big'").select(F.count_distinct("score")).first()[0] == 50


def test_unlimited_sort_by_lookup(spark):
    members = spark.createDataFrame([(str(i),) for i in range(200)], "member string")
    weights = spark.createDataFrame([(str(i), i % 7) for i in range(150)], "member string, weight int")
    found = ranking.sort_by_lookup(members, weights, descending=True, offset=5, limit=-1)
    order = sorted(range(200), key=lambda i: (-(i % 7 if i < 150 else 0), str(i)))[5:]
    assert [r.member for r in found.orderBy("pos").collect()] == [str(i) for i in order]
    assert sorted(r.pos for r in found.collect()) == list(range(195))
