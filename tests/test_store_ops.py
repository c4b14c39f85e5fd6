"""Golden vectors for the keyed-store operators: sorted sets, sets, lists, counters, bytes,
bitmaps, sketches and geo."""

import math

import pytest
from pyspark.sql import functions as F
from cartwheel.functions.geo import cell_center, geo_cell, geohash, haversine_km
from cartwheel.operators import bitmaps, keyed, ranking, sequences, sets, sketches
from cartwheel.operators.geo import radius_join


def zset(spark, pairs, key="k"):
    return spark.createDataFrame([(key, m, float(s)) for m, s in pairs], "key string, member string, score double")


def members(df, col="member", order="pos"):
    return [r[col] for r in df.orderBy(order).collect()]


def test_range_by_rank(spark):
    z = zset(spark, [("a", 1), ("b", 2), ("c", 3), ("d", 4)])
    assert members(ranking.range_by_rank(z, 1, -2), order="rank") == ["b", "c"]
    assert members(ranking.range_by_rank(z, -5, 2), order="rank") == ["a", "b", "c"]
    assert ranking.range_by_rank(z, 0, -5).count() == 0


def test_member_rank(spark):
    z = zset(spark, [("x", 10), ("y", 20), ("z", 30)])
    got = {r.member: (r.rank, r.rev_rank) for r in ranking.member_rank(z).collect()}
    assert got == {"x": (0, 2), "y": (1, 1), "z": (2, 0)}


def test_range_by_score_and_counts(spark):
    z = zset(spark, [("a", -math.inf), ("b", 1), ("c", 2), ("d", 3), ("e", 4), ("f", 5), ("g", math.inf)])
    assert members(ranking.range_by_score(z, 0, 3)) == ["b", "c", "d"]
    assert members(ranking.range_by_score(z, 0, 3, True, True)) == ["b", "c"]
    assert members(ranking.range_by_score(z, 0, 10, offset=2, limit=3)) == ["d", "e", "f"]
    assert members(ranking.range_by_score(z, None, None)) == list("abcdefg")
    assert ranking.range_counts(z, 0, 3).collect()[0]["n_in_band"] == 3


def test_range_by_text(spark):
    words = "alpha bar cool down elephant foo great hill omega".split()
    z = zset(spark, [(w, 0) for w in words])
    assert members(ranking.range_by_text(z, "bar", "down")) == ["bar", "cool", "down"]
    assert members(ranking.range_by_text(z, "bar", "down", True, True)) == ["cool"]


def test_prune_ranges(spark):
    z = zset(spark, [("a", 1), ("b", 2), ("c", 3), ("d", 4), ("e", 5)])
    assert sorted(r.member for r in ranking.prune_range_by_score(z, 2, 4).collect()) == ["a", "e"]
    assert sorted(r.member for r in ranking.prune_range_by_rank(z, 1, 3).collect()) == ["a", "e"]


def _blend(spark, weights, mode, intersect=False):
    z = zset(spark, [("a", 1), ("b", 2), ("c", 3)], "A").unionByName(zset(spark, [("b", 1), ("c", 2), ("d", 3)], "B"))
    listed = sets.listing(spark, ["A", "B"], weights)
    out = sets.weighted_intersect(listed, 2, z, mode) if intersect else sets.weighted_union(listed, z, mode)
    return {r.member: r.score for r in out.collect()}


def test_weighted_union(spark):
    assert _blend(spark, None, "sum") == {"a": 1, "b": 3, "c": 5, "d": 3}
    assert _blend(spark, [2, 3], "sum") == {"a": 2, "b": 7, "c": 12, "d": 9}
    assert _blend(spark, None, "min") == {"a": 1, "b": 1, "c": 2, "d": 3}


def test_weighted_intersect(spark):
    assert _blend(spark, None, "sum", True) == {"b": 3, "c": 5}
    assert _blend(spark, [2, 3], "sum", True) == {"b": 7, "c": 12}
    z = zset(spark, [("x", math.inf)], "A").unionByName(zset(spark, [("x", -math.inf)], "B"))
    out = sets.weighted_intersect(sets.listing(spark, ["A", "B"], None), 2, z, "sum").collect()
    assert out[0].score == 0.0


def test_set_algebra(spark):
    m = spark.createDataFrame(
        [("A", "1"), ("A", "2"), ("B", "2"), ("B", "3"), ("C", "3")], "key string, member string"
    )
    assert sorted(r.member for r in sets.set_union(m, ["A", "B", "missing"]).collect()) == ["1", "2", "3"]
    assert [r.member for r in sets.set_intersect(m, ["A", "B", "A"]).collect()] == ["2"]
    assert sets.set_intersect(m, ["A", "missing"]).count() == 0
    assert [r.member for r in sets.set_difference(m, "A", ["B", "missing"]).collect()] == ["1"]


def test_sort_alpha(spark):
    ms = spark.createDataFrame([(v,) for v in ["2", "1", "3", "10"]], "member string")
    w = ms.select("member", F.col("member").alias("weight"))
    assert members(ranking.sort_by_lookup(ms, w, alpha=True)) == ["1", "10", "2", "3"]
    assert members(ranking.sort_by_lookup(ms, w)) == ["1", "2", "3", "10"]


def seq_df(spark, values, key="x"):
    return spark.createDataFrame([(key, i, v) for i, v in enumerate(values)], "key string, pos long, value string")


def test_build_sequence_head_pushes(spark):
    pushes = spark.createDataFrame(
        [("k", i, "LPUSH", v) for i, v in enumerate("2 1 4 3 5".split())], "key string, seq long, op string, value string"
    )
    assert members(sequences.build_sequence(pushes), "value") == "5 3 4 1 2".split()


def test_build_sequence_mixed_pushes_small_chunks(spark):
    ops = [("LPUSH", "a"), ("RPUSH", "b"), ("LPUSH", "c"), ("RPUSH", "d"), ("RPUSH", "e"), ("LPUSH", "f")]
    pushes = spark.createDataFrame(
        [("k", i * 3, op, v) for i, (op, v) in enumerate(ops)], "key string, seq long, op string, value string"
    )
    from cartwheel.operators import ordered

    old = ordered.DEFAULT_CHUNK
    try:
        ordered.DEFAULT_CHUNK = 4
        got = members(sequences.build_sequence(pushes), "value")
    finally:
        ordered.DEFAULT_CHUNK = old
    assert got == list("fcabde")


def test_running_total_chunks_agree(spark):
    from cartwheel.operators.ordered import running_total

    df = spark.createDataFrame([("k", s, float(s % 7)) for s in range(200)], "key string, seq long, amount double")
    a = running_total(df, ["key"], "seq", F.col("amount"), "v", chunk=1 << 20)
    b = running_total(df, ["key"], "seq", F.col("amount"), "v", chunk=16)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_slice_sequence(spark):
    s = seq_df(spark, ["x"] + [str(i) for i in range(1, 10)])
    assert members(sequences.slice_sequence(s, 1, -2), "value") == [str(i) for i in range(1, 9)]
    assert members(sequences.slice_sequence(s, -3, -1), "value") == ["7", "8", "9"]
    assert sequences.slice_sequence(s, 6, 2).count() == 0


def test_remove_occurrences(spark):
    s = seq_df(spark, "x foo bar foobar foobared zap bar test foo foo".split())
    t1 = spark.createDataFrame([("x", "bar")], "key string, target string")
    t2 = spark.createDataFrame([("x", "foo")], "key string, target string")
    out = sequences.remove_occurrences(sequences.remove_occurrences(s, t1, -1), t2, -2)
    assert members(out, "value") == "x foo bar foobar foobared zap test".split()


def test_take_from_end_and_insert(spark):
    s = seq_df(spark, list("abcde"))
    popped = {(r.popped, r.pos): r.value for r in sequences.take_from_end(s, 2).collect()}
    assert popped[(True, 0)] == "e" and popped[(True, 1)] == "d" and popped[(False, 2)] == "c"
    piv = spark.createDataFrame([("x", "b")], "key string, pivot string")
    assert members(sequences.insert_beside_first(s, piv, "M"), "value") == list("abMcde")
    assert members(sequences.insert_beside_first(s, piv, "M", after=False), "value") == list("aMbcde")


def test_upsert_modes(spark):
    table = spark.createDataFrame([], "key string, value string")
    updates = spark.createDataFrame([("k", "1", 1), ("k", "2", 2)], "key string, value string, seq long")
    assert [r.value for r in keyed.upsert(table, updates, ["key"], mode="nx").collect()] == ["1"]
    assert [r.value for r in keyed.upsert(table, updates, ["key"], mode="set").collect()] == ["2"]
    assert keyed.upsert(table, updates, ["key"], mode="xx").count() == 0


def test_rekey_rejects_chains(spark):
    with pytest.raises(ValueError):
        keyed.mapping_frame(spark, {"a": "b", "b": "c"})


def words(spark, rows):
    return spark.createDataFrame(rows, "word_idx long, word long, n_bytes long").withColumn("k", F.lit("k"))


def signed(v):
    return v - (1 << 64) if v >= 1 << 63 else v


def test_bitmap_count_and_first(spark):
    ab = words(spark, [(0, signed(0x6162 << 48), 2)])
    assert bitmaps.bitmap_count(ab, ["k"], 1, -1).collect()[0]["count"] == 3
    ff = words(spark, [(0, signed(0xFFF000 << 40), 3)])
    assert bitmaps.bitmap_first(ff, ["k"], 0).collect()[0].first_offset == 12
    assert bitmaps.bitmap_first(ff, ["k"], 1).collect()[0].first_offset == 0
    full = words(spark, [(0, -1, 8)])
    assert bitmaps.bitmap_first(full, ["k"], 0).collect()[0].first_offset == 64


def test_build_bitmap_layout(spark):
    df = spark.createDataFrame([("d", o) for o in (0, 9, 70)], "k string, o long")
    got = {r.word_idx: (r.word, r.n_bytes) for r in bitmaps.build_bitmap(df, ["k"], "o").collect()}
    assert got == {0: (signed((1 << 63) | (1 << 54)), 9), 1: (1 << 57, 9)}


def test_combine_bitmaps(spark):
    a = words(spark, [(0, signed(0x0102FFFF << 32), 4)])
    b = words(spark, [(0, signed(0x0102FF00 << 32), 3)])
    for op, exp in (("and", 0x0102FF00), ("or", 0x0102FFFF), ("xor", 0x000000FF)):
        w = bitmaps.combine_bitmaps(a, b, op).collect()[0].word
        assert w == signed(exp << 32)


def test_sketch_merge_small_sets(spark):
    df = spark.createDataFrame(
        [(d, v) for d, vs in (("1", "abc"), ("2", "bcd"), ("3", "cde")) for v in vs], "day string, v string"
    )
    sk = sketches.distinct_sketch(df, ["day"], "v").withColumn("all", F.lit(1))
    assert round(sketches.merge_sketches(sk, ["all"]).collect()[0].est) == 5


def test_sketch_dense_form_merges_within_bound(spark):
    n = 60000
    df = spark.range(n).select((F.col("id") % 3).cast("string").alias("g"), F.col("id").alias("v"))
    sk = sketches.distinct_sketch(df, ["g"], "v")
    sizes = [len(r.sketch) for r in sk.collect()]
    assert all(s <= 12289 for s in sizes) and max(sizes) == 12289
    est = sketches.merge_sketches(sk.withColumn("all", F.lit(1)), ["all"]).collect()[0].est
    assert abs(est - n) <= 0.05 * n


def test_geohash_and_distance(spark):
    df = spark.createDataFrame([(-5.6, 42.6, 13.361389, 38.115556, 15.087269, 37.502669)],
                               "lon double, lat double, a double, b double, c double, d double")
    clon, clat = cell_center(F.col("lon"), F.col("lat"))
    r = df.select(geohash(clon, clat).alias("h"), haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("km")).collect()[0]
    assert r.h == "ezs42e44yx0"
    assert 166.274 <= r.km <= 166.275


POINTS = [
    ("central park n/q/r", -73.9733487, 40.7648057, 1791875761332224, 0.7750),
    ("4545", -73.9564142, 40.7480973, 1791875796750882, 2.3651),
    ("union square", -73.9903085, 40.7362513, 1791875485187452, 2.7697),
    ("lic market", -73.9454966, 40.747533, 1791875804419201, None),
    ("q4", -73.9375699, 40.7498929, 1791875830079666, None),
    ("wtc one", -74.0131604, 40.7126674, 1791873972053020, None),
    ("jfk", -73.7858139, 40.6428986, 1791895905559723, None),
]


def test_geo_cells_and_radius_join(spark):
    pts = spark.createDataFrame([p[:3] for p in POINTS], "name string, s_lon double, s_lat double")
    cells = {r.name: r.c for r in pts.select("name", geo_cell(F.col("s_lon"), F.col("s_lat")).alias("c")).collect()}
    assert cells == {p[0]: p[3] for p in POINTS}
    # Stored points are measured from their cell centres; the search centre is used as given.
    slon, slat = cell_center(F.col("s_lon"), F.col("s_lat"))
    snapped = pts.select("name", slon.alias("s_lon"), slat.alias("s_lat"))
    centre = spark.createDataFrame([(1, -73.9798091, 40.7598464)], "id int, c_lon double, c_lat double")
    got = {r.name: round(r.distance_km, 4) for r in radius_join(centre, snapped, 3.0).collect()}
    assert got == {p[0]: p[4] for p in POINTS if p[4] is not None}


def test_radius_join_equals_brute_force_near_antimeridian_and_pole(spark):
    import random

    rng = random.Random(5)
    sites = [(i, rng.uniform(179.9, 180.0) * rng.choice([-1, 1]), rng.uniform(-1, 1)) for i in range(60)]
    sites += [(100 + i, rng.uniform(-180, 180), rng.uniform(84.9, 85.05)) for i in range(60)]
    centres = [(i, lon, lat) for i, lon, lat in sites[::3]]
    s = spark.createDataFrame(sites, "site_id int, s_lon double, s_lat double")
    c = spark.createDataFrame(centres, "cid int, c_lon double, c_lat double")
    got = {(r.cid, r.site_id) for r in radius_join(c, s, 20.0).collect()}
    brute = c.crossJoin(s).where(haversine_km(F.col("c_lon"), F.col("c_lat"), F.col("s_lon"), F.col("s_lat")) <= 20.0)
    assert got == {(r.cid, r.site_id) for r in brute.collect()}


def test_sample_members(spark):
    m = spark.createDataFrame([("a", str(i)) for i in range(50)] + [("b", "x")], "key string, member string")
    got = sets.sample_members(m, 10, 1).collect()
    assert sum(r.key == "a" for r in got) == 10 and sum(r.key == "b" for r in got) == 1
    assert len({r.member for r in got if r.key == "a"}) == 10
    assert sets.sample_members(m, -5, 1).where("key = 'b'").count() == 5
    assert sorted(map(tuple, sets.sample_members(m, 10, 1).collect())) == sorted(map(tuple, got))


def test_set_position_and_invert(spark):
    s = seq_df(spark, list("abc"))
    e = spark.createDataFrame([("x", -1, "Z")], "key string, index long, new_value string")
    assert members(sequences.set_position(s, e), "value") == ["a", "b", "Z"]
    bm = words(spark, [(0, signed(0x0F00 << 48), 2)])
    inv = bitmaps.invert_bitmap(bm, ["k"]).collect()[0]
    assert inv.word == signed(0xF0FF << 48)


KINDS = [f"i{b}" for b in range(1, 65)] + [f"u{b}" for b in range(1, 64)]
