"""Jobs over the keyed-store write log: replay every key family into tables and query them.

Families: ``score:{user}:{merchant}`` (conditional sets with deadlines), ``aud:{name}`` sets,
``top:cat:{cat}`` leaderboards, ``clicks:`` / ``gmv:`` counters, ``recent:{user}`` lists,
``prof:{user}`` hashes and ``note:{user}`` appended texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.glob import glob_match
from cartwheel.functions.binary import patch_bytes, slice_bytes
from cartwheel.operators import counters, keyed, ranking, replay, sequences, sets
from cartwheel.plans.common import store_and_reload, table


def _kv(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "kv_writes")


# ---------------------------------------------------------------- score keys

def score_state(kv: DataFrame) -> DataFrame:
    """Final ``(key, value, expires_at)`` of every score key present after its last write."""
    rows = replay.replay_score_writes(replay.score_writes(kv), ("final",))
    return rows.where(F.col("state") == "present").select("key", "value", "expires_at")


def score_store_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay score writes into the store's final state and store it."""
    return store_and_reload(spark, score_state(_kv(spark, data_dir)), "score_store_state", out_dir)


def as_of_time(kv: DataFrame, as_of) -> Column:
    if as_of is None:
        return kv.agg(F.max("ts")).scalar()
    return F.lit(as_of).cast("timestamp")


def live_scores_at(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Score keys alive at ``as_of`` (default: the latest write time) with their time left."""
    kv = _kv(spark, data_dir)
    live = keyed.live_at(score_state(kv), as_of_time(kv, as_of))
    return live.select("key", "value", "ttl_ms", "ttl_s")


def score_previous_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every effective set of a score key, the value it replaced."""
    rows = replay.replay_score_writes(replay.score_writes(_kv(spark, data_dir)), ("prev",))
    return rows.select("seq", "key", "value", "previous_value")


def keyspace_events(kv: DataFrame) -> DataFrame:
    rows = replay.replay_score_writes(replay.score_writes(kv), ("event",))
    return rows.select("seq", "key", "event")


def score_key(user: Column, merchant: Column) -> Column:
    return F.concat(F.lit("score:"), user.cast("string"), F.lit(":"), merchant.cast("string"))


def lookup_scores(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The live stored score of every test pair row (repeats kept), or null."""
    kv = _kv(spark, data_dir)
    live = keyed.live_at(score_state(kv), as_of_time(kv, as_of)).select("key", F.col("value").alias("score"))
    pairs = table(spark, data_dir, "test_pairs").withColumn("key", score_key(F.col("user_id"), F.col("merchant_id")))
    return keyed.lookup(pairs, live, ["key"]).select("user_id", "merchant_id", "score")


def remove_lapsed_scores(spark: SparkSession, data_dir: str, audience: str = "aud:lapsed") -> DataFrame:
    """Score keys left after deleting those of users in the lapsed audience."""
    kv = _kv(spark, data_dir)
    state = score_state(kv)
    lapsed = audience_set(kv).where(F.col("key") == audience).select(F.col("member").alias("_user"))
    user = F.regexp_extract(F.col("key"), r"^score:([^:]*):[^:]*$", 1)
    tagged = state.withColumn(
        "_user", F.when(F.col("key").rlike(r"^score:[^:]*:[^:]*$"), user)
    )
    kept = tagged.join(lapsed, "_user", "left_anti")
    return kept.select("key", "value", "expires_at")


# ---------------------------------------------------------------- audiences (sets)

def audience_set(kv: DataFrame) -> DataFrame:
    return sets.set_members(keyed.writes_of(kv, ["SADD", "SREM"], "aud:"))


def audience_members(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final members of every audience after all adds and removals; stored."""
    return store_and_reload(spark, audience_set(_kv(spark, data_dir)), "audience_members", out_dir)


def audience_union(spark: SparkSession, data_dir: str, keys: Sequence[str] = ("aud:new_buyers", "aud:vip", "aud:missing")) -> DataFrame:
    """Members of any listed audience, stored as a new audience."""
    out = sets.set_union(audience_set(_kv(spark, data_dir)), keys)
    return store_and_reload(spark, out, "audience_union")


def audience_overlap(spark: SparkSession, data_dir: str, keys: Sequence[str] = ("aud:new_buyers", "aud:vip")) -> DataFrame:
    """Members present in every listed audience, stored as a new audience."""
    out = sets.set_intersect(audience_set(_kv(spark, data_dir)), keys)
    return store_and_reload(spark, out, "audience_overlap")


def audience_difference(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("aud:new_buyers", "aud:lapsed", "aud:vip")
) -> DataFrame:
    """Members of the first audience in none of the others, stored as a new audience."""
    out = sets.set_difference(audience_set(_kv(spark, data_dir)), keys[0], keys[1:])
    return store_and_reload(spark, out, "audience_difference")


def audience_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each test pair row, the sorted audiences its user belongs to."""
    members = audience_set(_kv(spark, data_dir))
    per_user = members.groupBy(F.col("member").alias("_user")).agg(F.array_sort(F.collect_set("key")).alias("_aud"))
    pairs = table(spark, data_dir, "test_pairs").withColumn("_user", F.col("user_id").cast("string"))
    joined = pairs.join(per_user, "_user", "left")
    aud = F.coalesce(F.col("_aud"), F.array().cast("array<string>"))
    return joined.select("user_id", "merchant_id", aud.alias("audiences"), F.size(aud).alias("n_audiences"))


def sample_audience_members(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 11) -> DataFrame:
    """Up to ``n`` distinct random members per audience (or ``|n|`` with replacement if negative)."""
    return sets.sample_members(audience_set(_kv(spark, data_dir)), n, seed)


def merge_audience_keys(
    spark: SparkSession,
    data_dir: str,
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Move members of misspelt audience keys into their targets and merge them."""
    mapping = mapping or {"aud:Sale_Day": "aud:sale_day", "aud:cart ": "aud:cart"}
    m = keyed.mapping_frame(spark, mapping)
    return keyed.rekey(audience_set(_kv(spark, data_dir)), m, "key", "merge")


def merchant_buyer_audiences(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One audience per merchant of the distinct users who bought there; stored."""
    from cartwheel.sources.tables import load_user_log

    log = load_user_log(spark, data_dir)
    out = log.where(F.col("action_type") == 2).select("merchant_id", "user_id").distinct()
    return store_and_reload(spark, out, "merchant_buyer_audiences", out_dir)


# ---------------------------------------------------------------- leaderboards (sorted sets)

def leaderboard(kv: DataFrame) -> DataFrame:
    """Final ``(key, member, score)``: the last ZADD's score plus every later ZINCRBY."""
    writes = keyed.distinct_writes(keyed.writes_of(kv, ["ZADD", "ZINCRBY"], "top:cat:"))
    writes = writes.select("key", F.col("field").alias("member"), "seq", "op", "amount")
    sets_ = (
        writes.where(F.col("op") == "ZADD")
        .groupBy("key", "member")
        .agg(F.max("seq").alias("_set_seq"), F.max_by("amount", "seq").alias("_set"))
    )
    incr = writes.where(F.col("op") == "ZINCRBY").join(sets_.select("key", "member", "_set_seq"), ["key", "member"], "left")
    incr = incr.where(F.col("_set_seq").isNull() | (F.col("seq") > F.col("_set_seq")))
    incr_tot = incr.groupBy("key", "member").agg(F.sum("amount").alias("_inc"))
    both = sets_.join(incr_tot, ["key", "member"], "full")
    score = F.coalesce(F.col("_set"), F.lit(0.0)) + F.coalesce(F.col("_inc"), F.lit(0.0))
    return both.select("key", "member", score.alias("score"))


def category_leaderboards(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final merchant scores on every category leaderboard; stored."""
    return store_and_reload(spark, leaderboard(_kv(spark, data_dir)), "category_leaderboards", out_dir)


def merchant_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based rank from the bottom and from the top of every member on every leaderboard."""
    ranked = ranking.member_rank(leaderboard(_kv(spark, data_dir)))
    return ranked.select("key", "member", "score", "rank", "rev_rank")


def top_merchants_per_category(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` members of every leaderboard, highest score first."""
    zset = leaderboard(_kv(spark, data_dir))
    ranked = ranking.top_n_per_key(zset, ["key"], [F.col("score").desc(), F.col("member").desc()], k)
    return ranked.select("key", "pos", "member", "score")


def merchants_in_score_band(
    spark: SparkSession,
    data_dir: str,
    lo: float | None = 40.0,
    hi: float | None = 60.0,
    lo_open: bool = False,
    hi_open: bool = True,
    offset: int = 0,
    limit: int = -1,
) -> DataFrame:
    """Members in a score band per leaderboard, by (score, member), paged."""
    out = ranking.range_by_score(leaderboard(_kv(spark, data_dir)), lo, hi, lo_open, hi_open, offset, limit)
    return out.select("key", "pos", "member", "score")


def leaderboard_text_range(
    spark: SparkSession,
    data_dir: str,
    lo: str | None = "1",
    hi: str | None = "5",
    lo_open: bool = False,
    hi_open: bool = True,
) -> DataFrame:
    """Members in a bytewise text range per leaderboard, ascending, with positions."""
    out = ranking.range_by_text(leaderboard(_kv(spark, data_dir)), lo, hi, lo_open, hi_open)
    return out.select("key", "pos", "member")


def leaderboard_range_counts(spark: SparkSession, data_dir: str, lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """Members with ``lo <= score <= hi`` and all members, per leaderboard."""
    return ranking.range_counts(leaderboard(_kv(spark, data_dir)), lo, hi)


def leaderboard_text_counts(
    spark: SparkSession, data_dir: str, lo: str | None = "1", hi: str | None = "5", lo_open: bool = False, hi_open: bool = True
) -> DataFrame:
    """How many members of each leaderboard lie in a bytewise text range."""
    return ranking.text_counts(leaderboard(_kv(spark, data_dir)), lo, hi, lo_open, hi_open)


def prune_leaderboards(spark: SparkSession, data_dir: str, start: int = 0, stop: int = -11, out_dir: str | None = None) -> DataFrame:
    """Remove ascending ranks ``start..stop`` from every leaderboard (default: keep the top 10); stored."""
    out = ranking.prune_range_by_rank(leaderboard(_kv(spark, data_dir)), start, stop).select("key", "member", "score")
    return store_and_reload(spark, out, "prune_leaderboards", out_dir)


def _all_leaderboard_keys(zset: DataFrame) -> DataFrame:
    keys = zset.select("key").distinct()
    return keys.select(F.lit(0).alias("idx"), "key", F.lit(1.0).alias("weight"))


def blended_leaderboard(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] | None = None,
    weights: Sequence[float] | None = None,
    mode: str = "sum",
) -> DataFrame:
    """One merchant ranking blended from leaderboards by weighted sum, min or max; stored."""
    zset = leaderboard(_kv(spark, data_dir))
    listed = _all_leaderboard_keys(zset) if keys is None else sets.listing(spark, keys, weights)
    out = sets.weighted_union(listed, zset, mode)
    return store_and_reload(spark, out, "blended_leaderboard")


def common_leaderboard(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] | None = None,
    weights: Sequence[float] | None = None,
    mode: str = "sum",
) -> DataFrame:
    """Members on every listed leaderboard with their combined weighted score.

    Without ``keys``, the two leaderboards with the most members (ties to the smaller key).
    """
    zset = leaderboard(_kv(spark, data_dir))
    if keys is None:
        sizes = zset.groupBy("key").agg(F.count(F.lit(1)).alias("_n"))
        top = ranking.top_n_per_key(sizes.withColumn("_all", F.lit(0)), ["_all"], [F.col("_n").desc(), F.col("key")], 2)
        listed = top.select(F.col("pos").cast("int").alias("idx"), "key", F.lit(1.0).alias("weight"))
        n_listed = 2
    else:
        listed = sets.listing(spark, keys, weights)
        n_listed = len(keys)
    return sets.weighted_intersect(listed, n_listed, zset, mode)


# ---------------------------------------------------------------- counters

def counter_writes(kv: DataFrame) -> DataFrame:
    return keyed.distinct_writes(keyed.writes_of(kv, ["INCRBY", "INCRBYFLOAT", "HINCRBY"]))


def counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final value of every counter (key, and hash field for hash counters)."""
    w = counter_writes(_kv(spark, data_dir)).withColumn(
        "field", F.when(F.col("op") == "HINCRBY", F.col("field"))
    )
    return counters.counter_totals(w).select("key", "field", F.col("total").cast("double"))


def running_click_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click counter's value after every increment."""
    incr = keyed.distinct_writes(keyed.writes_of(_kv(spark, data_dir), ["INCRBY"]))
    out = counters.running_counter(incr)
    return out.select("seq", "key", F.col("value_after").cast("long").alias("value_after"))


def bounded_click_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click counters in unsigned 8-bit slots under wrap, saturate and fail policies."""
    incr = keyed.writes_of(_kv(spark, data_dir), ["INCRBY"])
    slots = counters.bounded_counters(incr, 8, False)
    return slots.select("key", *[F.col(c).cast("int") for c in ("wrap_value", "sat_value", "fail_value")], "failed_writes")


def packed_click_counters(spark: SparkSession, data_dir: str, types: Sequence[str] = ("i5", "u8", "i40")) -> DataFrame:
    """Each merchant's clicks per month in one small slot of every type, under the three overflow policies."""
    key = r"^clicks:([0-9]+):([0-9]{2})[0-9]{2}$"
    incr = keyed.writes_of(_kv(spark, data_dir), ["INCRBY"]).where(F.col("key").rlike(key)).select(
        F.regexp_extract("key", key, 1).alias("merchant"), F.regexp_extract("key", key, 2).alias("month"), "seq", "amount"
    )
    return counters.packed_counters(incr, ["merchant", "month"], types)


# ---------------------------------------------------------------- recent-item lists

def recent_lists(kv: DataFrame) -> DataFrame:
    pushes = keyed.distinct_writes(keyed.writes_of(kv, ["LPUSH", "RPUSH"], "recent:"))
    return sequences.build_sequence(pushes.select("key", "seq", "op", "value"))


def recent_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's recent-items list from head and tail pushes, with positions from the head."""
    return recent_lists(_kv(spark, data_dir)).select("key", "pos", "value")


def slice_recent_items(spark: SparkSession, data_dir: str, start: int = 0, stop: int = 4) -> DataFrame:
    """Positions ``start..stop`` of every recent-items list."""
    return sequences.slice_sequence(recent_lists(_kv(spark, data_dir)), start, stop).select("key", "pos", "value")


def pop_recent_items(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` tail elements of every list split off from the rest."""
    return sequences.take_from_end(recent_lists(_kv(spark, data_dir)), n, from_tail=True)


def remove_item_occurrences(spark: SparkSession, data_dir: str, count: int = 0) -> DataFrame:
    """Remove occurrences of each list's head value: first/last ``|count|`` or all."""
    lists = store_and_reload(spark, recent_lists(_kv(spark, data_dir)), "recent_lists")
    target = sequences.first_value(lists, "target")
    return sequences.remove_occurrences(lists, target, count).select("key", "pos", "value")


def insert_after_pivot(spark: SparkSession, data_dir: str, marker: str = "SEEN", side: str = "after") -> DataFrame:
    """Insert ``marker`` beside the first occurrence of each list's last value."""
    lists = store_and_reload(spark, recent_lists(_kv(spark, data_dir)), "recent_lists")
    pivots = sequences.last_value(lists, "pivot")
    return sequences.insert_beside_first(lists, pivots, marker, after=(side == "after")).select("key", "pos", "value")


# ---------------------------------------------------------------- profile hashes

def profile_fields(kv: DataFrame) -> DataFrame:
    """Final ``(key, field, value)`` of profile hashes: last HSET plus later HINCRBYs, as text."""
    writes = keyed.distinct_writes(keyed.writes_of(kv, ["HSET", "HINCRBY"], "prof:"))
    sets_ = (
        writes.where(F.col("op") == "HSET")
        .groupBy("key", "field")
        .agg(F.max("seq").alias("_set_seq"), F.max_by("value", "seq").alias("_set"))
    )
    incr = writes.where(F.col("op") == "HINCRBY").join(sets_.select("key", "field", "_set_seq"), ["key", "field"], "left")
    incr = incr.where(F.col("_set_seq").isNull() | (F.col("seq") > F.col("_set_seq")))
    incr_tot = incr.groupBy("key", "field").agg(F.sum(F.col("amount").cast("long")).alias("_inc"))
    both = sets_.join(incr_tot, ["key", "field"], "full")
    base = F.coalesce(F.expr("try_cast(_set as bigint)"), F.lit(0).cast("long"))
    value = F.when(F.col("_inc").isNull(), F.col("_set")).otherwise((base + F.col("_inc")).cast("string"))
    return both.select("key", "field", value.alias("value"))


def profile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile hash as one record mapping every field to its final text."""
    return keyed.collect_fields(profile_fields(_kv(spark, data_dir)))


def sort_audience_by_visits(
    spark: SparkSession,
    data_dir: str,
    key: str = "aud:vip",
    order: str = "desc",
    offset: int = 0,
    limit: int = 20,
) -> DataFrame:
    """An audience's members sorted by their profile visit counter, with the profile tier, paged."""
    kv = _kv(spark, data_dir)
    members = audience_set(kv).where(F.col("key") == key).select("member")
    fields = profile_fields(kv).withColumn("member", F.regexp_extract("key", r"^prof:(.*)$", 1))
    prof = fields.where(F.col("key").startswith("prof:"))
    weights = prof.where(F.col("field") == "visits").select("member", F.col("value").alias("weight"))
    attrs = prof.where(F.col("field") == "tier").select("member", F.col("value").alias("tier"))
    out = ranking.sort_by_lookup(members, weights, attrs, descending=(order == "desc"), offset=offset, limit=limit)
    return out.select("pos", "member", F.col("weight").alias("visits"), "tier")


# ---------------------------------------------------------------- notes (appended text)

def notes(kv: DataFrame) -> DataFrame:
    """Each note key's fragments joined in seq order, with the UTF-8 byte length."""
    frags = keyed.distinct_writes(keyed.writes_of(kv, ["APPEND"], "note:")).select("key", "seq", "value")
    return keyed.concat_in_order(frags)


def note_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every note's full text and byte length."""
    return notes(_kv(spark, data_dir))


def note_byte_slices(spark: SparkSession, data_dir: str, start: int = 0, end: int = 63) -> DataFrame:
    """Bytes ``start..end`` (inclusive, negatives from the end) of every note."""
    t = notes(_kv(spark, data_dir))
    return t.select("key", slice_bytes(F.encode("text", "UTF-8"), start, end).alias("slice"), "n_bytes")


def patch_notes(spark: SparkSession, data_dir: str, offset: int = 10, patch: bytes = b"**") -> DataFrame:
    """Overwrite bytes at ``offset`` of every note with ``patch``, zero-padding short notes."""
    t = notes(_kv(spark, data_dir))
    out = t.select("key", patch_bytes(F.encode("text", "UTF-8"), offset, patch).alias("patched"))
    return out.withColumn("n_bytes", F.octet_length("patched").cast("long"))


# ---------------------------------------------------------------- whole-store views

def collection_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements in every non-empty list, set, sorted set and hash after all writes."""
    kv = _kv(spark, data_dir)
    lists = keyed.distinct_writes(keyed.writes_of(kv, ["LPUSH", "RPUSH"])).groupBy("key").agg(
        F.count(F.lit(1)).alias("size")
    ).withColumn("kind", F.lit("list"))
    sets_ = sets.set_members(keyed.writes_of(kv, ["SADD", "SREM"])).groupBy("key").agg(
        F.count(F.lit(1)).alias("size")
    ).withColumn("kind", F.lit("set"))
    zsets = keyed.writes_of(kv, ["ZADD", "ZINCRBY"]).groupBy("key").agg(
        F.count_distinct("field").alias("size")
    ).withColumn("kind", F.lit("zset"))
    hashes = keyed.writes_of(kv, ["HSET", "HINCRBY"]).groupBy("key").agg(
        F.count_distinct("field").alias("size")
    ).withColumn("kind", F.lit("hash"))
    out = lists.unionByName(sets_).unionByName(zsets).unionByName(hashes)
    return out.select("key", "kind", F.col("size").cast("long"))


def find_keys(spark: SparkSession, data_dir: str, pattern: str = "aud:[a-z]*") -> DataFrame:
    """Distinct store keys matching a glob pattern."""
    kv = _kv(spark, data_dir)
    return kv.select("key").where(glob_match(F.col("key"), pattern)).distinct()



# ---------------------------------------------------------------- SQL statements of the results

AUDIENCES_CTE = """aud AS (
  SELECT key, member FROM (
    SELECT key, field AS member, arg_max(op, seq) AS last_op FROM valid_writes
    WHERE op IN ('SADD', 'SREM') AND starts_with(key, 'aud:') GROUP BY key, field
  ) WHERE last_op = 'SADD'
)"""

AUDIENCE_MEMBERS_SQL = f"WITH {AUDIENCES_CTE} SELECT key, member FROM aud"

AUDIENCE_UNION_SQL = f"""WITH {AUDIENCES_CTE}
SELECT DISTINCT member FROM aud WHERE key IN ('aud:new_buyers', 'aud:vip', 'aud:missing')"""

AUDIENCE_OVERLAP_SQL = f"""WITH {AUDIENCES_CTE}
SELECT member FROM aud WHERE key IN ('aud:new_buyers', 'aud:vip')
GROUP BY member HAVING COUNT(DISTINCT key) = 2"""

AUDIENCE_DIFFERENCE_SQL = f"""WITH {AUDIENCES_CTE}
SELECT DISTINCT member FROM aud WHERE key = 'aud:new_buyers'
  AND member NOT IN (SELECT member FROM aud WHERE key IN ('aud:lapsed', 'aud:vip'))"""

AUDIENCE_MEMBERSHIP_SQL = f"""WITH {AUDIENCES_CTE},
per AS (SELECT member, list_sort(list(DISTINCT key)) AS a FROM aud GROUP BY member)
SELECT t.user_id, t.merchant_id, coalesce(p.a, []::VARCHAR[]) AS audiences,
       CAST(len(coalesce(p.a, []::VARCHAR[])) AS INTEGER) AS n_audiences
FROM test_pairs t LEFT JOIN per p ON p.member = CAST(t.user_id AS VARCHAR)"""

MERGE_AUDIENCE_KEYS_SQL = f"""WITH {AUDIENCES_CTE}
SELECT DISTINCT CASE key WHEN 'aud:Sale_Day' THEN 'aud:sale_day' WHEN 'aud:cart ' THEN 'aud:cart' ELSE key END AS key,
       member
FROM aud"""

MERCHANT_BUYER_AUDIENCES_SQL = "SELECT DISTINCT merchant_id, user_id FROM user_log WHERE action_type = 2"

_LB_CTE = """d AS (
  SELECT DISTINCT seq, key, op, field, amount FROM valid_writes
  WHERE op IN ('ZADD', 'ZINCRBY') AND starts_with(key, 'top:cat:')
), s AS (
  SELECT key, field, max(seq) FILTER (WHERE op = 'ZADD') AS sseq FROM d GROUP BY key, field
), lb AS (
  SELECT d.key, d.field AS member,
         SUM(CASE WHEN (d.op = 'ZADD' AND d.seq = s.sseq)
                    OR (d.op = 'ZINCRBY' AND d.seq > coalesce(s.sseq, -9223372036854775807))
                  THEN d.amount ELSE 0 END) AS score
  FROM d JOIN s ON d.key = s.key AND d.field = s.field
  GROUP BY d.key, d.field
)"""

CATEGORY_LEADERBOARDS_SQL = f"WITH {_LB_CTE} SELECT key, member, score FROM lb"

MERCHANT_RANK_IN_CATEGORY_SQL = f"""WITH {_LB_CTE}
SELECT key, member, score,
       CAST(row_number() OVER (PARTITION BY key ORDER BY score, member) - 1 AS BIGINT) AS rank,
       CAST(row_number() OVER (PARTITION BY key ORDER BY score DESC, member DESC) - 1 AS BIGINT) AS rev_rank
FROM lb"""

TOP_MERCHANTS_PER_CATEGORY_SQL = f"""WITH {_LB_CTE}, r AS (
  SELECT key, member, score, row_number() OVER (PARTITION BY key ORDER BY score DESC, member DESC) - 1 AS pos FROM lb
)
SELECT key, CAST(pos AS BIGINT) AS pos, member, score FROM r WHERE pos < 10"""

MERCHANTS_IN_SCORE_BAND_SQL = f"""WITH {_LB_CTE}
SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY score, member) - 1 AS BIGINT) AS pos, member, score
FROM lb WHERE score >= 40 AND score < 60"""

LEADERBOARD_TEXT_RANGE_SQL = f"""WITH {_LB_CTE}
SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY member) - 1 AS BIGINT) AS pos, member
FROM lb WHERE member >= '1' AND member < '5'"""

LEADERBOARD_RANGE_COUNTS_SQL = f"""WITH {_LB_CTE}
SELECT key, CAST(COUNT_IF(score BETWEEN 0 AND 100) AS BIGINT) AS n_in_band, CAST(COUNT(*) AS BIGINT) AS n_members
FROM lb GROUP BY key"""

LEADERBOARD_TEXT_COUNTS_SQL = f"""WITH {_LB_CTE}
SELECT key, COUNT(*) FILTER (WHERE member >= '1' AND member < '5') AS n_in_range, COUNT(*) AS n_members FROM lb GROUP BY key"""

PRUNE_LEADERBOARDS_SQL = f"""WITH {_LB_CTE}, r AS (
  SELECT key, member, score, row_number() OVER (PARTITION BY key ORDER BY score, member) - 1 AS rank,
         COUNT(*) OVER (PARTITION BY key) AS n
  FROM lb
)
SELECT key, member, score FROM r WHERE rank > n - 11"""

BLENDED_LEADERBOARD_SQL = f"""WITH {_LB_CTE}
SELECT member, SUM(CASE WHEN isnan(score) THEN 0 ELSE score END) AS score FROM lb GROUP BY member"""

COMMON_LEADERBOARD_SQL = f"""WITH {_LB_CTE}, top2 AS (
  SELECT key FROM (SELECT key, COUNT(*) AS n FROM lb GROUP BY key) ORDER BY n DESC, key LIMIT 2
)
SELECT member, SUM(score) AS score FROM lb WHERE key IN (SELECT key FROM top2)
GROUP BY member HAVING COUNT(*) = 2"""

COUNTER_TOTALS_SQL = """
SELECT key, CASE WHEN op = 'HINCRBY' THEN field END AS field, SUM(amount) AS total
FROM (SELECT DISTINCT seq, key, op, field, amount FROM valid_writes WHERE op IN ('INCRBY', 'INCRBYFLOAT', 'HINCRBY'))
GROUP BY 1, 2"""

RUNNING_CLICK_COUNTERS_SQL = """
SELECT seq, key, CAST(SUM(amount) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS value_after
FROM (SELECT DISTINCT seq, key, amount FROM valid_writes WHERE op = 'INCRBY')"""

LISTS_CTE = """p AS (
  SELECT DISTINCT seq, key, op, value FROM valid_writes WHERE op IN ('LPUSH', 'RPUSH') AND starts_with(key, 'recent:')
), nh AS (
  SELECT key, COUNT(*) FILTER (WHERE op = 'LPUSH') AS nh FROM p GROUP BY key
), lst AS (
  SELECT p.key,
         CAST(CASE WHEN op = 'LPUSH' THEN nh - row_number() OVER (PARTITION BY p.key, op ORDER BY seq)
                   ELSE nh + row_number() OVER (PARTITION BY p.key, op ORDER BY seq) - 1 END AS BIGINT) AS pos,
         value
  FROM p JOIN nh ON p.key = nh.key
), sized AS (
  SELECT key, pos, value, COUNT(*) OVER (PARTITION BY key) AS n FROM lst
)"""

RECENT_ITEM_LISTS_SQL = f"WITH {LISTS_CTE} SELECT key, pos, value FROM lst"

SLICE_RECENT_ITEMS_SQL = f"WITH {LISTS_CTE} SELECT key, pos, value FROM lst WHERE pos <= 4"

POP_RECENT_ITEMS_SQL = f"""WITH {LISTS_CTE}
SELECT key, pos >= n - 3 AS popped, CAST(CASE WHEN pos >= n - 3 THEN n - 1 - pos ELSE pos END AS BIGINT) AS pos, value
FROM sized"""

REMOVE_ITEM_OCCURRENCES_SQL = f"""WITH {LISTS_CTE}, head AS (SELECT key, value AS target FROM lst WHERE pos = 0)
SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY pos) - 1 AS BIGINT) AS pos, value
FROM lst JOIN head USING (key) WHERE value <> target"""

INSERT_AFTER_PIVOT_SQL = f"""WITH {LISTS_CTE},
piv AS (SELECT key, value AS pivot FROM sized WHERE pos = n - 1),
first AS (SELECT l.key, MIN(l.pos) AS p FROM lst l JOIN piv ON l.key = piv.key AND l.value = piv.pivot GROUP BY l.key)
SELECT l.key, CAST(CASE WHEN l.pos > f.p THEN l.pos + 1 ELSE l.pos END AS BIGINT) AS pos, l.value
FROM lst l JOIN first f ON l.key = f.key
UNION ALL
SELECT key, CAST(p + 1 AS BIGINT), 'SEEN' FROM first"""

NOTE_TEXTS_SQL = """
SELECT key, text, CAST(strlen(text) AS BIGINT) AS n_bytes FROM (
  SELECT key, string_agg(value, '' ORDER BY seq) AS text
  FROM (SELECT DISTINCT seq, key, value FROM valid_writes WHERE op = 'APPEND' AND starts_with(key, 'note:'))
  GROUP BY key
)"""

COLLECTION_SIZES_SQL = """
SELECT key, 'list' AS kind, CAST(COUNT(DISTINCT seq) AS BIGINT) AS size FROM valid_writes WHERE op IN ('LPUSH', 'RPUSH') GROUP BY key
UNION ALL
SELECT key, 'set', CAST(COUNT(*) AS BIGINT) FROM (
  SELECT key, field, arg_max(op, seq) AS last_op FROM valid_writes WHERE op IN ('SADD', 'SREM') GROUP BY key, field
) WHERE last_op = 'SADD' GROUP BY key
UNION ALL
SELECT key, 'zset', CAST(COUNT(DISTINCT field) AS BIGINT) FROM valid_writes WHERE op IN ('ZADD', 'ZINCRBY') GROUP BY key
UNION ALL
SELECT key, 'hash', CAST(COUNT(DISTINCT field) AS BIGINT) FROM valid_writes WHERE op IN ('HSET', 'HINCRBY') GROUP BY key"""

FIND_KEYS_SQL = "SELECT DISTINCT key FROM kv_writes WHERE regexp_full_match(key, 'aud:[a-z].*', 's')"


PROFILES_CTE = """d AS (
  SELECT DISTINCT seq, key, op, field, value, amount FROM valid_writes
  WHERE op IN ('HSET', 'HINCRBY') AND starts_with(key, 'prof:')
), s AS (
  SELECT key, field, max(seq) FILTER (WHERE op = 'HSET') AS sseq, arg_max(value, seq) FILTER (WHERE op = 'HSET') AS sval
  FROM d GROUP BY key, field
), i AS (
  SELECT d.key, d.field, SUM(CAST(d.amount AS BIGINT)) AS inc FROM d JOIN s ON d.key = s.key AND d.field = s.field
  WHERE d.op = 'HINCRBY' AND d.seq > coalesce(s.sseq, -9223372036854775807) GROUP BY d.key, d.field
), pf AS (
  SELECT s.key, s.field,
         CASE WHEN i.inc IS NULL THEN s.sval ELSE CAST(coalesce(TRY_CAST(s.sval AS BIGINT), 0) + i.inc AS VARCHAR) END AS value
  FROM s LEFT JOIN i ON s.key = i.key AND s.field = i.field
)"""

SORT_AUDIENCE_BY_VISITS_SQL = f"""WITH {AUDIENCES_CTE}, {PROFILES_CTE}, m AS (
  SELECT a.member, coalesce(CAST(v.value AS DOUBLE), 0) AS visits, t.value AS tier
  FROM aud a
  LEFT JOIN pf v ON v.key = 'prof:' || a.member AND v.field = 'visits'
  LEFT JOIN pf t ON t.key = 'prof:' || a.member AND t.field = 'tier'
  WHERE a.key = 'aud:vip'
)
SELECT CAST(row_number() OVER (ORDER BY visits DESC, member) - 1 AS BIGINT) AS pos, member, visits, tier
FROM m ORDER BY visits DESC, member LIMIT 20"""

def with_valid_writes(sql: str) -> str:
    """Prefix a statement with the ``valid_writes`` view: writes carrying every field they need."""
    view = f"valid_writes AS (SELECT * FROM kv_writes WHERE {keyed.valid_write_sql()})"
    body = sql.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {view},\n{body[5:]}"
    return f"WITH {view}\n{body}"


AUDIENCE_MEMBERS_SQL = with_valid_writes(AUDIENCE_MEMBERS_SQL)
AUDIENCE_UNION_SQL = with_valid_writes(AUDIENCE_UNION_SQL)
AUDIENCE_OVERLAP_SQL = with_valid_writes(AUDIENCE_OVERLAP_SQL)
AUDIENCE_DIFFERENCE_SQL = with_valid_writes(AUDIENCE_DIFFERENCE_SQL)
AUDIENCE_MEMBERSHIP_SQL = with_valid_writes(AUDIENCE_MEMBERSHIP_SQL)
MERGE_AUDIENCE_KEYS_SQL = with_valid_writes(MERGE_AUDIENCE_KEYS_SQL)
CATEGORY_LEADERBOARDS_SQL = with_valid_writes(CATEGORY_LEADERBOARDS_SQL)
MERCHANT_RANK_IN_CATEGORY_SQL = with_valid_writes(MERCHANT_RANK_IN_CATEGORY_SQL)
TOP_MERCHANTS_PER_CATEGORY_SQL = with_valid_writes(TOP_MERCHANTS_PER_CATEGORY_SQL)
MERCHANTS_IN_SCORE_BAND_SQL = with_valid_writes(MERCHANTS_IN_SCORE_BAND_SQL)
LEADERBOARD_TEXT_RANGE_SQL = with_valid_writes(LEADERBOARD_TEXT_RANGE_SQL)
LEADERBOARD_RANGE_COUNTS_SQL = with_valid_writes(LEADERBOARD_RANGE_COUNTS_SQL)
LEADERBOARD_TEXT_COUNTS_SQL = with_valid_writes(LEADERBOARD_TEXT_COUNTS_SQL)
PRUNE_LEADERBOARDS_SQL = with_valid_writes(PRUNE_LEADERBOARDS_SQL)
BLENDED_LEADERBOARD_SQL = with_valid_writes(BLENDED_LEADERBOARD_SQL)
COMMON_LEADERBOARD_SQL = with_valid_writes(COMMON_LEADERBOARD_SQL)
COUNTER_TOTALS_SQL = with_valid_writes(COUNTER_TOTALS_SQL)
RUNNING_CLICK_COUNTERS_SQL = with_valid_writes(RUNNING_CLICK_COUNTERS_SQL)
RECENT_ITEM_LISTS_SQL = with_valid_writes(RECENT_ITEM_LISTS_SQL)
SLICE_RECENT_ITEMS_SQL = with_valid_writes(SLICE_RECENT_ITEMS_SQL)
POP_RECENT_ITEMS_SQL = with_valid_writes(POP_RECENT_ITEMS_SQL)
REMOVE_ITEM_OCCURRENCES_SQL = with_valid_writes(REMOVE_ITEM_OCCURRENCES_SQL)
INSERT_AFTER_PIVOT_SQL = with_valid_writes(INSERT_AFTER_PIVOT_SQL)
NOTE_TEXTS_SQL = with_valid_writes(NOTE_TEXTS_SQL)
COLLECTION_SIZES_SQL = with_valid_writes(COLLECTION_SIZES_SQL)
SORT_AUDIENCE_BY_VISITS_SQL = with_valid_writes(SORT_AUDIENCE_BY_VISITS_SQL)
