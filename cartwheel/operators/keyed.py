"""Keyed tables as a store holds them: latest writes, lookups, membership, removal, re-keying
and expiry, all as joins and aggregates over whole tables.

Copies of a write share its ``seq``.  Operators whose result depends on how many writes there
were (sums, pushes, appends) drop copies first; last-write-wins operators need not, because
copies carry the same value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Fields each command needs; a write missing one is rejected, as the store rejects it, and
# changes nothing.
REQUIRED_FIELDS: dict[str, tuple[str, ...]] = {
    "SET": ("value",), "SETNX": ("value",), "SETXX": ("value",), "DEL": (), "EXPIRE": ("ttl_ms",), "PERSIST": (),
    "INCRBY": ("amount",), "INCRBYFLOAT": ("amount",), "HINCRBY": ("field", "amount"),
    "ZADD": ("field", "amount"), "ZINCRBY": ("field", "amount"),
    "SADD": ("field",), "SREM": ("field",), "HSET": ("field", "value"),
    "LPUSH": ("value",), "RPUSH": ("value",), "APPEND": ("value",),
}


def valid_write() -> Column:
    """True for writes that carry every field their command needs (and no NaN amount)."""
    cond = F.lit(False)
    for op, fields in REQUIRED_FIELDS.items():
        ok = F.col("op") == op
        for f in fields:
            ok = ok & F.col(f).isNotNull()
            if f == "amount":
                ok = ok & ~F.isnan(F.col(f))
        cond = cond | ok
    return cond


def valid_write_sql() -> str:
    """The same rule as a SQL predicate."""
    parts = []
    for op, fields in REQUIRED_FIELDS.items():
        conds = [f"op = '{op}'"] + [f"{f} IS NOT NULL" for f in fields]
        if "amount" in fields:
            conds.append("NOT isnan(amount)")
        parts.append("(" + " AND ".join(conds) + ")")
    return " OR ".join(parts)


def writes_of(kv: DataFrame, ops: Sequence[str], prefix: str | None = None) -> DataFrame:
    """Valid rows of the given commands, optionally only for keys starting with ``prefix``."""
    cond = F.col("op").isin(list(ops)) & valid_write()
    if prefix:
        cond = cond & F.col("key").startswith(prefix)
    return kv.where(cond)


def distinct_writes(writes: DataFrame) -> DataFrame:
    """One row per write: copies (same key and seq) collapse with a map-side combine."""
    return writes.dropDuplicates(["key", "seq"])


def latest_by(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """The values of ``cols`` from each key's row with the largest ``order`` (a partial aggregate)."""
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_last"))
    return picked.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in cols])


def upsert(
    table: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order: str = "seq",
    mode: str = "set",
) -> DataFrame:
    """Merge ``updates`` into ``table`` (both keyed by ``keys``; value columns alike).

    ``set``: last write wins; ``nx``: only inserts, so the first update of a new key wins and
    existing keys keep their value; ``xx``: only updates existing keys, last write wins.
    Adds ``changed`` (the row differs from ``table``) and ``added`` (the key is new).
    """
    keys = list(keys)
    values = [c for c in table.columns if c not in keys]
    if mode == "nx":
        picked = updates.groupBy(*keys).agg(F.min_by(F.struct(*values), F.col(order)).alias("_u"))
    else:
        picked = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order)).alias("_u"))
    old = table.select(*keys, F.struct(*values).alias("_o"))
    joined = old.join(picked, keys, "full")
    if mode == "set":
        chosen = F.coalesce(F.col("_u"), F.col("_o"))
    elif mode == "nx":
        chosen = F.coalesce(F.col("_o"), F.col("_u"))
    elif mode == "xx":
        chosen = F.when(F.col("_o").isNotNull(), F.coalesce(F.col("_u"), F.col("_o")))
    else:
        raise ValueError(f"unknown upsert mode {mode!r}")
    out = joined.select(
        *keys,
        chosen.alias("_v"),
        F.col("_o").isNull().alias("added"),
        (~F.col("_o").eqNullSafe(chosen)).alias("changed"),
    ).where(F.col("_v").isNotNull())
    return out.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], "added", "changed")


def insert_batches(table: DataFrame, updates: DataFrame, keys: Sequence[str], batch: Sequence[str]) -> DataFrame:
    """All-or-nothing inserts: a batch is written only if ``table`` has none of its keys.

    ``updates`` has one row per key.  They come back with ``inserted`` and with the values that the table then
    has for their keys, null if none.
    """
    values = [c for c in updates.columns if c in table.columns and c not in keys]
    old = table.select(*keys, F.struct(*values).alias("_old"))
    found = updates.join(old, list(keys), "left")
    taken = found.where(F.col("_old").isNotNull()).select(*batch).distinct().withColumn("_taken", F.lit(True))
    checked = found.join(taken, list(batch), "left").withColumn("inserted", F.col("_taken").isNull())
    kept = [F.when(F.col("inserted"), F.col(c)).otherwise(F.col(f"_old.{c}")).alias(c) if c in values else F.col(c) for c in updates.columns]
    return checked.select(*kept, "inserted")


def lookup(requests: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every request row with the table's value columns, or nulls; repeated requests are kept."""
    return requests.join(table, list(keys), "left")


def membership(requests: DataFrame, table: DataFrame, keys: Sequence[str], flag: str = "present") -> DataFrame:
    """Every request row with a boolean ``flag`` telling whether its key is in ``table``."""
    marks = table.select(*keys).distinct().withColumn(flag, F.lit(True))
    return requests.join(marks, list(keys), "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def remove_matching(table: DataFrame, removals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table without rows whose ``keys`` appear in ``removals``."""
    return table.join(removals.select(*keys), list(keys), "left_anti")


def mapping_frame(spark: SparkSession, mapping: Mapping[str, str], src: str = "src", dst: str = "dst") -> DataFrame:
    """A source-to-target mapping as a DataFrame; chained mappings are rejected."""
    chained = set(mapping) & set(mapping.values())
    if chained:
        raise ValueError(f"chained mappings are not allowed: {sorted(chained)}")
    return spark.createDataFrame(list(mapping.items()), f"{src} string, {dst} string")


def rekey(table: DataFrame, mapping: DataFrame, key: str = "key", mode: str = "merge") -> DataFrame:
    """Reassign rows by a ``(src, dst)`` mapping.

    ``merge``: moved rows join the target's rows.  ``replace``: the own rows of a target that
    receives any are dropped first.  ``keep``: a move whose target already exists is blocked and the source stays.
    """
    m = mapping.select(F.col("src").alias(key), F.col("dst"))
    tagged = table.join(m, key, "left")
    if mode == "keep":
        existing = table.select(F.col(key).alias("dst")).distinct()
        blocked = existing.withColumn("_blocked", F.lit(True))
        tagged = tagged.join(blocked, "dst", "left")
        new_key = F.when(F.col("dst").isNotNull() & F.col("_blocked").isNull(), F.col("dst")).otherwise(F.col(key))
        return tagged.withColumn(key, new_key).drop("dst", "_blocked").distinct()
    moved = tagged.withColumn(key, F.coalesce(F.col("dst"), F.col(key))).drop("dst")
    if mode == "replace":
        targets = tagged.where(F.col("dst").isNotNull()).select(F.col("dst").alias(key)).distinct()
        moved_rows = tagged.where(F.col("dst").isNotNull()).withColumn(key, F.col("dst")).drop("dst")
        kept = tagged.where(F.col("dst").isNull()).drop("dst").join(targets, key, "left_anti")
        return kept.unionByName(moved_rows).distinct()
    return moved.distinct()


def live_at(state: DataFrame, as_of: Column, deadline: str = "expires_at") -> DataFrame:
    """Rows alive at ``as_of`` (no deadline, or ``as_of <= deadline``) with time left.

    ``ttl_ms`` is -1 without a deadline, else the deadline minus ``as_of`` in milliseconds;
    ``ttl_s`` is -1 or ``(ttl_ms + 500) div 1000``.
    """
    alive = state.where(F.col(deadline).isNull() | (as_of <= F.col(deadline)))
    ms = F.floor((F.unix_micros(F.col(deadline)) - F.unix_micros(as_of)) / F.lit(1000)).cast("long")
    ttl_ms = F.when(F.col(deadline).isNull(), F.lit(-1).cast("long")).otherwise(ms)
    with_ms = alive.withColumn("ttl_ms", ttl_ms)
    ttl_s = F.when(F.col(deadline).isNull(), F.lit(-1).cast("long")).otherwise(
        F.floor((F.col("ttl_ms") + 500) / F.lit(1000)).cast("long")
    )
    return with_ms.withColumn("ttl_s", ttl_s)


def with_expiry(state: DataFrame, expiries: DataFrame, key: str = "key", order: str = "seq") -> DataFrame:
    """Apply the latest deadline change per key: a null deadline clears it, one at or before now
    (``delete=True`` rows) removes the key.  ``expiries`` has ``key, seq, expires_at, delete``.
    """
    last = latest_by(expiries, [key], order, ["expires_at", "delete"]).withColumnRenamed("expires_at", "_new")
    joined = state.join(last, key, "left")
    kept = joined.where(F.col("delete").isNull() | ~F.col("delete"))
    new_deadline = F.when(F.col("delete").isNull(), F.col("expires_at")).otherwise(F.col("_new"))
    return kept.withColumn("expires_at", new_deadline).drop("_new", "delete")


def collect_fields(df: DataFrame, key: str = "key", field: str = "field", value: str = "value") -> DataFrame:
    """One record per key from its attribute rows: ``fields`` (a map sorted by field) and ``n_fields``.

    A key's attributes are its distinct fields, so the collected map is bounded by the hash's size.
    """
    rec = df.groupBy(key).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(field, value)))).alias("fields")
    )
    return rec.select(key, "fields", F.size("fields").cast("long").alias("n_fields"))


def concat_in_order(df: DataFrame, key: str = "key", order: str = "seq", value: str = "value") -> DataFrame:
    """Each key's fragments joined in ``order`` with nothing between them, with the UTF-8 byte length."""
    text = df.groupBy(key).agg(
        F.expr(f"listagg(`{value}`, '') WITHIN GROUP (ORDER BY `{order}`)").alias("text")
    )
    return text.withColumn("n_bytes", F.octet_length("text").cast("long"))
