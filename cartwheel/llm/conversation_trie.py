"""The tree of all conversations by common beginnings, from double-array tries.

A node stands for the conversations that start with the same turns; the root stands for all.
Conversations are sorted by their turns and cut into shards, ranges of about equal length, so
a beginning that very many of them share is spread over many shards.  Each shard numbers its
distinct turns densely and packs its tree into two arrays: the child of node ``s`` by turn ``t`` is
``BASE[s] + t`` if ``CHECK`` there says ``s``.  Walking the arrays upwards adds up each node's figures.

Only the nodes on the path to a neighbouring shard's nearest conversation can lie in several
shards.  A shard counts such a node as new unless the shard before it has it too, which makes all
figures sums over shards, and these few nodes are merged at the end.

Null role and text equal empty ones.  Turns are ordered by number, null first, and those with
equal numbers by role and content; repeated rows are turns of their own.  An empty table gives no
rows.  The turns of one conversation have to fit in a task, with ``TURN_BYTES`` each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.plans.common import store_and_reload

#: A turn in a path: 20 bytes of its digest, and its number of words in four.
TURN_BYTES = 24
#: Turns of a shard, unless there are fewer shards than shuffle partitions.
SHARD_TURNS = 200_000
#: Conversation ids joined into one string before a group's ids are hashed in order.
ID_BLOCK = 10_000
#: Free places tried for a node's children before the arrays grow.
TRIES = 64

WORDS = r"[^\x20\x09-\x0D]+"


def turns_of(path: bytes) -> list[bytes]:
    return [path[i : i + TURN_BYTES] for i in range(0, len(path), TURN_BYTES)]


class DoubleArrayTrie:
    """A trie over sorted, distinct sequences; node 0 is the root, and ``order`` lists parents before children."""

    def __init__(self, sequences: Sequence[Sequence[bytes]]) -> None:
        self.ids: dict[bytes, int] = {}
        self.base, self.check = [0], [0]
        self.free: dict[int, None] = {}
        self.order = [0]
        waiting = [(0, 0, 0, len(sequences))]
        for node, depth, start, stop in waiting:
            if start < stop and len(sequences[start]) == depth:
                start += 1
            children = []
            for turn, same in groupby(range(start, stop), key=lambda i: sequences[i][depth]):
                first = next(same)
                children.append((self.ids.setdefault(turn, len(self.ids)), first, first + 1 + sum(1 for _ in same)))
            if children:
                self.base[node] = self._place([c[0] for c in children])
                for code, first, last in children:
                    child = self.base[node] + code
                    del self.free[child]
                    self.check[child] = node
                    self.order.append(child)
                    waiting.append((child, depth + 1, first, last))

    def _place(self, codes: list[int]) -> int:
        """A base that puts every code on a free place."""
        least, size = min(codes), len(self.check)
        for place in islice(self.free, TRIES):
            base = place - least
            if all(base + c in self.free or base + c >= size for c in codes):
                break
        else:
            base = size - least
        grown = range(size, base + max(codes) + 1)
        self.base += [0] * len(grown)
        self.check += [-1] * len(grown)
        self.free |= dict.fromkeys(grown)
        return base

    def walk(self, sequence: Sequence[bytes]) -> list[int]:
        """The nodes on the way along a sequence, as far as the trie has them; the root comes first."""
        nodes = [0]
        for turn in sequence:
            child = self.base[nodes[-1]] + self.ids[turn] if turn in self.ids else 0
            if not 0 < child < len(self.check) or self.check[child] != nodes[-1]:
                break
            nodes.append(child)
        return nodes


_NODE = pa.schema(
    [("shard", pa.int64()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
     ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
     ("node", pa.binary()), ("parent", pa.binary())]
)
_NODE_COLUMNS = (
    "shard long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, node binary, parent binary"
)


def _shard_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one shard; rows without members are the nearest conversations of its neighbours."""
    rows = sorted(table.select(["path", "n_convs", "conv_id", "ends_sha256"]).to_pylist(), key=lambda r: r["path"])
    own = [r for r in rows if r["n_convs"]]
    sequences = [turns_of(r["path"]) for r in own]
    trie = DoubleArrayTrie(sequences)
    size = len(trie.check)
    n, conv, ends, depth, words = [0] * size, [None] * size, [None] * size, [0] * size, [0] * size
    new, leaf, children, leaves, saved = [1] * size, [True] * size, [0] * size, [0] * size, [0] * size
    for row, sequence in zip(own, sequences):
        end = trie.walk(sequence)[-1]
        n[end], conv[end], ends[end] = row["n_convs"], row["conv_id"], row["ends_sha256"]
    turns = list(trie.ids)
    for node in trie.order[1:]:
        up = trie.check[node]
        depth[node], words[node] = depth[up] + 1, int.from_bytes(turns[node - trie.base[up]][-4:])

    shared: dict[int, bytes] = {}
    for row in rows:
        if not row["n_convs"]:
            before = row["path"] < own[0]["path"]
            nodes = trie.walk(turns_of(row["path"]))
            for i, node in enumerate(nodes):
                shared[node] = hashlib.sha256(row["path"][: i * TURN_BYTES]).digest()
                if before:
                    new[node] = 0
            if len(nodes) * TURN_BYTES <= len(row["path"]):
                leaf[nodes[-1]] = False  # it goes on in the neighbour

    for node in reversed(trie.order):
        saved[node] += (n[node] - new[node]) * words[node]
        leaves[node] += leaf[node]
        if node:
            up = trie.check[node]
            n[up] += n[node]
            conv[up] = conv[node] if conv[up] is None else min(conv[up], conv[node])
            children[up] += new[node]
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            leaf[up] = False

    shard, out = table["shard"][0].as_py(), []
    for node in trie.order:
        up = trie.check[node] if node else None
        out.append((
            shard, conv[node], depth[node], None if up is None or up in shared else conv[up], n[node], children[node],
            leaves[node], saved[node], ends[node], shared.get(node), shared.get(up),
        ))
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*out), _NODE)], schema=_NODE)


def _hashed_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each group's ids in order, block by block, and add up its members."""
    schema = pa.schema([("path", pa.binary()), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("ends_sha256", pa.string())])
    key = group = digest = None

    def ended(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, schema)

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["key"] != key:
                if group:
                    done.append(group | {"ends_sha256": digest.hexdigest()})
                key, digest = row["key"], hashlib.sha256(row["ids"].encode())
                group = {"path": row["path"], "n_convs": row["n"], "conv_id": row["conv_id"]}
            else:
                digest.update(b"," + row["ids"].encode())
                group["n_convs"] += row["n"]
        yield ended(done)
    if group:
        yield ended([group | {"ends_sha256": digest.hexdigest()}])


def conversation_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name conversations without turns, which are members of the root.

    A node has its smallest member ``conv_id`` and its ``depth`` in turns, the parent's ``parent_conv_id``, its
    members ``n_convs`` and children ``n_children``.  Over the node and all below it, ``n_leaves`` counts
    nodes without children, and ``saved_tokens`` the words that need no second reading: those of
    each node's last turn, once for every member but the first.  ``ends_sha256`` is the SHA-256 of the
    ids of conversations that end there, in order and joined by commas.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.concat(
        F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, 40),
        F.lpad(F.hex(F.regexp_count(text, F.lit(WORDS))), 8, "0"),
    )
    ordered = F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), turn.alias("content"))))
    paths = turns.groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(ordered, lambda t: t.content), "")).alias("path"))
    if conversations is not None:
        paths = conversations.select("conv_id").distinct().join(paths, "conv_id", "left").withColumn("path", F.coalesce("path", F.lit(b"")))

    blocks = paths.groupBy(F.sha2("path", 256).alias("key"), F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"), F.count(F.lit(1)).alias("n"),
        F.min("conv_id").alias("conv_id"), F.any_value("path").alias("path"),
    )
    distinct = store_and_reload(
        spark,
        blocks.repartition("key").sortWithinPartitions("key", "block")
        .mapInArrow(_hashed_groups, "path binary, n_convs long, conv_id long, ends_sha256 string"),
        "conversation_paths",
    )
    length = distinct.agg(F.sum(F.octet_length("path"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), length // (TURN_BYTES * SHARD_TURNS))
    sharded = store_and_reload(
        spark, distinct.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id().cast("long")), "conversation_shards"
    )

    near = Window.orderBy("shard")  # one row per shard
    bounds = sharded.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    bounds = bounds.select("shard", F.lag("last").over(near).alias("before"), F.lead("first").over(near).alias("after"))
    neighbours = bounds.select("shard", F.explode(F.array("before", "after")).alias("path")).where("path IS NOT NULL")
    nodes = store_and_reload(
        spark,
        sharded.unionByName(neighbours.withColumn("n_convs", F.lit(0).cast("long")), allowMissingColumns=True)
        .groupBy("shard").applyInArrow(_shard_nodes, _NODE_COLUMNS),
        "conversation_nodes",
    )

    upper = nodes.where("node IS NOT NULL")
    merged = upper.groupBy("node").agg(
        *[F.min(c).alias(c) for c in ("shard", "conv_id", "depth", "ends_sha256", "parent")],
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    parents = upper.select("shard", "node").join(merged.select("node", F.col("conv_id").alias("above")), "node").withColumnRenamed("node", "parent")
    return nodes.where("node IS NULL").unionByName(merged, allowMissingColumns=True).join(parents, ["shard", "parent"], "left").select(
        "conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
