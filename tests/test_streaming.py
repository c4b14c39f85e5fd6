"""Streams equal their batch form across several micro-batches and a restart from the checkpoint."""

import os
import random
import re
from datetime import datetime, timedelta

import pandas as pd
import pyarrow.parquet as pq
from cartwheel.sources.tables import SCHEMAS
from cartwheel.streaming.predictions import prediction_heatmap, stream_prediction_heatmap, stream_predictions
from tests.conftest import DATA_ROOT

DATA = os.path.join(DATA_ROOT, "sf0.01")


def split_source(tmp_path, name, order_col, parts=3):
    """Cut a table into ``parts`` files by ``order_col``; returns the folder and a function adding part i."""
    t = pq.read_table(os.path.join(DATA, f"{name}.parquet")).sort_by(order_col)
    n = t.num_rows
    src = tmp_path / f"{name}_src"
    src.mkdir()

    def add(i):
        lo, hi = n * i // parts, n * (i + 1) // parts
        pq.write_table(t.slice(lo, hi - lo), src / f"part-{i}.parquet")

    return str(src), add


def run_with_restart(tmp_path, name, order_col, job, **kw):
    src, add = split_source(tmp_path, name, order_col)
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    add(0)
    add(1)
    job(checkpoint=ck, out=out, source=src, **kw)
    add(2)
    return job(checkpoint=ck, out=out, source=src, **kw)


def canon(df):
    return sorted(tuple(r) for r in df.collect())


def _late_and_repeated_writes(spark, folder):
    """Made-up score writes of three keys over three days; yields after each file that arrives, out of order."""
    rng = random.Random(5)
    start = datetime(2024, 5, 1)
    rows = []
    for seq in range(1, 181):
        op = rng.choice(["SET", "SETNX", "SETXX", "DEL", "EXPIRE", "EXPIRE", "PERSIST"])
        ttl = rng.choice([None, 3_600_000, 20_000_000]) if op.startswith("SET") else rng.choice([0, 3_600_000, 9_000_000]) if op == "EXPIRE" else None
        value = f"v{seq}" if op.startswith("SET") else None
        rows.append({"seq": seq, "ts": start + timedelta(minutes=24 * seq), "key": f"score:{rng.randrange(3)}", "op": op, "value": value, "ttl_ms": ttl})
    mixed = rng.sample(rows, len(rows)) + rng.sample(rows, 40)
    schema = SCHEMAS["kv_writes"]
    for i in range(4):
        part = [tuple(r.get(f) for f in schema.fieldNames()) for r in mixed[i * 55 : (i + 1) * 55]]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{folder}/kv_writes.parquet")
        yield


def test_predictions_stream(spark, tmp_path):
    import json

    got = run_with_restart(tmp_path, "test_pairs", "user_id", lambda **kw: stream_predictions(spark, DATA, **kw))
    assert got.count() == spark.read.parquet(f"{DATA}/test_pairs.parquet").count()
    for r in got.collect():
        assert 0.0 <= r.prob <= 1.0
        msg = json.loads(r.message)
        assert list(msg) == ["user_id", "merchant_id", "user_loc", "merchant_loc", "prob"]


def test_predictions_use_the_counts_of_pairs_first_seen_in_the_stream(spark, tmp_path):
    known = spark.read.parquet(f"{DATA}/test_pairs.parquet").select("user_id", "merchant_id")
    new = spark.read.parquet(f"{DATA}/train_pairs.parquet").select("user_id", "merchant_id").distinct().subtract(known)
    new.coalesce(1).write.parquet(str(tmp_path / "arriving"))
    got = stream_predictions(spark, DATA, source=str(tmp_path / "arriving"))
    assert got.count() == new.count()
    assert got.select("prob").distinct().count() > 1


def test_prediction_map_stream(spark, tmp_path):
    import json
    import math

    got = run_with_restart(tmp_path, "channel_messages", "msg_id", lambda **kw: stream_prediction_heatmap(spark, DATA, **kw))
    cells = {}
    for m in spark.read.parquet(f"{DATA}/channel_messages.parquet").where("channel = 'result'").collect():
        try:
            p = json.loads(m.payload)
            (lon, lat), prob = p["user_loc"], float(p["prob"])
        except (ValueError, TypeError, KeyError):
            continue
        cells.setdefault((m.ts.date(), math.floor(lon / 5) * 5, math.floor(lat / 5) * 5), []).append(prob)
    assert {tuple(r)[:3]: (r.n_messages, round(r.mean_prob, 9), r.max_prob) for r in got.collect()} == {
        k: (len(v), round(sum(v) / len(v), 9), max(v)) for k, v in cells.items()
    }


def test_only_predictions_with_a_place_are_on_the_map(spark):
    places = ["[-0.5, 0.5]", "[180, -85]", "[4.9, 10]", "[1]", "[1, 2, 3]", '["1", 2]', "[1, null]", "null", "[181, 0]", "[0, 86]", "7", "[1, 2, null]"]
    rows = [(datetime(2024, 5, 1), f'{{"user_id": 1, "merchant_id": 2, "prob": 0.5, "user_loc": {p}}}') for p in places]
    got = prediction_heatmap(spark.createDataFrame(rows, "ts timestamp, payload string")).collect()
    assert {(r.cell_lon, r.cell_lat) for r in got} == {(-5, 0), (180, -85), (0, 10)}


def test_the_map_parses_each_payload_three_times_at_most(spark, capsys):
    prediction_heatmap(spark.read.parquet(f"{DATA}/channel_messages.parquet")).explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert 1 <= plan.count("parseJson(") <= 3
