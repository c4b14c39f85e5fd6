"""Score-key replay against a plain dictionary model of the store, on the shared write log."""

import datetime as dt
import os

import pandas as pd
import pytest

from cartwheel.plans import store
from tests.conftest import DATA_ROOT

FOLDERS = [d for d in ("sf0.01", "odd") if os.path.isdir(os.path.join(DATA_ROOT, d))]
REQUIRED = {"SET": "value", "SETNX": "value", "SETXX": "value", "EXPIRE": "ttl_ms"}


def model(writes: pd.DataFrame):
    """Replay every score write in seq order with a dictionary of key -> (value, deadline)."""
    data, prev, events = {}, [], []
    rows = writes.drop_duplicates("seq").sort_values("seq")
    for r in rows.itertuples(index=False):
        if not str(r.key).startswith("score:") or r.op not in ("SET", "SETNX", "SETXX", "DEL", "EXPIRE", "PERSIST"):
            continue
        need = REQUIRED.get(r.op)
        if need and pd.isna(getattr(r, need)):
            continue
        t = r.ts.to_pydatetime()
        cur = data.get(r.key)
        if cur is not None and cur[1] is not None and cur[1] < t:
            events.append((r.seq, r.key, "expired"))
            del data[r.key]
            cur = None
        ttl = None if pd.isna(r.ttl_ms) else int(r.ttl_ms)
        if r.op == "SET" or (r.op == "SETNX" and cur is None) or (r.op == "SETXX" and cur is not None):
            prev.append((r.seq, r.key, r.value, cur[0] if cur else None))
            data[r.key] = (r.value, None if ttl is None else t + dt.timedelta(milliseconds=ttl))
            events.append((r.seq, r.key, "set"))
        elif r.op == "DEL" and cur is not None:
            del data[r.key]
            events.append((r.seq, r.key, "del"))
        elif r.op == "EXPIRE" and cur is not None:
            if ttl <= 0:
                del data[r.key]
                events.append((r.seq, r.key, "del"))
            else:
                data[r.key] = (cur[0], t + dt.timedelta(milliseconds=ttl))
                events.append((r.seq, r.key, "expire"))
        elif r.op == "PERSIST" and cur is not None and cur[1] is not None:
            data[r.key] = (cur[0], None)
            events.append((r.seq, r.key, "persist"))
    return data, prev, events


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    data_dir = os.path.join(DATA_ROOT, request.param)
    writes = pd.read_parquet(os.path.join(data_dir, "kv_writes.parquet"))
    return data_dir, model(writes)


def test_final_state(spark, case):
    data_dir, (data, _, _) = case
    got = {r.key: (r.value, r.expires_at) for r in store.score_store_state(spark, data_dir).collect()}
    assert got == data


def test_previous_values(spark, case):
    data_dir, (_, prev, _) = case
    got = sorted(tuple(r) for r in store.score_previous_values(spark, data_dir).collect())
    assert got == sorted(prev)
