"""Compare a DataFrame with DuckDB SQL over the same Parquet tables."""

import math

import duckdb
import pandas as pd

TABLES = [
    "user_log", "user_info", "train_pairs", "test_pairs", "user_places", "merchant_sites",
    "kv_writes", "channel_messages", "subscriptions", "job_output",
]


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def canon(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def assert_matches(df, sql, data_dir):
    expected = duck(data_dir).execute(sql).df()
    assert list(expected.columns) == df.columns
    got = canon(tuple(r) for r in df.collect())
    exp = canon(expected.itertuples(index=False, name=None))
    assert len(got) == len(exp)
    assert got == exp
