"""Repeatable pseudo-random numbers computed from row values.

``hash_uniform(seed, cols)`` is the first 13 hex digits of ``md5('seed:c1:c2...')`` read as an
unsigned integer and divided by 2^52.  It depends only on the values and the seed, never on
partitioning or file layout, and plain SQL engines can compute the same number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_uniform(seed: int | str, *cols: Column | str) -> Column:
    parts = [F.lit(str(seed))] + [F.col(c) if isinstance(c, str) else c for c in cols]
    digest = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(2.0**52)


def hash_uniform_sql(seed: int | str, *cols: str) -> str:
    """The same number as DuckDB SQL text, for test oracles."""
    inner = ", ".join([f"'{seed}'"] + [f"CAST({c} AS VARCHAR)" for c in cols])
    return f"(('0x' || substr(md5(concat_ws(':', {inner})), 1, 13))::BIGINT / {2.0**52})"
