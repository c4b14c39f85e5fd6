"""Typed readers for the shopper tables and the keyed-store write log.

Every table has one explicit schema.  Readers accept Parquet (the default) or CSV with a
header, rename the historical header aliases of the activity log, and cast to the schema,
so later operators never see inferred or all-string columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "long": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
}


def _schema(*fields: tuple[str, str]) -> StructType:
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in fields])


SCHEMAS: dict[str, StructType] = {
    "user_log": _schema(
        ("user_id", "long"), ("item_id", "long"), ("cat_id", "long"), ("merchant_id", "long"),
        ("brand_id", "long"), ("time_stamp", "string"), ("action_type", "int"), ("seq", "long"),
    ),
    "user_info": _schema(("user_id", "long"), ("age_range", "int"), ("gender", "int")),
    "train_pairs": _schema(("user_id", "long"), ("merchant_id", "long"), ("label", "int")),
    "test_pairs": _schema(("user_id", "long"), ("merchant_id", "long")),
    "user_places": _schema(("user_id", "long"), ("lon", "double"), ("lat", "double"), ("updated_at", "timestamp")),
    "merchant_sites": _schema(
        ("site_id", "long"), ("merchant_id", "long"), ("lon", "double"), ("lat", "double"), ("district", "string"),
    ),
    "kv_writes": _schema(
        ("seq", "long"), ("ts", "timestamp"), ("key", "string"), ("op", "string"), ("field", "string"),
        ("value", "string"), ("amount", "double"), ("ttl_ms", "long"),
    ),
    "channel_messages": _schema(("msg_id", "long"), ("ts", "timestamp"), ("channel", "string"), ("payload", "string")),
    "subscriptions": _schema(("subscriber", "string"), ("pattern", "string"), ("is_glob", "boolean")),
    "job_output": _schema(("job_id", "string"), ("seq", "long"), ("line", "string"), ("logged_at", "timestamp")),
    "user_merchant": _schema(
        ("user_id", "long"), ("merchant_id", "long"), ("click_action", "long"), ("favor_action", "long"),
        ("purchase_action", "long"),
    ),
}

# Header names used by older exports of the activity log, mapped to the canonical names.
ALIASES: dict[str, dict[str, str]] = {
    "user_log": {"sellerid": "merchant_id", "seller_id": "merchant_id", "time_tamp": "time_stamp"},
}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Rename aliased headers and cast every column to the table's schema.

    Columns missing from the input come back as typed nulls; extra columns are dropped.
    """
    schema = SCHEMAS[name]
    aliases = ALIASES.get(name, {})
    present = {}
    for c in df.columns:
        present[aliases.get(c, c)] = c
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = F.col(f"`{present[field.name]}`")
            cols.append(src.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one application table from ``data_dir`` with its schema.

    Parquet files whose columns already carry the canonical names are read with the schema
    directly, which skips footer inference and keeps pushdown and pruning intact.
    """
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        raw = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path)
        return conform(raw, name)
    if name in ALIASES:
        raw = spark.read.parquet(path)
        if set(raw.columns) & set(ALIASES[name]):
            return conform(raw, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load_user_log(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The activity log, accepting ``sellerid``/``seller_id`` for ``merchant_id``."""
    return read_table(spark, data_dir, "user_log", fmt)


def load_user_info(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The profile table."""
    return read_table(spark, data_dir, "user_info", fmt)


def load_user_merchant(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Saved pair features with numeric counts."""
    return read_table(spark, data_dir, "user_merchant", fmt)
