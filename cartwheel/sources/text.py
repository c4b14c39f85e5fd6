"""Comma-separated text inputs, and record-oriented outputs.

Text files have a header line and one record per line, without quotes.  ``parse_lines`` types the
usable lines and keeps the others as they are, so that nothing is lost silently.  The sinks
render rows as JSON records and replace stored result tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The data lines of a text file, or of a folder of files with the same header, as column ``line``."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    header = lines.first()
    return lines.where(F.col("line") != header.line) if header else lines


def split_fields(line: Column) -> Column:
    """Split on commas, dropping trailing empty fields as the JVM ``String.split`` does."""
    return F.split(F.regexp_replace(line, r",+\z", ""), ",")


def parse_lines(lines: DataFrame, schema: StructType, n_fields: int, more: bool = False) -> DataFrame:
    """Add ``record``: the typed fields of a usable line, null for any other.

    A usable line has ``n_fields`` fields, or with ``more`` at least as many, not counting trailing empty
    ones: of three fields, ``3,4,`` has only two and ``2,,1`` has all.  Number columns hold whole numbers
    that fit their type.  Fields are taken by position, and an empty field is null.
    """
    # The fields come out of a generator, so that a line is split once and not anew for every use of a field.
    lines = lines.select("*", F.explode(F.array(split_fields(F.col("line")))).alias("_parts"))
    parts = F.col("_parts")
    usable = F.size(parts) >= n_fields if more else F.size(parts) == n_fields
    fields = []
    for i, field in enumerate(schema.fields):
        text = F.nullif(F.get(parts, F.lit(i)), F.lit(""))
        if isinstance(field.dataType, NumericType):
            value = F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast(field.dataType))
            usable = usable & (text.isNull() | value.isNotNull())
            text = value
        fields.append(text.alias(field.name))
    return lines.withColumn("record", F.when(usable, F.struct(*fields))).drop("_parts")


def to_json_records(df: DataFrame, cols: Sequence[str] | None = None, name: str = "record") -> DataFrame:
    """One JSON object per row with exactly ``cols`` as keys; nulls are kept as JSON null."""
    cols = list(cols or df.columns)
    return df.select(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}).alias(name))


def store_result(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``; an empty result leaves a table with no rows."""
    df.write.mode("overwrite").format(fmt).save(path)
