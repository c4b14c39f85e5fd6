"""Labelled and unlabelled examples: pairs joined to profiles and to their log rows.

The pair side is joined to profiles first (both small next to the log), so the log join sees
one compact build side; AQE broadcasts it when its measured size allows, and otherwise both
sides shuffle on (user, merchant) with skew splitting for heavy pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Feature order used for both training and scoring vectors.
FEATURE_COLS = ["user_id", "merchant_id", "item_id", "age_range", "gender", "action_type"]


def pairs_with_profile(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pairs joined to every profile row of their user; pairs without a profile vanish."""
    return pairs.join(profiles, "user_id", "inner")


def example_rows(pairs: DataFrame, profiles: DataFrame, log: DataFrame, labelled: bool) -> DataFrame:
    """One row per (pair row, profile row, log row) combination with complete fields."""
    required = ["age_range", "gender"] + (["label"] if labelled else [])
    profiled = pairs_with_profile(pairs, profiles).na.drop(subset=required)
    acts = log.select("user_id", "merchant_id", "item_id", "action_type")
    joined = profiled.join(acts, ["user_id", "merchant_id"], "inner")
    cols = (["label"] if labelled else []) + FEATURE_COLS
    return joined.select(*cols)


def format_examples(examples: DataFrame, cols: list[str], name: str = "line") -> DataFrame:
    """Add a comma-joined text form of ``cols``; a null field becomes an empty field."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
    return examples.withColumn(name, F.concat_ws(",", *parts))
