"""Example-building jobs of the training pipeline: joins, sampling and the pair split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.functions.hashing import hash_uniform_sql
from cartwheel.operators.examples import FEATURE_COLS, example_rows, format_examples
from cartwheel.operators.sampling import poisson_sample, split_by_key
from cartwheel.plans.common import table
from cartwheel.sources.tables import load_user_log

SPLIT_SEED = 7

TRAINING_EXAMPLES_SQL = """
SELECT t.label, t.user_id, t.merchant_id, l.item_id, i.age_range, i.gender, l.action_type,
       concat_ws(',', t.label, t.user_id, t.merchant_id, l.item_id, i.age_range, i.gender, l.action_type) AS line
FROM train_pairs t
JOIN user_info i ON t.user_id = i.user_id
JOIN user_log l ON l.user_id = t.user_id AND l.merchant_id = t.merchant_id
WHERE t.label IS NOT NULL AND i.age_range IS NOT NULL AND i.gender IS NOT NULL
"""

SCORING_EXAMPLES_SQL = """
SELECT t.user_id, t.merchant_id, l.item_id, i.age_range, i.gender, l.action_type
FROM test_pairs t
JOIN user_info i ON t.user_id = i.user_id
JOIN user_log l ON l.user_id = t.user_id AND l.merchant_id = t.merchant_id
WHERE i.age_range IS NOT NULL AND i.gender IS NOT NULL
"""

SPLIT_PAIRS_SQL = f"""
SELECT user_id, merchant_id, label,
       CASE WHEN {hash_uniform_sql(SPLIT_SEED, 'user_id', 'merchant_id')} < 0.7 THEN 'train' ELSE 'test' END AS side
FROM train_pairs
"""


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled examples with their comma-joined text line, label first."""
    ex = example_rows(
        table(spark, data_dir, "train_pairs"), table(spark, data_dir, "user_info"), load_user_log(spark, data_dir), True
    )
    return format_examples(ex, ["label"] + FEATURE_COLS)


def scoring_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled examples for test pairs."""
    return example_rows(
        table(spark, data_dir, "test_pairs"), table(spark, data_dir, "user_info"), load_user_log(spark, data_dir), False
    )


def sample_log(spark: SparkSession, data_dir: str, fraction: float = 0.0001, seed: int = 100) -> DataFrame:
    """Poisson sample of the log with replacement, repeatable for a seed."""
    return poisson_sample(load_user_log(spark, data_dir), fraction, seed)


def split_pairs(spark: SparkSession, data_dir: str, share: float = 0.7, seed: int = SPLIT_SEED) -> DataFrame:
    """Every labelled pair row with its side; all rows of a pair share one side."""
    return split_by_key(table(spark, data_dir, "train_pairs"), ["user_id", "merchant_id"], share, seed)
