"""Training, comparison and scoring jobs of the repeat-buyer model."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import models as md
from cartwheel.operators.examples import FEATURE_COLS, example_rows
from cartwheel.operators.ordered import sorted_position
from cartwheel.operators.pair_features import COUNT_COLUMNS, pair_feature_table
from cartwheel.operators.sampling import poisson_sample, split_by_key
from cartwheel.plans.common import store_and_reload, table
from cartwheel.plans.examples import SPLIT_SEED
from cartwheel.plans.features import table_counts
from cartwheel.session import job_dir
from cartwheel.sources.tables import load_user_log

log = logging.getLogger("cartwheel")

PAIR = ["user_id", "merchant_id"]


def split_examples(examples: DataFrame, share: float = 0.7, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """Training and held-out feature vectors, split by pair, so that a pair's rows share one side.

    The split is stored once: fitting and predicting read it instead of joining the log again.
    """
    sides = store_and_reload(examples.sparkSession, split_by_key(examples, PAIR, share, seed), "training_split")
    vec = md.assemble(sides, FEATURE_COLS)
    return vec.where(F.col("side") == "train"), vec.where(F.col("side") == "test")


def labelled_examples(spark: SparkSession, data_dir: str, log_df: DataFrame | None = None) -> DataFrame:
    return example_rows(
        table(spark, data_dir, "train_pairs"),
        table(spark, data_dir, "user_info"),
        log_df if log_df is not None else load_user_log(spark, data_dir),
        True,
    )


def fit_and_predict(train: DataFrame, test: DataFrame, name: str, model_dir: str | None = None):
    """Fit one model on ``train`` and predict ``test``; a constant 0 model if train is empty."""
    keep = PAIR + ["label"]
    if train.isEmpty():
        log.warning("no training rows for %s; predicting 0 for every held-out row", name)
        return None, md.constant_predictions(test, keep)
    model = md.fit(name, train)
    if model_dir:
        model.write().overwrite().save(model_dir)
    return model, md.predict(model, test, keep)


def _train_one(spark: SparkSession, data_dir: str, name: str, out_dir: str | None) -> DataFrame:
    train, test = split_examples(labelled_examples(spark, data_dir))
    _, preds = fit_and_predict(train, test, name, out_dir or job_dir(spark, f"model_{name}"))
    cols = PAIR + [F.col("label").cast("int").alias("label"), "prediction"]
    if name == "logistic_regression":
        cols.append("prob")
    return preds.select(*cols)


def train_svm(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Linear SVM (20 iterations, L2 0.01, no intercept); held-out predictions."""
    return _train_one(spark, data_dir, "svm", out_dir)


def train_random_forest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Random forest (3 trees, depth 4, 32 bins, Gini); held-out predictions."""
    return _train_one(spark, data_dir, "random_forest", out_dir)


def train_logistic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logistic regression by L-BFGS without intercept; held-out predictions and probabilities."""
    return _train_one(spark, data_dir, "logistic_regression", out_dir)


def train_decision_tree(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decision tree (depth 10, 30 bins, Gini); held-out predictions."""
    return _train_one(spark, data_dir, "decision_tree", out_dir)


def _fit_all(train: DataFrame, test: DataFrame, spark: SparkSession) -> dict:
    out = {}
    for name in md.MODEL_NAMES:
        out[name] = fit_and_predict(train, test, name, job_dir(spark, f"model_{name}"))
    return out


def model_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts (model, label, prediction, n) of the four models on one held-out side."""
    train, test = split_examples(labelled_examples(spark, data_dir))
    parts = [md.confusion_counts(preds, name) for name, (_, preds) in _fit_all(train, test, spark).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return store_and_reload(spark, out, "model_error_report")


def describe_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned rules of the fitted forest and tree, one row per tree."""
    train, _ = split_examples(labelled_examples(spark, data_dir))
    rows = []
    for name in ("random_forest", "decision_tree"):
        if train.isEmpty():
            break
        model = md.estimator(name).fit(train)
        rows.extend(md.describe_tree_model(model, name))
    for r in rows:
        print(f"{r[0]} tree {r[1]} (depth {r[2]}, {r[3]} nodes)\n{r[4]}")
    return spark.createDataFrame(rows, "model string, tree int, depth int, num_nodes int, rules string")


def train_and_compare_models(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.0001,
    sample_seed: int = 100,
    share: float = 0.7,
    split_seed: int = SPLIT_SEED,
) -> DataFrame:
    """End-to-end training job: counts, sample, examples, one stored split, four fits, errors."""
    for row in table_counts(spark, data_dir).collect():
        print(f"{row['table_name']}: {row['row_count']} rows")
    sampled = poisson_sample(load_user_log(spark, data_dir), fraction, sample_seed)
    examples = labelled_examples(spark, data_dir, sampled)
    train, test = split_examples(examples, share, split_seed)
    parts = []
    for name, (_, preds) in _fit_all(train, test, spark).items():
        parts.append(md.error_summary(preds, name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    result = store_and_reload(spark, out, "train_and_compare_models")
    for row in result.collect():
        print(f"{row['model']}: error {row['error']:.4f} ({row['n_wrong']} of {row['n_test']})")
    return result


def extract_pair_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feature rows of every train and test pair, stored as separate train and test tables."""
    feats = pair_feature_table(
        load_user_log(spark, data_dir),
        table(spark, data_dir, "user_info"),
        table(spark, data_dir, "train_pairs"),
        table(spark, data_dir, "test_pairs"),
    )
    base = out_dir or job_dir(spark, "pair_features")
    feats.write.mode("overwrite").partitionBy("split").parquet(base)
    stored = spark.read.parquet(base)
    return stored.select(*[c for c in feats.columns])


# Pair, user and merchant behaviour counts, pooled into one score per level.
SCORE_GROUPS = {
    "s_pair": [c for c in COUNT_COLUMNS if c.startswith("um_")],
    "s_user": [c for c in COUNT_COLUMNS if c.startswith("u_")],
    "s_merchant": [c for c in COUNT_COLUMNS if c.startswith("m_")],
}


def pair_vectors(df: DataFrame) -> DataFrame:
    """Model input of the pair table: the mean log-count of each level (pair, user, merchant).

    Every behaviour count leans the same way on repeat buying, and each is weak alone;
    pooling them per level keeps the model to three stable inputs.
    """
    pooled = df
    for name, cols in SCORE_GROUPS.items():
        pooled = pooled.withColumn(
            name, sum(F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")) for c in cols) / F.lit(len(cols))
        )
    return md.assemble(pooled, list(SCORE_GROUPS))


def repeat_buyer_classifier() -> LogisticRegression:
    """Regularised logistic regression on the pooled scores, the classifier used for scoring pairs."""
    return LogisticRegression(featuresCol="features", labelCol="label_d", regParam=1.0)


def fit_scorer(labelled: DataFrame) -> LogisticRegressionModel | None:
    """The classifier fitted on labelled pairs with their counts; None if there are none."""
    vectors = pair_vectors(labelled.where("label IS NOT NULL"))
    return None if vectors.isEmpty() else repeat_buyer_classifier().fit(vectors)


def pair_probabilities(model: LogisticRegressionModel | None, pairs: DataFrame, keep: Sequence[str] = PAIR) -> DataFrame:
    """``keep`` and the probability ``prob`` of buying again; 0 for all pairs if no model could be fitted."""
    if model is None:
        return pairs.select(*keep, F.lit(0.0).alias("prob"))
    return md.predict(model, pair_vectors(pairs), keep).select(*keep, F.coalesce("prob", F.lit(0.0)).alias("prob"))


def score_test_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Probability of buying again for every distinct test pair, from a model fit on train pairs."""
    feats = extract_pair_features(spark, data_dir)
    model = fit_scorer(feats.where("split = 'train'"))
    base = out_dir or job_dir(spark, "score_test_pairs")
    if model:
        model.write().overwrite().save(f"{base}/model")
    return store_and_reload(spark, pair_probabilities(model, feats.where("split = 'test'")), "pair_scores", f"{base}/scores")


def calibration(scored: DataFrame, groups: int = 10) -> DataFrame:
    """Predicted against actual repeat rate of scored pairs (prob, label), in groups of equal size by ``prob``."""
    ranked = sorted_position(scored.select("prob", "label"), [], [F.col("prob")])
    total = ranked.agg(F.count(F.lit(1))).scalar()
    decile = (F.floor(F.col("pos") * groups / total) + 1).cast("int")
    return ranked.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.min("prob").alias("min_prob"), F.avg("prob").alias("mean_prob"), F.max("prob").alias("max_prob"),
        F.count_if(F.col("label") == 1).alias("n_repeat"),
    ).withColumn("repeat_rate", F.col("n_repeat") / F.col("n_pairs"))


def score_test_pairs_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How reliable the scores are: fitted on a share of the labelled pairs, tested on the others."""
    pairs = extract_pair_features(spark, data_dir).where("split = 'train' AND label IS NOT NULL")
    sides = split_by_key(pairs, PAIR, 0.7, SPLIT_SEED)
    model = fit_scorer(sides.where("side = 'train'"))
    return calibration(pair_probabilities(model, sides.where("side = 'test'"), [*PAIR, "label"]))
