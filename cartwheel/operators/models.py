"""Classifiers over example tables with Spark ML, and their evaluation.

Every feature is used as a raw continuous number, identifiers included, as the original
training job did.  Evaluation is plain aggregation over prediction tables, so it scales with
the held-out side and never collects rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_NAMES = ("svm", "random_forest", "logistic_regression", "decision_tree")


def assemble(df: DataFrame, feature_cols: Sequence[str], out: str = "features") -> DataFrame:
    """A dense vector column of ``feature_cols`` as doubles, plus ``label`` as a double if present."""
    casted = df
    for c in feature_cols:
        casted = casted.withColumn(f"_f_{c}", F.col(c).cast("double"))
    assembler = VectorAssembler(inputCols=[f"_f_{c}" for c in feature_cols], outputCol=out, handleInvalid="keep")
    vec = assembler.transform(casted).drop(*[f"_f_{c}" for c in feature_cols])
    if "label" in df.columns:
        vec = vec.withColumn("label_d", F.col("label").cast("double"))
    return vec


def estimator(name: str, seed: int = 42):
    """The classifier of one model name with the training job's hyperparameters."""
    common = dict(featuresCol="features", labelCol="label_d")
    if name == "svm":
        return LinearSVC(maxIter=20, regParam=0.01, fitIntercept=False, threshold=0.0, **common)
    if name == "random_forest":
        return RandomForestClassifier(
            numTrees=3, maxDepth=4, maxBins=32, impurity="gini", featureSubsetStrategy="auto", seed=seed, **common
        )
    if name == "logistic_regression":
        return LogisticRegression(fitIntercept=False, family="auto", **common)
    if name == "decision_tree":
        return DecisionTreeClassifier(maxDepth=10, maxBins=30, impurity="gini", seed=seed, **common)
    raise ValueError(f"unknown model {name!r}")


def fit(name: str, vectors: DataFrame):
    """One model fitted on ``vectors``.

    The SVM is told that there are two labels, as it would refuse a small sample that has only label 0.
    """
    if name == "svm":
        vectors = vectors.withMetadata("label_d", {"ml_attr": {"type": "nominal", "vals": ["0", "1"]}})
    return estimator(name).fit(vectors)


def predict(model, vectors: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``prediction`` and, for probabilistic models, ``prob`` of label 1."""
    scored = model.transform(vectors)
    cols = [F.col(c) for c in keep] + [F.col("prediction").cast("double").alias("prediction")]
    if "probability" in scored.columns:
        cols.append(F.get(vector_to_array("probability"), F.lit(1)).alias("prob"))
    return scored.select(*cols)


def constant_predictions(vectors: DataFrame, keep: Sequence[str], value: float = 0.0) -> DataFrame:
    """Predictions of a constant model, used when the training side is empty."""
    return vectors.select(*[F.col(c) for c in keep], F.lit(float(value)).alias("prediction"), F.lit(float(value)).alias("prob"))


def error_summary(predictions: DataFrame, model_name: str) -> DataFrame:
    """n_test, n_wrong and error = n_wrong / n_test (0 when there are no test rows)."""
    agg = predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("label").cast("double") != F.col("prediction")).alias("n_wrong"),
    )
    return agg.select(
        F.lit(model_name).alias("model"),
        "n_test",
        "n_wrong",
        F.when(F.col("n_test") > 0, F.col("n_wrong") / F.col("n_test")).otherwise(F.lit(0.0)).alias("error"),
    )


def confusion_counts(predictions: DataFrame, model_name: str) -> DataFrame:
    """Held-out rows per (label, prediction); overall precision equals accuracy."""
    return predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(model_name).alias("model"), F.col("label").cast("int"), "prediction", "n"
    )


def classification_metrics(predictions: DataFrame, model_name: str) -> DataFrame:
    """Overall precision (which equals accuracy for single-label prediction), recall and counts."""
    agg = predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label").cast("double") == F.col("prediction")).alias("correct"),
    )
    return agg.select(
        F.lit(model_name).alias("model"),
        "n",
        F.when(F.col("n") > 0, F.col("correct") / F.col("n")).alias("precision"),
        F.when(F.col("n") > 0, F.col("correct") / F.col("n")).alias("accuracy"),
    )


def describe_tree_model(model, model_name: str) -> list[tuple]:
    """(model, tree, depth, num_nodes, rules) for each tree of a fitted tree or forest."""
    trees = getattr(model, "trees", None) or [model]
    return [(model_name, i, t.depth, t.numNodes, t.toDebugString) for i, t in enumerate(trees)]
