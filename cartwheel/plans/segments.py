"""Jobs that look at the features themselves: shopper segments, and how telling each pair feature is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.operators.features import user_features
from cartwheel.operators.pair_features import COUNT_COLUMNS
from cartwheel.plans.common import store_and_reload
from cartwheel.plans.models import extract_pair_features
from cartwheel.session import job_dir
from cartwheel.sources.tables import load_user_log

#: Segmentations tried from different random starts; the tightest is kept.
STARTS = 4


def scaling(counts: DataFrame) -> DataFrame:
    """One row: mean and deviation of ln(1 + count) for each count column, in arrays; deviation 0 if constant."""
    logs = [F.log1p(F.col(c).cast("double")) for c in counts.columns if c != "user_id"]
    deviations = [F.when(F.min(x) == F.max(x), 0.0).otherwise(F.stddev_pop(x)) for x in logs]
    return counts.agg(F.array(*[F.avg(x) for x in logs]).alias("mean"), F.array(*deviations).alias("deviation"))


def scaled(counts: DataFrame, scale: DataFrame) -> DataFrame:
    """(user_id, point): every shopper's log counts as deviations from the mean by ``scale``, which has one row."""
    mean, deviation = scale.first()
    point = [
        (F.log1p(F.col(c).cast("double")) - m) / d if d else F.lit(0.0)
        for c, m, d in zip([c for c in counts.columns if c != "user_id"], mean or [], deviation or [])
    ]
    return counts.select("user_id", F.array(*point).cast("array<double>").alias("point"))


def _distance(a: Column, b: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x))


def segment_means(points: DataFrame) -> DataFrame:
    """The mean point of each segment of (user_id, point, segment)."""
    each = points.select("segment", F.posexplode("point").alias("i", "x")).groupBy("segment", "i").agg(F.avg("x").alias("x"))
    return each.groupBy("segment").agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "x"))), lambda p: p["x"]).alias("mean"))


def place_shoppers(points: DataFrame, means: DataFrame) -> DataFrame:
    """Put shoppers (user_id, point) into the segment with the nearest stored mean."""
    listed = F.array(*[F.struct(F.array(*map(F.lit, r.mean)).alias("mean"), F.lit(r.segment).alias("segment")) for r in means.collect()])
    nearest = F.array_min(F.transform(listed, lambda s: F.struct(_distance(F.col("point"), s["mean"]).alias("distance"), s["segment"].alias("segment"))))
    return points.select("user_id", nearest.alias("near")).select("user_id", "near.segment", "near.distance")


def segment_shoppers(spark: SparkSession, data_dir: str, k: int = 8, out_dir: str | None = None) -> DataFrame:
    """Group all shoppers into at most ``k`` segments by their log counts.

    Stores the segments' means as ``means`` and the scale of the counts as ``scale``, by which
    ``scaled`` and ``place_shoppers`` put new shoppers into these segments, and the table itself.
    """
    base = out_dir or job_dir(spark, "shopper_segments")
    counts = store_and_reload(spark, user_features(load_user_log(spark, data_dir)), "shopper_counts")
    scale = store_and_reload(spark, scaling(counts), "segment_scale", f"{base}/scale")
    points = store_and_reload(spark, scaled(counts, scale), "shopper_points")
    if points.isEmpty():
        placed = points.withColumn("segment", F.lit(0))
    else:
        vectors = points.withColumn("features", array_to_vector("point"))
        # The row solver also takes fewer than k different points.
        means = KMeans(k=k, maxIter=100, tol=1e-5, initSteps=5, solver="row", predictionCol="segment")
        fits = [means.setSeed(seed).fit(vectors) for seed in range(STARTS)]
        placed = min(fits, key=lambda model: model.summary.trainingCost).transform(vectors).drop("features")
    placed = store_and_reload(spark, placed, "placed_shoppers")
    means = store_and_reload(spark, segment_means(placed), "segment_means", f"{base}/means")
    table = placed.join(F.broadcast(means), "segment").select("user_id", "segment", _distance(F.col("point"), F.col("mean")).alias("distance"))
    return store_and_reload(spark, table, "shopper_segments", f"{base}/shoppers")


def feature_report(pairs: DataFrame, features: Sequence[str]) -> DataFrame:
    """Means, drift and AUC of count features over pairs (split, label).

    ``drift`` is the largest distance between the cumulative shares of train and test pairs, ``auc`` the
    chance that a repeat buyer has the larger value, ties counting half.  Pairs are first counted by
    value.  Different counts add up: n of them need at least n * n / 2 log rows, so even a log of 10^12 rows
    leaves each feature's window only about a million values.
    """
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("long").alias("value")) for c in features])
    train = F.col("split") == "train"
    kinds = {"train": train, "test": ~train, "repeat": train & (F.col("label") == 1), "single": train & (F.col("label") == 0)}
    by_value = pairs.select("split", "label", F.inline(values)).groupBy("feature", "value").agg(*[F.count_if(c).alias(k) for k, c in kinds.items()])
    upto = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("feature")

    def share(kind: str) -> Column:
        return F.try_divide(F.sum(kind).over(upto), F.sum(kind).over(whole))

    steps = by_value.withColumns({
        "gap": F.abs(share("train") - share("test")),
        "wins": F.try_divide(F.col("repeat"), F.sum("repeat").over(whole)) * (share("single") - F.try_divide(F.col("single"), F.sum("single").over(whole)) / 2),
    })

    def mean(kind: str) -> Column:
        return F.try_divide(F.sum(F.col("value").cast("double") * F.col(kind)), F.sum(kind))

    found = steps.groupBy("feature").agg(
        mean("train").alias("mean_train"), mean("test").alias("mean_test"), F.max("gap").alias("drift"), F.sum("wins").alias("auc")
    )
    return pairs.sparkSession.createDataFrame([(c,) for c in features], "feature string").join(found, "feature", "left")


def pair_feature_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which pair features tell repeat buyers from others, and which differ between train and test pairs; stored."""
    return store_and_reload(spark, feature_report(extract_pair_features(spark, data_dir), COUNT_COLUMNS), "pair_feature_report", out_dir)
