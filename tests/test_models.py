"""Every classifier must learn a planted rule: label = 1 exactly when x > 0."""

import random

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import models as md


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(17)
    rows = []
    for i in range(2000):
        x = rng.uniform(1, 2) * rng.choice([-1, 1])
        rows.append((i, i % 97, 1 if x > 0 else 0, x, rng.uniform(-1, 1), rng.uniform(-1, 1)))
    df = spark.createDataFrame(rows, "user_id long, merchant_id long, label int, x double, n1 double, n2 double")
    vec = md.assemble(df, ["x", "n1", "n2"])
    return vec.where(F.col("user_id") % 10 < 7), vec.where(F.col("user_id") % 10 >= 7)


@pytest.mark.parametrize("name", md.MODEL_NAMES)
def test_model_learns_planted_rule(spark, planted, name):
    train, test = planted
    model = md.estimator(name).fit(train)
    preds = md.predict(model, test, ["user_id", "merchant_id", "label"])
    err = md.error_summary(preds, name).collect()[0]
    assert err.n_test == test.count()
    assert 1 - err.error >= 0.95


def test_error_and_confusion_laws(spark):
    preds = spark.createDataFrame(
        [(1, 1, 1, 1.0), (2, 1, 0, 1.0), (3, 1, 0, 0.0), (4, 1, 1, 0.0)],
        "user_id long, merchant_id long, label int, prediction double",
    )
    err = md.error_summary(preds, "m").collect()[0]
    assert (err.n_test, err.n_wrong, err.error) == (4, 2, 0.5)
    conf = {(r.label, r.prediction): r.n for r in md.confusion_counts(preds, "m").collect()}
    assert sum(conf.values()) == 4 and conf[(1, 1.0)] == 1
    empty = md.error_summary(preds.limit(0), "m").collect()[0]
    assert (empty.n_test, empty.error) == (0, 0.0)


def test_scores_every_test_pair(spark):
    import os

    from cartwheel.plans.models import score_test_pairs
    from tests.conftest import DATA_ROOT

    data_dir = os.path.join(DATA_ROOT, "sf0.01")
    scores = score_test_pairs(spark, data_dir)
    pairs = spark.read.parquet(f"{data_dir}/test_pairs.parquet").select("user_id", "merchant_id").distinct()
    assert scores.count() == pairs.count()
    assert scores.where("prob IS NULL OR prob < 0 OR prob > 1").count() == 0


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Invented shoppers: those who acted on many items bought again."""
    from tests.conftest import arrow_schema

    import pyarrow as pa
    import pyarrow.parquet as pq

    rng = random.Random(3)
    tables = {name: [] for name in ("user_log", "user_info", "train_pairs", "test_pairs")}
    for user in range(200):
        merchant, label = user % 9, int(user % 3 == 0)
        tables["user_info"].append((user, 1 + label * 5, user % 2))
        tables["train_pairs" if user < 150 else "test_pairs"].append((user, merchant, label))
        for _ in range(1 + label * 12):
            tables["user_log"].append((user, rng.randrange(90), 1, merchant, 1, "1110", rng.choice((0, 2, 3)), len(tables["user_log"])))
    tables["train_pairs"] += [(5000, 1, None), (1, 1, 0)]
    path = tmp_path_factory.mktemp("shop")
    for name, rows in tables.items():
        schema = arrow_schema(name)
        pq.write_table(pa.table({f.name: [r[i] for r in rows] for i, f in enumerate(schema)}, schema=schema), path / f"{name}.parquet")
    return str(path)


def test_training_jobs_predict_every_held_out_example(spark, shop):
    from cartwheel.plans import examples, models

    held_out = {(r.user_id, r.merchant_id) for r in examples.split_pairs(spark, shop).where("side = 'test' AND label IS NOT NULL").collect()}
    log = spark.read.parquet(f"{shop}/user_log.parquet")
    n = sum((r.user_id, r.merchant_id) in held_out for r in log.collect())
    for job in (models.train_random_forest, models.train_decision_tree, models.train_logistic, models.train_svm):
        found = job(spark, shop).collect()
        assert len(found) == n and {(r.user_id, r.merchant_id) for r in found} <= held_out
        if job in (models.train_random_forest, models.train_decision_tree):
            assert sum(r.label == r.prediction for r in found) > 0.95 * n


def test_model_reports_count_every_held_out_example(spark, shop):
    from cartwheel.plans import models

    n = models.train_svm(spark, shop).count()
    report = models.model_error_report(spark, shop).groupBy("model").agg(F.sum("n").alias("n")).collect()
    assert {r.model: r.n for r in report} == dict.fromkeys(md.MODEL_NAMES, n)
    compared = {r.model: r for r in models.train_and_compare_models(spark, shop, fraction=3.0).collect()}
    assert set(compared) == set(md.MODEL_NAMES) and all(r.n_test > 0 for r in compared.values())
    assert compared["decision_tree"].error < 0.05
    trees = models.describe_trees(spark, shop).collect()
    assert [(r.model, r.tree) for r in trees] == [("random_forest", 0), ("random_forest", 1), ("random_forest", 2), ("decision_tree", 0)]
    assert all("Predict" in r.rules for r in trees)


def test_scores_rank_repeat_buyers_first_and_are_calibrated(spark, shop):
    from cartwheel.plans import models

    scores = {r.user_id: r.prob for r in models.score_test_pairs(spark, shop).collect()}
    again, never = ([p for u, p in scores.items() if (u % 3 == 0) == repeat] for repeat in (True, False))
    assert min(again) > max(never)
    groups = models.score_test_pairs_calibration(spark, shop).orderBy("decile").collect()
    assert [g.decile for g in groups] == list(range(1, 11))
    assert max(g.n_pairs for g in groups) - min(g.n_pairs for g in groups) <= 1
    assert all(a.max_prob <= b.min_prob for a, b in zip(groups, groups[1:]))
    assert groups[-1].repeat_rate == 1 and groups[0].repeat_rate == 0


def test_calibration_of_few_pairs_and_without_labels(spark, shop, tmp_path):
    from cartwheel.plans import models

    scored = spark.createDataFrame([(0.5, 1), (0.5, 0), (0.1, 0)], "prob double, label int")
    assert sorted((r.n_pairs, r.n_repeat) for r in models.calibration(scored).collect())[0][0] == 1
    assert models.calibration(scored.limit(0)).collect() == []
    unlabelled = spark.createDataFrame([(1, 2, None)], "user_id long, merchant_id long, label int")
    assert models.fit_scorer(unlabelled.withColumns({c: F.lit(1) for c in models.COUNT_COLUMNS})) is None
    assert models.pair_probabilities(None, unlabelled).collect() == [(1, 2, 0.0)]


@pytest.mark.parametrize("label", [0, 1])
def test_models_fit_a_sample_with_a_single_label(spark, label):
    from cartwheel.plans.models import fit_and_predict

    rows = spark.createDataFrame([(u, u % 3, label, float(u)) for u in range(1, 6)], "user_id long, merchant_id long, label int, x double")
    vectors = md.assemble(rows, ["x"])
    for name in md.MODEL_NAMES:
        _, predictions = fit_and_predict(vectors, vectors, name)
        assert [r.prediction for r in predictions.collect()] == [label] * 5
