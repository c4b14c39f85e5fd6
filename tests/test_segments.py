"""Shopper segments and the report on pair features, against plain numpy."""

import os

import numpy as np
import pytest

from cartwheel.plans import consistency, segments
from cartwheel.operators.features import user_features
from cartwheel.sources.tables import load_user_log
from tests.conftest import DATA_ROOT

DATA = os.path.join(DATA_ROOT, "sf0.01")


def brute_report(rows):
    def mean(values):
        return np.mean(values) if values else None

    train, test = [v for s, _, v in rows if s == "train"], [v for s, _, v in rows if s == "test"]
    ones, zeros = ([v for s, label, v in rows if s == "train" and label == wanted] for wanted in (1, 0))
    drift = max(abs(np.mean(np.array(train) <= x) - np.mean(np.array(test) <= x)) for x in train + test) if train and test else None
    auc = np.mean([(a > b) + (a == b) / 2 for a in ones for b in zeros]) if ones and zeros else None
    return mean(train), mean(test), drift, auc


@pytest.mark.parametrize("groups", [("train", "test"), ("train",), ("test",), ()])
def test_feature_report_equals_brute_force(spark, groups):
    draw = np.random.default_rng(3)
    kinds = [("train", 1), ("train", 0), ("train", 0), ("train", None), ("test", None)]
    rows = [(*kinds[draw.integers(5)], int(draw.integers(6)), int(draw.integers(1000)), 4) for _ in range(120)]
    rows = [r for r in rows if r[0] in groups]
    pairs = spark.createDataFrame(rows, "split string, label int, few long, many long, same long")
    found = {r.feature: tuple(r)[1:] for r in segments.feature_report(pairs, ["few", "many", "same"]).collect()}
    for i, name in enumerate(["few", "many", "same"]):
        assert found[name] == pytest.approx(brute_report([(r[0], r[1], r[2 + i]) for r in rows]))


def test_every_feature_of_the_stored_pairs_is_reported(spark):
    found = segments.pair_feature_report(spark, DATA).collect()
    assert len(found) == 21 and all(0 <= r.drift <= 1 and 0 <= r.auc <= 1 for r in found)


def test_segments_are_near_their_means_and_tight(spark, tmp_path):
    out = str(tmp_path / "segments")
    found = {r.user_id: r for r in segments.segment_shoppers(spark, DATA, out_dir=out).collect()}
    counts = user_features(load_user_log(spark, DATA)).toPandas().set_index("user_id")
    assert set(found) == set(counts.index)
    x = np.log1p(counts.to_numpy(float))
    x = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)
    of = np.array([found[u].segment for u in counts.index])
    assert of.min() >= 0 and of.max() < 8
    used = np.unique(of)
    means = np.array([x[of == s].mean(0) for s in used])
    apart = np.linalg.norm(x[:, None] - means, axis=2)
    own = apart[np.arange(len(x)), np.searchsorted(used, of)]
    assert np.allclose(own, [found[u].distance for u in counts.index])
    assert np.mean(own <= apart.min(1) + 1e-9) >= 0.95

    scale, stored = (spark.read.parquet(f"{out}/{name}") for name in ("scale", "means"))
    again = segments.place_shoppers(segments.scaled(user_features(load_user_log(spark, DATA)), scale), stored).collect()
    assert np.mean([found[r.user_id].segment == r.segment for r in again]) >= 0.95


def test_few_or_no_shoppers_have_segments_too(spark, table_dir):
    assert segments.segment_shoppers(spark, table_dir(user_log=[])).count() == 0
    log = [(1, 1, 1, 1, 1, "0511", 0, 1), (2, 1, 1, 1, 1, "0511", 0, 2)]
    log += [(3, i, i, i, 1, "1111", 2, 10 + i) for i in range(50)]  # far from the others
    found = {r.user_id: r for r in segments.segment_shoppers(spark, table_dir(user_log=log)).collect()}
    assert found[1].segment == found[2].segment != found[3].segment
    assert all(r.distance == pytest.approx(0) for r in found.values())


def test_checks_without_keys_are_reported(spark, table_dir, tmp_path):
    data_dir = table_dir(user_log=[], user_info=[(1, 2, None), (1, None, 1), (1, 3, 1)], train_pairs=[], test_pairs=[])
    found = {r.check_name: tuple(r)[1:] for r in consistency.input_consistency_report(spark, data_dir, out_dir=str(tmp_path / "keys")).collect()}
    assert found == {c: (1, 1) if c == "profile_conflict" else (0, 0) for c in consistency.CHECKS}
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "keys")).where("failed = 'true'").select("check_name", "user_id").collect()] == [("profile_conflict", 1)]
