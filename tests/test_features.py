"""Behaviour features on the hand-written log: a duplicate row, a missing brand, a user who
only buys (3) and a user with only add-to-cart rows (4)."""

import re

from pyspark.sql import functions as F
import pytest

from cartwheel.operators import features as ft
from cartwheel.plans import behaviour
from cartwheel.plans import features as jobs
from cartwheel.operators.pair_features import count_tables, with_counts
from cartwheel.sources.tables import SCHEMAS

# (user, item, cat, merchant, brand, day, action, seq)
LOG = [
    (1, 10, 100, 7, 5, "0511", 0, 1),
    (1, 10, 100, 7, 5, "0511", 0, 2),
    (1, 11, 100, 7, 5, "0512", 0, 3),
    (1, 10, 100, 7, 5, "0601", 3, 4),
    (1, 10, 100, 7, 5, "1111", 2, 5),
    (1, 20, 200, 8, None, "0701", 0, 6),
    (2, 20, 200, 8, 6, "0702", 0, 7),
    (2, 20, 200, 8, 6, "1111", 2, 8),
    (3, 10, 100, 7, 5, "1111", 2, 9),
    (4, 30, 300, 9, 4, "0801", 1, 10),
    (5, 11, 100, 7, 5, "0901", 0, 11),
    (6, 21, 200, 8, 6, "0902", 0, 12),
]


@pytest.fixture
def log(spark, table_dir):
    d = table_dir(user_log=LOG)
    return d


def as_dict(df, key):
    return {r[key]: tuple(r)[1:] for r in df.collect()}


def test_action_counts_cover_every_action(spark, log):
    out = {(r[0], r[1], r[2]): r[3] for r in jobs.user_merchant_action_counts(spark, log).collect()}
    assert len(out) == 10
    assert out[(1, 7, 0)] == 3
    assert out[(4, 9, 1)] == 1


def test_pair_features_fill_zeros(spark, log):
    out = {(r[0], r[1]): tuple(r)[2:] for r in jobs.user_merchant_features(spark, log).collect()}
    assert len(out) == 6
    assert out[(1, 7)] == (3, 1, 1)
    assert out[(3, 7)] == (0, 0, 1)
    ref = {(r[0], r[1]): tuple(r)[2:] for r in jobs.user_merchant_features_reference(spark, log).collect()}
    assert ref == {(1, 7): (3, 1, 1)}


def test_user_features(spark, log):
    out = as_dict(jobs.user_features(spark, log), "user_id")
    assert set(out) == {1, 2, 3, 5, 6}
    assert out[1] == (3, 1, 1, 2, 1, 1, 2, 1, 1, 4, 1, 1)  # every click row counts, the copy included
    assert out[3] == (0, 0, 1, 0, 0, 1, 0, 0, 1, 0, 0, 1)


def test_merchant_totals_and_user_counts(spark, log):
    totals = as_dict(jobs.merchant_action_totals(spark, log), "merchant_id")
    assert totals == {7: (4, 1, 2), 8: (3, 0, 1)}
    users = as_dict(jobs.merchant_user_counts(spark, log, preview_rows=0), "merchant_id")
    assert users == {7: (2, 1, 2), 8: (3, 0, 1)}


def test_reference_keys_tie_rules(spark, table_dir):
    d = table_dir(user_log=[(1, 1, 1, 7, 1, "0101", 0, 1), (2, 2, 2, 8, 1, "0101", 2, 2)])
    users = [r[0] for r in jobs.user_item_counts_reference_keys(spark, d).collect()]
    merchants = [r[0] for r in jobs.merchant_user_counts_reference_keys(spark, d).collect()]
    assert users == [2]
    assert merchants == [7]


def test_reference_keys_drop_keys_outside_largest_slice(spark, log):
    out = as_dict(jobs.user_item_counts_reference_keys(spark, log), "user_id")
    assert 3 not in out and out[1] == (3, 1, 1)


def test_seller_header_alias(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    t = pa.table({"user_id": [1, 2], "item_id": [1, 2], "cat_id": [1, 1], "sellerid": [7, 7], "brand_id": [1, None],
                  "time_tamp": ["0101", "0102"], "action_type": pa.array([0, 2], pa.int32()), "seq": [1, 2]})
    pq.write_table(t, tmp_path / "user_log.parquet")
    out = as_dict(ft.merchant_user_counts(jobs.load_user_log(spark, str(tmp_path))), "merchant_id")
    assert out == {7: (1, 0, 1)}


def test_page_records(spark, log):
    import json

    page2 = jobs.page_records(spark, log, page=2, size=5).orderBy("pos").collect()
    assert [r.pos for r in page2] == [0, 1, 2, 3, 4]
    first = json.loads(page2[0].record)
    assert first["seq"] == 6 and first["brand_id"] is None and list(first) == [
        "user_id", "item_id", "cat_id", "merchant_id", "brand_id", "time_stamp", "action_type", "seq"]
    assert jobs.page_records(spark, log, page=0, size=5).count() == 5
    assert jobs.page_records(spark, log, page=9, size=5).count() == 0


def test_merged_reach_reads_stored_sketches_only(spark, tmp_path):
    import os

    from cartwheel.plans import activity
    from tests.conftest import DATA_ROOT

    data_dir, stored = os.path.join(DATA_ROOT, "sf0.01"), str(tmp_path / "sketches")
    activity.daily_reach_sketches(spark, data_dir, stored)
    log = spark.read.parquet(f"{data_dir}/user_log.parquet").where("time_stamp between '0901' and '1111'")
    exact = {r.merchant_id: r.n for r in log.groupBy("merchant_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    merged = {r.merchant_id: r.est_users for r in activity.merged_reach(spark, "no such folder", "0901", "1111", stored).collect()}
    assert set(merged) == set(exact)
    assert all(abs(merged[m] - n) <= max(0.05 * n, 2) for m, n in exact.items())


def test_large_logs_are_searched_for_pairs_without_sorting_them(spark, capsys):
    log = spark.createDataFrame([], SCHEMAS["user_log"])
    count_tables(log, spark.createDataFrame([(1,)], "user_id long"))[0].explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_pair_recency_does_not_sort_the_log(spark, table_dir, monkeypatch, capsys):
    folder = table_dir(user_log=LOG, train_pairs=[(1, 7, 0)], test_pairs=[(2, 8)])
    monkeypatch.setattr(behaviour, "store_and_reload", lambda spark, df, *_: df)
    behaviour.pair_recency_features(spark, folder).explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out


def test_a_large_log_is_grouped_in_tasks_of_bounded_size(spark):
    log = spark.createDataFrame([r[:8] for r in LOG], SCHEMAS["user_log"])
    assert ft.spread(log, 20 * ft.TASK_ROWS).rdd.getNumPartitions() == 20
    assert sorted(ft.user_features(log, 20 * ft.TASK_ROWS).collect()) == sorted(ft.user_features(log).collect())
    assert ft.user_features(log, 20 * ft.TASK_ROWS).rdd.getNumPartitions() == 20


def test_very_many_tasks_get_their_rows_in_two_steps(spark, capsys):
    log = spark.createDataFrame([r[:8] for r in LOG], SCHEMAS["user_log"])
    dealt = ft.spread(log, 300 * ft.TASK_ROWS, "user_id")
    assert dealt.rdd.getNumPartitions() == 300 and sorted(dealt.collect()) == sorted(log.collect())
    for counts in (ft.user_features, ft.user_merchant_features):
        counts(log, 300 * ft.TASK_ROWS).explain()
        plan = capsys.readouterr().out
        assert re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan) == ["300", "200"]


def test_a_large_log_is_searched_for_users_between_both_steps(spark, capsys):
    log = spark.createDataFrame([r[:8] for r in LOG], SCHEMAS["user_log"])
    users = spark.createDataFrame([(1,), (1,), (3,), (99,)], "user_id long")
    spark.conf.set("spark.sql.shuffle.partitions", 600)
    try:
        for total, steps in ((300, {"200", "300"}), (100, {"100"})):
            ft.user_features(log, total * ft.TASK_ROWS, users).explain()
            assert set(re.findall(r"hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out)) == steps
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 4)


def test_only_the_given_users_are_counted(spark, monkeypatch):
    log = spark.createDataFrame([r[:8] for r in LOG], SCHEMAS["user_log"])
    users = spark.createDataFrame([(1,), (1,), (3,), (99,), (None,)], "user_id long")
    expected = sorted(ft.user_features(log).where("user_id IN (1, 3)").collect())
    assert len(expected) == 2
    for task_rows in (ft.TASK_ROWS, 4, 2, 1):
        monkeypatch.setattr(ft, "TASK_ROWS", task_rows)
        assert sorted(ft.user_features(log, users=users).collect()) == expected


def test_users_with_very_many_rows_are_counted_apart(spark, monkeypatch):
    log = spark.createDataFrame([r[:8] for r in LOG], SCHEMAS["user_log"])
    expected = sorted(ft.user_features(log).collect())
    monkeypatch.setattr(ft, "TASK_ROWS", 2)
    assert sorted(ft.user_features(log).collect()) == expected


def test_pairs_of_a_large_log_are_counted_in_tasks_of_bounded_size_and_not_sorted(spark, capsys):
    log = spark.createDataFrame([r[:8] for r in LOG], SCHEMAS["user_log"])
    counts = ft.user_merchant_features(log, 20 * ft.TASK_ROWS)
    assert counts.rdd.getNumPartitions() == 20
    users, merchants, pairs = count_tables(log)
    with_counts(log.select("user_id", "merchant_id"), users, merchants, pairs).explain()
    assert capsys.readouterr().out.count("LeftOuter, BuildLeft") == 2
