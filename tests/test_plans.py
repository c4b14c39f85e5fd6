"""Physical plans: no Python in batch feature and set jobs, no nested loop in radius searches,
top-k filters limited before the shuffle, and filters pushed into the scan."""

import os

import pytest

from cartwheel.plans import activity, features, geo, store
from tests.conftest import DATA_ROOT

DATA = os.path.join(DATA_ROOT, "sf0.01")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        features.merchant_user_counts_reference_keys,
        features.user_merchant_action_counts,
        features.merchant_daily_user_counts,
        features.recent_items_from_log,
        store.audience_membership,
        store.merchant_rank_in_category,
        store.running_click_counters,
        store.recent_item_lists,
        store.profile_records,
        activity.daily_active_counts,
        geo.pair_distances,
        geo.merchants_near_users,
    ],
    ids=lambda j: j.__name__,
)
def test_batch_plans_stay_in_the_jvm(spark, job):
    p = plan(job(spark, DATA))
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


@pytest.mark.parametrize("job", [geo.merchants_near_users, geo.nearby_sites], ids=lambda j: j.__name__)
def test_radius_search_is_an_equi_join(spark, job):
    p = plan(job(spark, DATA))
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_top_k_is_limited_per_group_before_the_window(spark):
    df = features.top_merchants_by_purchases(spark, DATA)
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    from cartwheel.operators import features as ft
    from cartwheel.sources.tables import load_user_log

    p = plan(ft.merchant_user_counts(load_user_log(spark, DATA)))
    assert "PushedFilters: [In(action_type" in p or "action_type IN" in p or "In(action_type" in p
