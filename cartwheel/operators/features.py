"""Behaviour counts per user, merchant and user-merchant pair.

Action codes in the log: 0 click, 1 add-to-cart (never used by the features), 2 purchase,
3 favourite.  Every count here is built from partial (map-side) aggregates so a hot merchant
or a heavy user never lands whole in one task: distinct counts first group on the full
(entity, action, value) key, which spreads a hot entity over all reducers, and only the
already-collapsed rows are regrouped by entity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLICK, CART, PURCHASE, FAVOR = 0, 1, 2, 3
# Output suffix and action code of the three actions the features use, in column order.
FEATURE_ACTIONS = (("click", CLICK), ("favor", FAVOR), ("purchase", PURCHASE))
FEATURE_CODES = [code for _, code in FEATURE_ACTIONS]

#: About how many log rows a task groups.
TASK_ROWS = 1 << 18

#: To more tasks than this, Spark sorts what a task sends in memory; to fewer, it writes each row at once.
DIRECT_TASKS = 200


def spread(rows: DataFrame, total: int, *keys: str, among: DataFrame | None = None) -> DataFrame:
    """Log rows dealt anew by ``keys``, if their ``total`` is large, so that one task's groups fit its memory.

    The number of tasks follows the number of rows, where shuffles have a fixed one.  Rows that are then
    grouped by these keys, or by more columns, stay in their tasks.  Many tasks get their rows in two steps,
    so that no task has to sort a whole piece of the log, which may have many million rows, to send it.
    With ``among``, only rows whose keys are in that table stay; the others go no further than the first step.
    """
    if total <= TASK_ROWS:
        return rows if among is None else _rows_among(rows, among.distinct(), keys)
    tasks = max(-(-total // TASK_ROWS), rows.sparkSession.sparkContext.defaultParallelism)
    first = min(tasks, DIRECT_TASKS)
    if among is not None or first < tasks:
        # The condition always holds. Without it, Spark would merge both steps into one, or join before the first.
        rows = rows.repartition(first, *keys).where(F.spark_partition_id() >= 0)
        if among is not None:
            rows = _rows_among(rows, among.repartition(first, *keys).distinct(), keys)
        if first == tasks:
            return rows
    return rows.repartition(tasks, *keys)


def _rows_among(rows: DataFrame, found: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose ``keys`` are in ``found``, by a hash join: it keeps these few in memory and lets the rows
    pass, where a merge join would sort them."""
    return rows.join(found.hint("shuffle_hash"), list(keys), "left_semi")


def feature_rows(log: DataFrame) -> DataFrame:
    """Log rows of the three feature actions (action 1 never creates a feature row)."""
    return log.where(F.col("action_type").isin(FEATURE_CODES))


def action_slice(log: DataFrame, code: int, keys: list[str], measure: str, name: str) -> DataFrame:
    """One action's rows with ``measure`` renamed for that action (e.g. ``item_id`` -> ``item_click``)."""
    return log.where(F.col("action_type") == code).select(*keys, F.col(measure).alias(name))


def fill_zero(df: DataFrame, cols: list[str]) -> DataFrame:
    """Counts missing after a left join become 0."""
    return df.na.fill(0, cols)


def _count_if_action(code: int, value: Column | None = None) -> Column:
    hit = F.col("action_type") == code
    if value is None:
        return F.count_if(hit)
    return F.sum(F.when(hit, value).otherwise(F.lit(0)))


def user_merchant_action_counts(log: DataFrame) -> DataFrame:
    """Rows per (user, merchant, action) for every action code, copies included."""
    return log.groupBy("user_id", "merchant_id", "action_type").agg(F.count(F.lit(1)).alias("action_count"))


def user_merchant_features(log: DataFrame, total: int | None = None) -> DataFrame:
    """click_action, favor_action, purchase_action per pair with any of the three actions.

    ``total`` bounds the number of log rows, if it is known.
    """
    rows = feature_rows(log).select("user_id", "merchant_id", "action_type")
    return (
        spread(rows, log.count() if total is None else total, "user_id", "merchant_id")
        .groupBy("user_id", "merchant_id")
        .agg(*[_count_if_action(code).alias(f"{name}_action") for name, code in FEATURE_ACTIONS])
    )


def user_merchant_features_reference(log: DataFrame) -> DataFrame:
    """Pair counts restricted to pairs with at least one click, favourite and purchase."""
    pairs = user_merchant_features(log)
    return pairs.where(
        (F.col("click_action") > 0) & (F.col("favor_action") > 0) & (F.col("purchase_action") > 0)
    )


def action_totals(pair_features: DataFrame, key: str) -> DataFrame:
    """Sum pair counts per ``key``: num_of_click, num_of_favor, num_of_purchase."""
    return pair_features.groupBy(key).agg(
        *[F.sum(f"{name}_action").cast("long").alias(f"num_of_{name}") for name, _ in FEATURE_ACTIONS]
    )


def merchant_action_totals(log: DataFrame) -> DataFrame:
    """Rows of each feature action per merchant, straight from the log in one aggregation."""
    return (
        feature_rows(log)
        .groupBy("merchant_id")
        .agg(*[_count_if_action(code).alias(f"num_of_{name}") for name, code in FEATURE_ACTIONS])
    )


def distinct_per_action(log: DataFrame, key: str, value: str, prefix: str) -> DataFrame:
    """Distinct ``value`` per ``key`` for each feature action: ``{prefix}_click`` etc.

    Deduplicate on (key, action, value) first - a shuffle keyed on all three columns with
    map-side combining - then count the surviving rows per key.
    """
    distinct = feature_rows(log).select(key, "action_type", value).distinct()
    return distinct.groupBy(key).agg(
        *[_count_if_action(code).alias(f"{prefix}_{name}") for name, code in FEATURE_ACTIONS]
    )


def user_item_counts(log: DataFrame) -> DataFrame:
    """Distinct items per user clicked, favourited and purchased."""
    return distinct_per_action(log, "user_id", "item_id", "item")


def user_merchant_counts(log: DataFrame) -> DataFrame:
    """Distinct merchants per user clicked, favourited and purchased."""
    return distinct_per_action(log, "user_id", "merchant_id", "merchant")


def user_category_counts(log: DataFrame) -> DataFrame:
    """Distinct categories per user clicked, favourited and purchased."""
    return distinct_per_action(log, "user_id", "cat_id", "category")


def merchant_user_counts(log: DataFrame) -> DataFrame:
    """Distinct users per merchant who clicked, favourited and purchased."""
    counts = distinct_per_action(log, "merchant_id", "user_id", "num_of")
    return counts.select(
        "merchant_id",
        *[F.col(f"num_of_{name}").alias(f"num_of_{name}_user") for name, _ in FEATURE_ACTIONS],
    )


def user_features(log: DataFrame, total: int | None = None, users: DataFrame | None = None) -> DataFrame:
    """Per user: distinct items, merchants and categories per action, plus row counts per action.

    The rows of a large log are dealt to tasks by user, where all of a user's counts are made at once.
    Only users with more rows than a task should group are spread over all tasks.  ``total`` bounds the
    number of log rows, if it is known.  With ``users`` (user_id), only those are counted.
    """
    rows = feature_rows(log).select("user_id", "action_type", "item_id", "merchant_id", "cat_id")
    total = log.count() if total is None else total
    if total <= TASK_ROWS:
        return _counts_per_user(spread(rows, total, "user_id", among=users))
    # Fewer than total / TASK_ROWS users can have that many rows.
    heavy = [r.user_id for r in rows.groupBy("user_id").count().where(F.col("count") > TASK_ROWS).collect()]
    if not heavy:
        return _counts_per_user(spread(rows, total, "user_id", among=users))
    is_heavy = F.coalesce(F.col("user_id").isin(heavy), F.lit(False))
    others = _counts_per_user(spread(rows.where(~is_heavy), total, "user_id", among=users))
    if users is not None:
        is_heavy = F.col("user_id").isin([r.user_id for r in users.where(is_heavy).distinct().collect()])
    return others.unionByName(_counts_per_user(rows.where(is_heavy)))


def _counts_per_user(rows: DataFrame) -> DataFrame:
    """The counts of ``user_features``, from log rows of the feature actions.

    Each row is stacked into three (dimension tag, value) rows, grouped on (user, action, dimension,
    value), then folded per user.  The row counts fall out of the item dimension's group sizes.
    """
    stacked = rows.select(
        "user_id",
        "action_type",
        F.explode(
            F.array(
                F.struct(F.lit(0).cast("byte").alias("dim"), F.col("item_id").alias("value")),
                F.struct(F.lit(1).cast("byte").alias("dim"), F.col("merchant_id").alias("value")),
                F.struct(F.lit(2).cast("byte").alias("dim"), F.col("cat_id").alias("value")),
            )
        ).alias("d"),
    ).select("user_id", "action_type", "d.dim", "d.value")
    grouped = stacked.groupBy("user_id", "action_type", "dim", "value").agg(F.count(F.lit(1)).alias("n"))
    aggs = []
    for tag, dim in enumerate(("item", "merchant", "category")):
        for name, code in FEATURE_ACTIONS:
            aggs.append(
                F.count_if((F.col("dim") == tag) & (F.col("action_type") == code)).alias(f"{dim}_{name}")
            )
    for name, code in FEATURE_ACTIONS:
        aggs.append(
            F.sum(F.when((F.col("dim") == 0) & (F.col("action_type") == code), F.col("n")).otherwise(0))
            .cast("long")
            .alias(f"num_of_{name}")
        )
    return grouped.groupBy("user_id").agg(*aggs)


def largest_slice_filter(counts: DataFrame, c: str, f: str, p: str, purchase_wins_ties: bool) -> DataFrame:
    """Keep only the keys of the largest action slice, as the original left joins did.

    ``nc``, ``nf``, ``np`` are the number of keys with a positive click, favourite and purchase
    count.  User features prefer purchase on ties (``np >= max``); merchant features need
    ``np > max`` and then prefer favourite over click.  The three sizes are one-row scalar
    subqueries, planned as a separate tiny job.
    """
    sizes = counts.agg(
        F.count_if(F.col(c) > 0).alias("nc"),
        F.count_if(F.col(f) > 0).alias("nf"),
        F.count_if(F.col(p) > 0).alias("np"),
    )
    nc = sizes.select("nc").scalar()
    nf = sizes.select("nf").scalar()
    np_ = sizes.select("np").scalar()
    purchase_slice = (np_ >= F.greatest(nc, nf)) if purchase_wins_ties else (np_ > F.greatest(nc, nf))
    keep = (
        F.when(purchase_slice, F.col(p) > 0)
        .when(nc > nf, F.col(c) > 0)
        .otherwise(F.col(f) > 0)
    )
    return counts.where(keep)


def merchant_user_counts_reference_keys(log: DataFrame) -> DataFrame:
    """Flagship merchant counts limited to the keys of the largest action slice."""
    return largest_slice_filter(
        merchant_user_counts(log),
        "num_of_click_user",
        "num_of_favor_user",
        "num_of_purchase_user",
        purchase_wins_ties=False,
    )


def user_item_counts_reference_keys(log: DataFrame) -> DataFrame:
    """Distinct items per user and action, limited to the keys of the largest action slice."""
    return largest_slice_filter(
        user_item_counts(log),
        "item_click",
        "item_favor",
        "item_purchase",
        purchase_wins_ties=True,
    )


def merchant_daily_user_counts(log: DataFrame) -> DataFrame:
    """Distinct clicking, favouriting and purchasing users per merchant and day.

    Late rows count under their own ``time_stamp`` day; rows without a day are left out.
    """
    rows = feature_rows(log).where(F.col("time_stamp").isNotNull())
    distinct = rows.select("merchant_id", F.col("time_stamp").alias("day"), "action_type", "user_id").distinct()
    return distinct.groupBy("merchant_id", "day").agg(
        *[_count_if_action(code).alias(f"num_{name}_users") for name, code in FEATURE_ACTIONS]
    )
