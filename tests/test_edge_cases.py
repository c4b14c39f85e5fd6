"""Inputs at the edge of what the store and model jobs accept."""

import os
import subprocess
import sys
from datetime import datetime

from cartwheel.functions.glob import glob_match
from cartwheel.operators.keyed import mapping_frame, rekey
from cartwheel.operators.models import constant_predictions
from cartwheel.plans import store


def test_a_session_without_settings_can_store_results(tmp_path):
    code = (
        "from pyspark.sql import SparkSession\n"
        "from cartwheel.plans.common import store_and_reload\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "assert store_and_reload(spark, spark.range(3), 'numbers').count() == 3\n"
    )
    conf = tmp_path / "conf"
    conf.mkdir()
    env = os.environ | {"SPARK_CONF_DIR": str(conf), "PYTHONPATH": os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")])}
    subprocess.run([sys.executable, "-c", code], check=True, env=env, timeout=120)


def test_glob_does_not_accept_a_trailing_newline(spark):
    df = spark.createDataFrame([("aud:a",), ("aud:a\n",)], "key string")
    assert [r[0] for r in df.where(glob_match(df.key, "aud:[a-z]")).collect()] == ["aud:a"]


def test_replacing_from_an_absent_source_keeps_the_target(spark):
    table = spark.createDataFrame([("b", 1), ("c", 2), ("d", 3)], "key string, v int")
    moved = rekey(table, mapping_frame(spark, {"absent": "b", "c": "d"}), mode="replace")
    assert sorted(map(tuple, moved.collect())) == [("b", 1), ("d", 2)]


def test_deadlines_centuries_ahead(spark, table_dir):
    far = 400 * 365 * 86_400_000
    writes = [(1, datetime(2026, 5, 1), "score:1:2", "SET", None, "0.5", None, far)]
    rows = store.score_store_state(spark, table_dir(kv_writes=writes)).collect()
    assert len(rows) == 1 and rows[0].expires_at.year > 2400


def test_constant_predictions_carry_a_probability(spark):
    df = spark.createDataFrame([(1, 2)], "user_id long, merchant_id long")
    assert constant_predictions(df, ["user_id"]).columns == ["user_id", "prediction", "prob"]
