"""Helpers shared by the jobs: reading tables and storing results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cartwheel.session import job_dir
from cartwheel.sources.tables import read_table
from cartwheel.sources.text import store_result

log = logging.getLogger("cartwheel")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def store_and_reload(spark: SparkSession, df: DataFrame, job: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (replacing any table there) and return the stored table."""
    path = out_dir or job_dir(spark, job)
    store_result(df, path)
    log.info("stored %s at %s", job, path)
    return spark.read.parquet(path)
