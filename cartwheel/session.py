"""Session helpers: a tuned local session for development, and the shared work folder.

Jobs that write tables, models or streaming checkpoints put them under the folder named by
``spark.checkpoint.dir``.  On a cluster that setting must point at shared storage; only a
``local`` master gets a private temporary folder when it is unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"

#: Temporary work folders of local sessions without that setting, by application.
_local_roots: dict[str, str] = {}


def local_session(cores: int = 8, partitions: int | None = None, app: str = "cartwheel") -> SparkSession:
    """A local session with AQE on, the UI off and UTC timestamps."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("CARTWHEEL_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, models and checkpoints.

    Read from ``spark.checkpoint.dir``.  When it is unset and the master is local, a fresh
    temporary folder is created and remembered for the application, so later calls agree.
    """
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(f"set {WORK_DIR_CONF} to a shared folder before running jobs on {master}")
        app = spark.sparkContext.applicationId
        if app not in _local_roots:
            _local_roots[app] = tempfile.mkdtemp(prefix="cartwheel-")
        root = _local_roots[app]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex[:12]}"
