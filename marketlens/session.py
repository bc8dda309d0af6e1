"""Session helpers.

Jobs take an existing SparkSession. `get_session` is a convenience for scripts
and tests: it keeps adaptive execution on (runtime coalescing and skew-join
splitting) and never starts the web UI.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def get_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "marketlens", driver_memory: str = "8g"
) -> SparkSession:
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
    )
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, named by spark.checkpoint.dir.

    A cluster must name shared storage there before the session starts. A local
    session that names none gets one temporary folder for its lifetime.
    """
    context = spark.sparkContext
    named = context.getConf().get("spark.checkpoint.dir")
    if context.getCheckpointDir() is None:
        if not named and context.master.split("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="marketlens-"))
    return named or context.getCheckpointDir()
