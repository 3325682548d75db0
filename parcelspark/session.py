"""Session settings and the shared folder where jobs store their tables.

Jobs that store tables, models or stream checkpoints put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``). On a local
master with no folder configured, a fresh temporary folder is taken so that
tests and single-machine runs work; on a cluster an unset folder is an error,
because an executor-local folder would not survive a lost executor.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings for large inputs: adaptive execution re-plans joins and partition
# counts from runtime sizes, and splits skewed shuffle partitions.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "parcelspark",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are written for (UTC, ANSI, adaptive execution)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = dict(SCALE_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    for k, v in conf.items():
        if k.startswith("spark.sql."):
            spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the cluster's shared checkpoint folder.

    The folder is read from the session: the configured ``spark.checkpoint.dir``
    itself (so saved models and stream checkpoints outlive one application),
    else the context's checkpoint folder. A fresh one is set only when neither
    exists and the master is local.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelspark-"))
        base = sc.getCheckpointDir()
    return "/".join([base.rstrip("/"), "parcelspark", *parts])
