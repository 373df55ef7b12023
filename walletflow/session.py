"""Building a session with the settings the jobs assume."""

from __future__ import annotations

from pyspark.sql import SparkSession


def builder(master: str | None = None, app: str = "walletflow", shuffle_partitions: int | None = None):
    """A SparkSession builder with adaptive execution, Arrow and the UI off.

    Times are zone-less (``timestamp_ntz``) throughout, so the session time
    zone does not change results; UTC is set for readable logs.
    """
    b = (SparkSession.builder.appName(app)
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true")
         .config("spark.ui.enabled", "false"))
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def ensure_checkpoint_dir(spark: SparkSession, folder: str | None = None) -> str:
    """The folder that the session names for checkpoints, shared by all executors.

    Where it names none, ``folder`` is used, or else a folder in the warehouse
    directory, which executors share as well.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        current = folder or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", current)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current
