"""Session settings the jobs are designed for, and the shared checkpoint folder.

``build_session`` is a convenience for command-line runs; jobs never create or stop a
session themselves. ``checkpoint_dir`` reads the folder the cluster names in
``spark.checkpoint.dir`` (or the context's checkpoint directory); iterative jobs cut
their lineage there so that a lost executor never forces a recomputation from scratch.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Set ``spark.sql.shuffle.partitions`` per cluster
# (about input bytes / 256 MB for the largest shuffle); AQE coalesces the small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.redaction.string.regex": r"0x[0-9A-F]{32,}|X'[0-9A-F]{32,}'",
    # Streaming state (per-account totals, per-id versions) grows with the data.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "buzzlens", **conf) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    A configured folder always wins. A session running in local mode (one machine, so
    no executor can be lost to another host) without one gets a fresh temporary
    folder; on a cluster a missing setting is an error, since a machine-local folder
    would not survive the loss of that machine.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d and spark.sparkContext.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="buzzlens-checkpoints-")
    if not d:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir()
