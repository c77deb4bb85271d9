"""Session settings shared by the jobs, and the shared scratch folder they write into.

Jobs never pick a machine-local folder on a cluster: intermediate tables, checkpoints and
default outputs live under the folder the session names in ``spark.checkpoint.dir``, or inside its warehouse
where that is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (runtime coalescing, skew-join
# splitting and broadcast conversion based on measured sizes), UTC session time, and
# streaming state kept in RocksDB off the JVM heap (the current-values state grows with the
# number of sheet fields).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "gridhouse",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``shuffle_partitions`` should be sized so a shuffle partition holds a few hundred MB at
    the target data size; adaptive execution coalesces the small ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch folder: the one the session names in ``spark.checkpoint.dir``.

    A session without that setting gets a folder inside its warehouse, which executors share
    as well, installed as the checkpoint directory.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch")
    return sc.getCheckpointDir().rstrip("/")


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder name under the shared scratch root."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
