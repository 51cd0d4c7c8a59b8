"""Session settings shared by every job.

All timestamps in this library are UTC instants. Jobs that derive calendar
parts (hour, weekday, date) pin the session time zone to UTC so results do
not depend on the machine running them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def scale_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Shuffle and scan sizing for an input of ``input_bytes`` on ``total_cores``.

    The initial shuffle width aims at about 128 MB of input per post-shuffle
    partition, and at 3 tasks per core or more; AQE then coalesces small stages to the same advisory size and splits
    skewed partitions.
    """
    wanted = -(-int(input_bytes) // TARGET_PARTITION_BYTES)
    width = max(3 * total_cores, wanted)
    return {
        "spark.sql.shuffle.partitions": str(width),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * TARGET_PARTITION_BYTES),
    }


def build_session(master: str | None = None, app_name: str = "cellpulse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  input_bytes: int | None = None, total_cores: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    With ``input_bytes`` and ``total_cores`` the shuffle and scan sizes come
    from ``scale_conf``; ``shuffle_partitions`` and ``extra`` override them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if input_bytes and total_cores:
        conf.update(scale_conf(input_bytes, total_cores))
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; calendar parts are taken in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def join_in_place(spark: SparkSession) -> SparkSession:
    """Let joins use partitions that rows already have by some of the join keys.

    By default Spark moves both sides once more unless they are partitioned by
    all keys.
    """
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the directory.

    Uses the SparkContext's directory, else ``spark.checkpoint.dir``. Only a
    local-mode session (where the one machine is the whole cluster) may fall
    back to a fresh temporary folder; a cluster session without the setting
    is an error, since executors need shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        import tempfile
        base = tempfile.mkdtemp(prefix="cellpulse-checkpoint-")
    sc.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh output folder for a job that must write files.

    Placed under ``spark.checkpoint.dir`` when set, else under the session's
    warehouse directory (where its tables live).
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.conf.get("spark.sql.warehouse.dir")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base.rstrip("/"), "cellpulse-out", f"{purpose}-{uuid.uuid4().hex}")
