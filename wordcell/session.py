"""Session helpers: a configured local session for tools and tests, and scratch
locations under the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Keys an object-hash aggregate (``collect_list`` of a run's dictionary
# occurrences) keeps in memory per task before it falls back to sorting. Spark's
# default of 128 makes the segmentation regroup sort almost always; 16,384 keys
# of short occurrence lists stay small, and larger groups still fall back.
OBJECT_AGG_FALLBACK_KEYS = 16384


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "wordcell",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for: AQE with skew-join
    splitting, UTC session time, no web UI, and a hash-based regroup for CJK
    segmentation. On a cluster, pass the cluster master. ``checkpoint_dir`` is the shared
    folder for what jobs write; without it Spark's own setting holds."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", str(OBJECT_AGG_FALLBACK_KEYS))
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``. Without that
    setting it is an error: a folder of one machine would not survive its loss."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder that all executors share")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing location under the checkpoint root."""
    return f"{checkpoint_root(spark)}/wordcell/{name}-{uuid.uuid4().hex}"
