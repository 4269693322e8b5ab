"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def default_parallelism(df: DataFrame) -> int:
    """The cluster's core count as Spark sees it (the shuffle width where the
    session does not expose its context)."""
    try:
        return df.sparkSession.sparkContext.defaultParallelism
    except Exception:
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan has fewer splits than
    the cluster has cores (a few large files or row groups); otherwise unchanged,
    so a big input is never shuffled just to be spread."""
    parallelism = default_parallelism(df)
    try:
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df
    if splits < parallelism:
        return df.repartition(parallelism)
    return df
