"""Live listings of a file tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def list_data_files(spark: SparkSession, root: str) -> DataFrame:
    """``path, length`` of every file below ``root`` that Spark's file sources
    load (zero-byte files and names starting with '_' or '.' are skipped by the
    reader). File contents are not read. A missing root raises ``PATH_NOT_FOUND``."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length")
    )
