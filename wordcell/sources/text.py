"""Text files as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One ``value`` row per line of the given files, folders (their direct
    children) or globs. Lines end at LF, CR or CRLF; blank lines are kept; the
    terminator after the last line adds no row; a UTF-8 BOM opening a file is dropped."""
    return spark.read.text(paths)
