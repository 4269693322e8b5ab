"""Text writers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_key_value_text(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write ``key TAB value`` lines, ascending by key in UTF-8 byte order, to a new
    folder; fails (and writes nothing) if the folder exists. Range partitioning
    keeps the order across part files without funnelling the data into one task."""
    (
        df.repartitionByRange(key)
        .sortWithinPartitions(key)
        .select(F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def read_key_value_text(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Read back ``key TAB value`` lines, the value as a 64-bit integer."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(parts[0].alias(key), parts[1].cast("long").alias(value))


def write_lines_if_absent(spark: SparkSession, lines: DataFrame, line_col: str, order_col: str, path: str) -> DataFrame:
    """Write each line's UTF-8 bytes plus LF, in ``order_col`` order, as a new text
    folder whose part files concatenate to the file. An existing or empty path is
    left untouched. Returns one row: ``written, n_lines, n_bytes``."""
    schema = "written boolean, n_lines bigint, n_bytes bigint"
    if not path:
        return spark.createDataFrame([(False, 0, 0)], schema)
    ordered = lines.select(order_col, line_col).repartitionByRange(order_col).sortWithinPartitions(order_col)
    try:
        ordered.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(path)
    except AnalysisException as err:
        if "PATH_ALREADY_EXISTS" in str(err) or "already exists" in str(err):
            return spark.createDataFrame([(False, 0, 0)], schema)
        raise
    return lines.agg(
        F.lit(True).alias("written"),
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(F.octet_length(line_col) + 1), F.lit(0)).cast("long").alias("n_bytes"),
    )
