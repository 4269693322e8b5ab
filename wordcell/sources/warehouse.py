"""A warehouse folder holds one Parquet table per name: ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the warehouse at ``root``; filters and column
    selections applied later are pushed into the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def read_table_or_empty(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Like ``read_table``, but a table that does not exist reads as empty."""
    try:
        return spark.read.schema(schema).parquet(table_path(root, name))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise
