"""Joins that stay balanced when one key holds a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_hot_keys(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` so that Spark can split a hot key of ``left`` among tasks.

    It splits a partition only if both sides come straight from a shuffle of the join's own, which a
    side already grouped by the key does not. A second join key makes it so; one bit of the key's hash
    is enough and adds next to nothing to the shuffle."""
    key_bit = F.pmod(F.xxhash64(key), F.lit(2)).cast("byte").alias("_key_bit")
    joined = left.select("*", key_bit).join(right.select("*", key_bit), [key, "_key_bit"], how)
    return joined.drop("_key_bit")
