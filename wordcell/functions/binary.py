"""Byte and time helpers for cell tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDERSCORE = b"_"


def utf8(col: Column | str) -> Column:
    """UTF-8 bytes of a string column."""
    return (F.col(col) if isinstance(col, str) else col).cast("binary")


def decode_utf8(col: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence by U+FFFD."""
    return F.make_valid_utf8((F.col(col) if isinstance(col, str) else col).cast("string"))


def epoch_millis(col: Column | str) -> Column:
    """Epoch milliseconds (floored) of a TIMESTAMP column."""
    return F.unix_millis(F.col(col) if isinstance(col, str) else col)


def epoch_millis_utc_ntz(col: Column | str) -> Column:
    """Epoch milliseconds (floored) of a TIMESTAMP_NTZ column read as UTC wall time,
    independent of the session time zone."""
    name = col if isinstance(col, str) else None
    c = F.col(name) if name else col
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    return F.floor(micros / F.lit(1000)).cast("long")
