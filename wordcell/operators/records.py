"""Wide records to cells, with a quarantine for records that have no usable key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordcell.functions.binary import epoch_millis
from wordcell.operators.cells import COORD, collapse_versions


def key_problem(key_col: str):
    """The reason a record cannot become cells, or null when its key is usable."""
    key = F.col(key_col)
    return F.when(key.isNull(), "null_key").when(key == "", "empty_key")


def rejected_records(records: DataFrame, key_col: str) -> DataFrame:
    """Records whose key is null or empty, as stored, with ``reason``."""
    return records.withColumn("reason", key_problem(key_col)).where(F.col("reason").isNotNull())


def records_to_cells(
    records: DataFrame,
    key_col: str,
    family: str,
    fields: dict[str, str],
    ts_col: str,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """One cell per non-null field of every record with a usable key.

    ``fields`` maps qualifier to source column; values are the text's UTF-8 bytes
    (dates in ISO form), nothing trimmed or case-folded. ``ts`` is ``ts_col`` in
    epoch milliseconds. Repeated records give one cell per coordinate; same-ts
    values collapse to the greatest. Columns in ``by`` come first in the result and
    keep records apart, so that each of their values gets its own cells.
    """
    usable = records.where(key_problem(key_col).isNull())
    entries = F.array(
        *[F.struct(F.lit(q).alias("qualifier"), F.col(c).cast("string").alias("text")) for q, c in fields.items()]
    )
    cells = usable.select(
        *by,
        F.col(key_col).cast("binary").alias("row_key"),
        epoch_millis(ts_col).alias("ts"),
        F.inline(entries),
    ).where(F.col("text").isNotNull())
    return collapse_versions(
        cells.select(
            *by,
            "row_key",
            F.lit(family).alias("family"),
            "qualifier",
            "ts",
            F.col("text").cast("binary").alias("value"),
        ),
        by,
    ).select(*by, "row_key", "family", "qualifier", "ts", "value")


def emptied_fields(records: DataFrame, key_col: str, family: str, fields: dict[str, str], ts_col: str) -> DataFrame:
    """A delete marker ``row_key, family, qualifier, ts`` for every null field of every record with a usable key."""
    empty = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(q)) for q, c in fields.items()]))
    markers = records.where(key_problem(key_col).isNull()).select(
        F.col(key_col).cast("binary").alias("row_key"), epoch_millis(ts_col).alias("ts"), F.explode(empty).alias("qualifier")
    )
    return markers.select("row_key", F.lit(family).alias("family"), "qualifier", "ts")


def field_values(records: DataFrame, key_col: str, family: str, fields: dict[str, str], ts_col: str) -> DataFrame:
    """One row per field of every record with a usable key, nulls and repeated records included: the record's
    ``key_col`` and ``ts_col``, the cell's ``row_key, family, qualifier, ts`` and the field's ``value`` in bytes."""
    entries = F.array(
        *[F.struct(F.lit(q).alias("qualifier"), F.col(c).cast("string").cast("binary").alias("value")) for q, c in fields.items()]
    )
    return records.where(key_problem(key_col).isNull()).select(
        key_col, ts_col, F.col(key_col).cast("binary").alias("row_key"), F.lit(family).alias("family"),
        epoch_millis(ts_col).alias("ts"), F.inline(entries),
    )


def batch_changes(target: DataFrame, batches: DataFrame, batch: str) -> DataFrame:
    """What each batch of cells changes when the batches are loaded into ``target`` in ascending order.

    ``batches`` holds cells with their ``batch``, one per coordinate and ``ts`` in each. A cell is
    compared with the value that its coordinate and ``ts`` had just before: the one an earlier batch
    left there, or else the target's. Returns ``batch, cells, added, replaced, unchanged``."""
    before = collapse_versions(target).withColumn(batch, F.lit(None).cast(batches.schema[batch].dataType))
    in_order = Window.partitionBy(*COORD, "ts").orderBy(F.col(batch).asc_nulls_first())
    compared = before.unionByName(batches).withColumn("_old", F.lag("value").over(in_order)).where(F.col(batch).isNotNull())
    return compared.groupBy(batch).agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("_old").isNull()).alias("added"),
        F.count_if(F.col("_old") != F.col("value")).alias("replaced"),
        F.count_if(F.col("_old") == F.col("value")).alias("unchanged"),
    )


def last_batch_wins(batches: DataFrame, batch: str) -> DataFrame:
    """The cells that remain of all batches: at each coordinate and ``ts`` the one of the latest batch."""
    return batches.groupBy(*COORD, "ts").agg(F.max_by("value", batch).alias("value"))
