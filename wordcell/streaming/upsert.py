"""A cell table kept current while cells arrive as a stream.

The table is its starting cells plus every committed batch of streamed cells;
reads resolve it with the upsert rule (a streamed value beats a starting one at
an equal coordinate and ``ts``, the greatest streamed value wins among streamed
ones whatever their arrival order, and each cell keeps its newest versions).
``compact_upserted`` folds the committed batches into a new starting table;
reads after it take that table and only the batches committed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordcell.operators.cells import CELL_SCHEMA, cells_of, collapse_versions, merge_cells
from wordcell.sinks.tables import sorted_by_row_key
from wordcell.streaming.batches import commit_batch, last_batch, read_batches

_CELLS_DDL = "row_key binary, family string, qualifier string, ts bigint, value binary"


def start_cell_upsert(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start applying cell files arriving under ``source`` to ``table``."""
    reader = spark.readStream.schema(CELL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    cells = reader.parquet(source)

    def apply(batch: DataFrame, batch_id: int) -> None:
        commit_batch(collapse_versions(cells_of(batch)), table, batch_id)

    writer = cells.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_upserted(
    spark: SparkSession, start: DataFrame, table: str, max_versions: int = 3, after_batch: int | None = None,
    upto_batch: int | None = None,
) -> DataFrame:
    """The table now: ``start`` with every committed batch (after ``after_batch``) upserted."""
    streamed = cells_of(read_batches(spark, table, _CELLS_DDL, after_batch, upto_batch))
    return merge_cells(start, streamed, max_versions)


def compact_upserted(
    spark: SparkSession, start: DataFrame, table: str, output: str, max_versions: int = 3,
    after_batch: int | None = None,
) -> int | None:
    """Write ``start`` with the batches committed so far folded in to the new
    location ``output`` (sorted by row key) and return the last batch id folded;
    later reads use ``read_upserted(spark, spark.read.parquet(output), table,
    after_batch=<that id>)``. The stream keeps running meanwhile."""
    upto = last_batch(spark, table, _CELLS_DDL)
    merged = read_upserted(spark, start, table, max_versions, after_batch, upto)
    sorted_by_row_key(merged).write.mode("errorifexists").option("compression", "zstd").parquet(output)
    return upto
