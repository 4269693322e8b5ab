"""A word count kept current while corpus lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wordcell.operators.segment import Segmenter
from wordcell.operators.tokenize import word_counts
from wordcell.streaming.batches import commit_batch, last_batch, read_batches

COUNT_SCHEMA = "word string, cnt bigint"


def start_word_count(
    spark: SparkSession,
    source: str,
    schema: StructType,
    segmenter: Segmenter,
    table: str,
    checkpoint: str,
    text_col: str = "line",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start counting the tokens of ``text_col`` in Parquet files arriving under
    ``source``. Each micro-batch's counts are committed to ``table``; the current
    totals are ``read_word_counts(spark, table)``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)

    def apply(batch: DataFrame, batch_id: int) -> None:
        commit_batch(word_counts(batch.select(text_col), text_col, segmenter), table, batch_id)

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_word_counts(
    spark: SparkSession, table: str, base: DataFrame | None = None, after_batch: int | None = None,
    upto_batch: int | None = None,
) -> DataFrame:
    """Totals over every committed batch (after ``after_batch``), added to the
    compacted counts ``base`` when given: ``word, cnt``."""
    deltas = read_batches(spark, table, COUNT_SCHEMA, after_batch, upto_batch).select("word", "cnt")
    if base is not None:
        deltas = base.select("word", "cnt").unionByName(deltas)
    return deltas.groupBy("word").agg(F.sum("cnt").cast("long").alias("cnt"))


def compact_word_counts(
    spark: SparkSession, table: str, output: str, base: DataFrame | None = None, after_batch: int | None = None
) -> int | None:
    """Write the totals so far to the new location ``output`` and return the last
    batch id they include; later reads pass ``base=spark.read.parquet(output)``
    and ``after_batch=<that id>``."""
    upto = last_batch(spark, table, COUNT_SCHEMA)
    totals = read_word_counts(spark, table, base, after_batch, upto)
    totals.write.mode("errorifexists").option("compression", "zstd").parquet(output)
    return upto
