"""An index kept exactly in line with its table while cells arrive.

For every source row the stream remembers the newest version of the indexed cell. When a newer one
replaces it, the batch withdraws the old entry and adds the new one; a late or repeated version changes
nothing. An index key that several source rows have keeps them all, so that the greatest can hand it over
to the next when its own name changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wordcell.functions.binary import UNDERSCORE
from wordcell.operators.cells import CELL_SCHEMA, is_column
from wordcell.operators.index import index_cells
from wordcell.streaming.batches import commit_batch, read_batches

_ENTRIES = "index_key binary, source binary, held boolean"
_NEWEST = "sources array<binary>, ts array<bigint>, newest array<binary>"

# Source rows share their state in so many buckets. A call per bucket costs far less than one per row, and a batch
# rewrites only the buckets that it touches.
BUCKETS = 1 << 15


def _replace_entries(key: tuple, versions: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The entries that the source rows of one bucket give up and gain by their new versions."""
    stored = zip(*state.get) if state.exists else ()
    newest = {bytes(source): (ts, bytes(value)) for source, ts, value in stored}
    before: dict[bytes, tuple[int, bytes] | None] = {}
    for batch in versions:
        for source, ts, value in zip(map(bytes, batch["row_key"]), batch["ts"].tolist(), map(bytes, batch["value"])):
            held = newest.get(source)
            if held is None or (ts, value) > held:
                before.setdefault(source, held)
                newest[source] = (ts, value)
    if not before:
        return
    state.update((list(newest), [ts for ts, _ in newest.values()], [value for _, value in newest.values()]))
    entries = []
    for source, old in before.items():
        value = newest[source][1]
        if old is None or old[1] != value:
            entries.append((value + UNDERSCORE + source, source, True))
            if old is not None:
                entries.append((old[1] + UNDERSCORE + source, source, False))
    if entries:
        yield pd.DataFrame(entries, columns=["index_key", "source", "held"])


def start_index_sync(
    spark: SparkSession,
    source: str,
    family: str,
    qualifier: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start indexing ``family:qualifier`` of the cell files arriving under ``source`` into ``table``."""
    reader = spark.readStream.schema(CELL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    cells = reader.parquet(source).where(is_column(family, qualifier)).select(
        F.pmod(F.xxhash64("row_key"), F.lit(BUCKETS)).alias("bucket"), "row_key", "ts", "value"
    )
    changes = cells.groupBy("bucket").applyInPandasWithState(
        _replace_entries, _ENTRIES, _NEWEST, "update", GroupStateTimeout.NoTimeout
    )
    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: commit_batch(batch, table, batch_id))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_synced_index(spark: SparkSession, table: str, write_ts: int) -> DataFrame:
    """The index now, as cells at ``write_ts``; the greatest source row holds a key that several have."""
    changes = read_batches(spark, table, _ENTRIES)
    last = changes.groupBy("index_key", "source").agg(F.max_by("held", "batch_id").alias("held"))
    return index_cells(last.where("held").groupBy("index_key").agg(F.max("source").alias("source")), write_ts)
