"""Approximate corpus statistics from mergeable summaries.

* distinct words: HyperLogLog++ (``approx_count_distinct``), whose partial
  sketches are merged after the shuffle; insensitive to how often a word occurs.
* heavy hitters: a Misra-Gries summary of ``k = ceil(1/eps)`` counters per
  partition (Arrow inside the task, bounded memory), merged by summing counters
  per word. Each estimate undercounts by at most ``N/(k+1) < eps*N``, so keeping
  estimates of at least ``(phi - eps) * N`` returns every word with count
  ``>= phi*N`` and none below ``(phi - eps) * N``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcell.session import checkpoint_root


def distinct_estimate(tokens: DataFrame, col: str = "word", rsd: float = 0.01) -> DataFrame:
    """One row: ``words`` = estimated number of distinct values of ``col``."""
    return tokens.agg(F.approx_count_distinct(col, rsd).cast("double").alias("words"))


def _misra_gries(k: int, chunk_rows: int = 200_000):
    """Per-partition Misra-Gries over Arrow batches.

    Batches are buffered up to ``chunk_rows`` rows, counted exactly with an Arrow
    group-by, and folded into the ``k`` counters: when more than ``k`` words remain,
    the (k+1)-th largest counter is subtracted from all and non-positive ones are
    dropped. Words stay Arrow strings throughout; memory is bounded by
    ``chunk_rows + k`` whatever the partition holds.
    """

    def fold(counters: pa.Table | None, pending: list[pa.RecordBatch]) -> pa.Table:
        new = pa.Table.from_batches(pending)
        # Built by name, so that both tables have one schema whatever the input's nullability.
        parts = [pa.table({"word": new["word"], "est": new["w"]})]
        if counters is not None:
            parts.append(pa.table({"word": counters["word"], "est": counters["est"]}))
        merged = pa.concat_tables(parts).group_by("word").aggregate([("est", "sum")])
        merged = merged.select(["word", "est_sum"]).rename_columns(["word", "est"])
        if merged.num_rows > k:
            top = pc.select_k_unstable(merged, k + 1, [("est", "descending")])
            cut = pc.min(merged["est"].take(top))
            kept = merged.filter(pc.greater(merged["est"], cut))
            merged = pa.table({"word": kept["word"], "est": pc.subtract(kept["est"], cut)})
        return merged

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters, pending, buffered, total = None, [], 0, 0
        word_type = pa.string()
        for batch in batches:
            if batch.num_rows == 0:
                continue
            word_type = batch.schema.field("word").type
            total += pc.sum(batch.column("w")).as_py() or 0
            pending.append(batch)
            buffered += batch.num_rows
            if buffered >= chunk_rows:
                counters, pending, buffered = fold(counters, pending), [], 0
        if pending:
            counters = fold(counters, pending)
        if counters is not None:
            for out in counters.to_batches():
                yield out
        # The partition's total weight travels as a row with a null word.
        yield pa.record_batch({"word": pa.array([None], word_type), "est": pa.array([total], pa.int64())})

    return summarize


def heavy_hitters(weighted: DataFrame, phi: float, eps: float) -> DataFrame:
    """Words whose share of the total weight is at least ``phi`` (within ``eps``):
    ``word, est_cnt``. ``weighted`` holds ``word, w`` rows (w >= 1).

    One pass over the input: each partition emits its summary and its total; the
    merged summaries (at most ``k`` rows per partition) are checkpointed, and the
    threshold is applied to them.
    """
    if not 0 < eps < phi <= 1:
        raise ValueError("need 0 < eps < phi <= 1")
    k = math.ceil(1 / eps)
    summaries = weighted.select("word", F.col("w").cast("long").alias("w")).mapInArrow(
        _misra_gries(k), "word string, est long"
    )
    checkpoint_root(weighted.sparkSession)
    merged = summaries.groupBy("word").agg(F.sum("est").cast("long").alias("est_cnt")).checkpoint()
    total = merged.where(F.col("word").isNull()).select("est_cnt").first()
    threshold = (phi - eps) * (total["est_cnt"] if total else 0)
    return merged.where(F.col("word").isNotNull() & (F.col("est_cnt") >= F.lit(threshold)) & (F.col("est_cnt") > 0))
