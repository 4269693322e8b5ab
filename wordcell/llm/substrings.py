"""Passages that repeat across documents, found by content-defined chunking.

A gear rolling hash over the last 16 bytes decides where chunks end, so an insertion moves
only the chunks it touches and a copied passage is cut alike wherever it stands. From every chunk
on, the fewest chunks that are long enough together are compared by digest, so single lines and common
phrases don't count. Where such windows overlap and have one place in one earlier document, they form a passage.

A copied passage is found but for what lies before its first and after its last cut, a few
words on either side, so the default length of 100 characters finds passages of over 50
words. Null and empty texts have no chunks. Rows without ``doc_id`` can't be named in the
result and are left out; repeated rows count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wordcell.llm.joins import join_hot_keys
from wordcell.llm.spans import replace_spans
from wordcell.llm.text import utf8
from wordcell.sources.warehouse import read_table

CONTEXT = 16
MIN_CHUNK = 8
#: A cut needs this many leading zero bits of the rolling hash: one in 16 positions has them.
CUT_BITS = 4
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 2**64))
# Zero bytes separate the texts of a batch and must not count in the rolling hash.
_GEAR = np.array([0] + [xxh64_intdigest(bytes([b])) & 0xFFFF for b in range(1, 256)], np.uint16)


def _cuts(data: np.ndarray) -> np.ndarray:
    """Positions after which a chunk ends."""
    rolling = _GEAR[data]
    width = 1
    while width < CONTEXT:
        rolling[width:] += rolling[:-width] << np.uint16(width)
        width *= 2
    cut = rolling < 1 << (16 - CUT_BITS)
    cut[:-1] &= (data[1:] & 0xC0) != 0x80  # never inside a character
    at = np.flatnonzero(cut) + 1
    return at[np.diff(at, prepend=-MIN_CHUNK) >= MIN_CHUNK]


def chunk_texts(texts: list[str | None]) -> list[np.ndarray]:
    """For the whole list: text number, chunk number, start and end in code points, and digest of every chunk."""
    encoded = [utf8(text) for text in texts]
    gap = bytes(CONTEXT)
    joined = gap.join([b"", *encoded, b""])
    data = np.frombuffer(joined, np.uint8)
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    begins = np.cumsum(lengths + CONTEXT) - lengths
    full = np.flatnonzero(lengths)
    edges = np.unique(np.concatenate([_cuts(data), begins[full], (begins + lengths)[full]]))
    owner = np.searchsorted(begins, edges, "right") - 1
    inside = (owner >= 0) & (edges < (begins + lengths)[owner])
    starts, owner = edges[inside], owner[inside]
    ends = edges[np.flatnonzero(inside) + 1]
    digests = np.fromiter((xxh64_intdigest(joined[a:b]) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts))
    chars = np.cumsum((data & 0xC0) != 0x80)
    at = lambda position: chars[position - 1] - chars[begins[owner] - 1]
    number = np.arange(len(starts)) - np.searchsorted(owner, owner)
    return [owner, number, at(starts), at(ends), digests.view(np.int64)]


def _windows(texts: list[str | None], min_chars: int) -> list[np.ndarray]:
    """From each chunk on, the fewest chunks that have ``min_chars`` together: text number, start, end, digest, and
    whether the text holds the same ones further ahead too."""
    owner, _, start, end, digest = chunk_texts(texts)
    # Positions over all texts, far enough apart that no window reaches into the next text.
    base = owner * (int(end.max(initial=0)) + min_chars)
    last = np.searchsorted(end + base, start + base + min_chars)
    whole = last < np.searchsorted(owner, owner, "right")
    first, last = np.flatnonzero(whole), last[whole]
    # A polynomial hash of the chunks, from prefix sums modulo 2**64.
    powers = lambda factor: np.cumprod(np.r_[np.uint64(1), np.full(len(digest), factor)], dtype=np.uint64)
    sums = np.r_[np.uint64(0), np.cumsum(digest.view(np.uint64) * powers(_FACTOR)[:-1], dtype=np.uint64)]
    window = (sums[last + 1] - sums[first]) * powers(_INVERSE)[first]
    window ^= window >> np.uint64(32)
    order = np.lexsort((first, window, owner[first]))
    again = np.zeros(len(first), bool)
    again[order[1:]] = (np.diff(owner[first][order]) == 0) & (np.diff(window[order]) == 0)
    return [owner[first], start[first], end[last], window.view(np.int64), again]


def _window_rows(min_chars: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 512):
                texts = batch.slice(part, 512)
                owner, start, end, digest, again = _windows(texts.column("text").to_pylist(), min_chars)
                columns = [pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(digest), pa.array(again)]
                yield pa.record_batch([texts.column("doc_id").take(pa.array(owner)), *columns], ["doc_id", "start", "end", "digest", "again"])

    return rows


def cover(pieces: list[dict]) -> list[dict]:
    """The fewest of the pieces, given in order of start, that cover all that they cover together."""
    at, reached, chosen = 0, -1, []
    while at < len(pieces):
        best = None
        while at < len(pieces) and pieces[at]["start"] <= reached:
            if pieces[at]["end"] > (best["end"] if best else reached):
                best = pieces[at]
            at += 1
        if best:
            chosen.append(best)
            reached = best["end"]
        elif at < len(pieces):
            reached = pieces[at]["start"]
    return chosen


def _cover_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        covers = zip(batch.column("doc_id").to_pylist(), map(cover, batch.column("pieces").to_pylist()))
        rows = [{"doc_id": doc_id, **piece} for doc_id, pieces in covers for piece in pieces]
        yield pa.RecordBatch.from_pylist(rows, pa.schema({"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32(), "first_doc_id": pa.int64()}))


_PLACE = ["doc_id", "first", "shift"]


def _merged(pieces: DataFrame) -> DataFrame:
    """Overlapping and adjacent pieces that have the same place in the same first document, as one."""
    in_order = Window.partitionBy(*_PLACE).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = pieces.withColumn("new", F.when(F.col("start") <= reached, 0).otherwise(1))
    islands = starts.withColumn("island", F.sum("new").over(in_order))
    return islands.groupBy(*_PLACE, "island").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("island")


def _bridges(pieces: DataFrame) -> DataFrame:
    """The gaps between two pieces with one place in one first document whose text it has too: a common line within
    the passage, which a still earlier document holds. Both documents then have it from the same place there."""
    following = F.lead("start").over(Window.partitionBy(*_PLACE).orderBy("start"))
    gaps = pieces.select(*_PLACE, F.col("end").alias("start"), following.alias("end")).where("end is not null")
    renamed = lambda name: pieces.select(*[F.col(c).alias(f"{name}_{c}") for c in (*_PLACE, "start", "end")])
    own = gaps.join(renamed("own"), (F.col("doc_id") == F.col("own_doc_id")) & (F.col("own_start") <= F.col("start")) & (F.col("own_end") >= F.col("end")))
    same_place = (
        (F.col("first") == F.col("its_doc_id")) & (F.col("own_first") == F.col("its_first"))
        & (F.col("own_shift") == F.col("shift") + F.col("its_shift"))
    )
    covers = (F.col("its_start") <= F.col("start") - F.col("shift")) & (F.col("its_end") >= F.col("end") - F.col("shift"))
    return own.join(renamed("its"), same_place & covers).select(*_PLACE, "start", "end").distinct()


def repeated_passages(documents: DataFrame, min_chars: int = 100) -> DataFrame:
    """``(doc_id, start, end, first_doc_id, is_first)`` for each passage that other documents hold too.

    ``first_doc_id`` is the smallest id among the documents with the passage, and has it word for word. Its own
    passage has ``is_first``, even if others hold only parts of it; the others are copies that can go. A copy that lies
    within a longer passage whose first document is its own has a row besides that passage's. Of copies that overlap, with
    different first documents, only as many have rows as it takes to cover the copied text."""
    pieces = _merged(shared_windows(documents, min_chars)).checkpoint()
    passages = _merged(pieces.union(_bridges(pieces)))
    columns = ["doc_id", "start", "end", F.col("first").alias("first_doc_id")]
    # A document's pieces are no more than its windows.
    pieces = F.array_sort(F.collect_list(F.struct(*columns[1:]))).alias("pieces")
    copies = passages.where("first != doc_id").groupBy("doc_id").agg(pieces)
    needed = copies.mapInArrow(_cover_rows, "doc_id long, start int, end int, first_doc_id long")
    firsts = passages.where("first = doc_id").select(*columns, F.lit(True).alias("is_first"))
    return firsts.union(needed.select("*", F.lit(False)))


def shared_windows(documents: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, first, shift, start, end`` of each window that two documents have: the first of them, and by how much
    the window is further on than there."""
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    windows = texts.mapInArrow(_window_rows(min_chars), "doc_id long, start int, end int, digest long, again boolean")
    once = F.when(~F.col("again"), F.col("doc_id"))
    held = windows.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.min_by("start", once).alias("first_start")
    )
    repeated = join_hot_keys(windows.drop("again"), held.where("first < last").drop("last"), "digest")
    shift = F.when(F.col("first") == F.col("doc_id"), 0).otherwise(F.col("start") - F.col("first_start"))
    return repeated.select("doc_id", "first", shift.alias("shift"), "start", "end")


def without_copies(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut from ``text`` in all documents but the first that has them."""
    spans = passages.where("not is_first").groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.expr("struct(bigint(start) as start, bigint(end) as end)"))).alias("spans")
    )
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("key"))
    joined = rows.join(spans, rows["key"] == spans["doc_id"], "left")
    text = F.col("document.text")
    cut = F.when(F.col("spans").isNull(), text).otherwise(replace_spans(text, F.col("spans"), ""))
    return joined.select(*[cut.alias(c) if c == "text" else F.col("document").getField(c).alias(c) for c in documents.columns])


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every passage that documents share, with the document that keeps it."""
    return repeated_passages(read_table(spark, root, "documents"))
