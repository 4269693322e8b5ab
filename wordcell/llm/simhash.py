"""Near-duplicate documents by SimHash, found through deletion-variant signatures.

A text's 64-bit fingerprint sets each bit that over half of its word-shingle hashes set.
Two texts are linked if their fingerprints differ in at most two bits. A fingerprint is cut
into two halves, so at least one half of a linked pair differs in one bit at most. Blanking
each bit of each half in turn gives 64 signatures, and linked fingerprints share at least
one. Fingerprints are brought together by signature and the whole distance is checked there.

Exact copies share one fingerprint and are linked before any search. Within a signature's
group the links found are reduced to a forest on the spot, so a group yields fewer links
than it has members. Null, empty and blank texts have no words and get fingerprint zero,
which is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wordcell.llm.components import connected_components
from wordcell.llm.joins import join_hot_keys
from wordcell.llm.text import ascii_lower_words
from wordcell.operators.partitioning import default_parallelism
from wordcell.session import scratch_path
from wordcell.sources.warehouse import read_table

HALF_BITS = 32
MAX_DISTANCE = 2
#: The flips that lead from a fingerprint to all others within the distance.
_FLIPS = np.array([sum(1 << b for b in bits) for n in (1, 2) for bits in combinations(range(64), n)], np.uint64)


def fingerprint(text: str | None, width: int = 3) -> int:
    """The SimHash of a text's ``width``-word shingles, repeats included."""
    words = ascii_lower_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1).tolist()
    ends = (ends - 1).tolist()
    last = max(1, len(words) - width + 1)
    spans = zip(starts[:last], ends[width - 1 :] or ends[-1:])
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, last)
    ones = np.zeros(64, np.int64)
    for part in range(0, last, 1 << 16):
        block = hashes[part : part + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > last, bitorder="little").view(np.uint64)[0])


def _text_hash() -> Column:
    return F.xxhash64("text")


def fingerprints(documents: DataFrame, width: int = 3) -> DataFrame:
    """``(doc_id, text_hash, fingerprint)`` for each row; the fingerprint's bits are held in a signed long."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(text, width) for text in texts.to_pylist()], np.uint64).view(np.int64))

    return documents.select("doc_id", _text_hash().alias("text_hash"), simhash("text").alias("fingerprint"))


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        up = parent[parent]
        if (up == parent).all():
            return parent
        parent = up


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unite the trees of ``a[i]`` and ``b[i]`` for every ``i``."""
    while True:
        ra, rb = parent[a], parent[b]
        open_ = ra != rb
        if not open_.any():
            return parent
        a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
        parent = parent.copy()
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        parent = _roots(parent)


def _forest(keys: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by key, links (member, root) that join all values of a key within the distance.

    Small groups compare each row with its followers. In a large group it is cheaper to look up
    every value that a few flipped bits lead to."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    parent = np.arange(len(keys))
    large = sizes > len(_FLIPS)
    ends = np.repeat(np.where(large, starts, starts + sizes), sizes)
    rows = np.flatnonzero(ends > np.arange(len(keys)) + 1)
    step = 1
    while len(rows):
        near = rows[np.bitwise_count(values[rows] ^ values[rows + step]) <= distance]
        parent = _merge(parent, near, near + step)
        step += 1
        rows = rows[rows + step < ends[rows]]
    for start, size in zip(starts[large], sizes[large]):
        order = np.argsort(values[start : start + size], kind="stable")
        group = values[start : start + size][order]
        for flip in _FLIPS[np.bitwise_count(_FLIPS) <= distance]:
            at = np.minimum(np.searchsorted(group, group ^ flip), size - 1)
            near = np.flatnonzero(group[at] == group ^ flip)
            parent = _merge(parent, start + order[near], start + order[at[near]])
    linked = np.flatnonzero(parent != np.arange(len(keys)))
    return linked, parent[linked]


def _links(distance: int):
    def joined(group: list[pa.RecordBatch]) -> pa.RecordBatch:
        keys = np.concatenate([batch.column("signature").to_numpy() for batch in group])
        values = np.concatenate([batch.column("fingerprint").to_numpy() for batch in group])
        member, root = _forest(keys, values.view(np.uint64), distance)
        return pa.record_batch([pa.array(values[member]), pa.array(values[root])], ["a", "b"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by signature; the last group of a batch waits until another signature follows."""
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("signature").to_numpy()
            if waiting and waiting[-1].column("signature")[-1].as_py() == keys[-1]:
                waiting.append(batch)
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            yield joined([*waiting, batch.slice(0, last)])
            waiting = [batch.slice(last)]
        if waiting:
            yield joined(waiting)

    return links


def near_fingerprints(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints within ``distance`` (0 to 2) of one another.
    ``distinct`` holds each fingerprint once."""
    value = F.col("fingerprint")
    halves = (value.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(value, HALF_BITS))
    # half (1 bit), blanked bit (5 bits), the half without it (32 bits)
    signatures = [
        half.bitwiseAND(0xFFFFFFFF ^ (1 << bit)) + F.lit(((side * HALF_BITS) + bit) << HALF_BITS)
        for side, half in enumerate(halves)
        for bit in range(HALF_BITS)
    ]
    # A set width, since Spark would merge the short list of fingerprints into few tasks just before it grows.
    width = max(int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")), default_parallelism(distinct))
    # By its hash, because Spark drops a shuffle by the column that the rows are already dealt by.
    dealt = distinct.select("fingerprint").repartition(width, F.xxhash64("fingerprint"))
    keyed = dealt.select("fingerprint", F.explode(F.array(*signatures)).alias("signature"))
    grouped = keyed.repartition("signature").sortWithinPartitions("signature")
    return grouped.mapInArrow(_links(distance), "a long, b long").distinct()


def _classes(known: DataFrame, distance: int) -> DataFrame:
    """``(fingerprint, component, component_id)`` for each fingerprint of ``known (doc_id, fingerprint)``."""
    first = known.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    components = connected_components(near_fingerprints(first.select("fingerprint"), distance))
    joined = first.join(components, first["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    ids = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    return join_hot_keys(joined, ids, "component").select("fingerprint", "component", "component_id")


def near_duplicates(documents: DataFrame, width: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, text_hash, fingerprint, component, component_id)`` for each row. A component holds all
    documents that links lead to, and its id is the smallest ``doc_id`` in it (null if all are)."""
    spark = documents.sparkSession
    folder = scratch_path(spark, "fingerprints")
    fingerprints(documents, width).write.parquet(folder)
    known = spark.read.parquet(folder)
    return known.join(_classes(known, distance), "fingerprint")


def keep_one_of_each(documents: DataFrame, width: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without near duplicates: of each component the row with the smallest ``doc_id``
    stays, and of fully repeated rows one. A row without ``doc_id`` stays only if its component has no other."""
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    kept = near_duplicates(documents, width, distance).groupBy("component").agg(F.min(order).alias("kept")).select("kept")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", _text_hash().alias("text_hash"))
    rows = documents.select(F.struct("*").alias("document"), key.alias("key"))
    same = [rows["key"][name].eqNullSafe(kept["kept"][name]) for name in ("doc_id", "text_hash")]
    return rows.join(kept, same, "left_semi").dropDuplicates(["key"]).select("document.*")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    found = near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
