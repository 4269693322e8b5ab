"""Benchmark items in training texts: rare n-gram seeds, then Smith-Waterman alignment.

Every run of five words of an item is a seed. Texts are scanned for all seeds; a bitmap of fixed
size, made from the seeds, keeps other words from leaving the scan. Around its seeds a text yields
passages, and a join on an item's rarest seeds pairs passages with items. Each pair is aligned
with match 1, mismatch -1 and gap -2, and the score is divided by the item's length in words.

An item of n words that reaches similarity s loses (1 - s) n points at most. An edit costs two points or more and
breaks up to five seeds, a word missing at an end costs one point and breaks one seed. That bounds
the broken seeds, so the rarest seeds, one more than the bound, are enough to look for: common
phrases make no candidates, and no copy is lost however often an item was copied. Only a copy without
five unchanged words in a row is not found; at 0.7 none of an item of 15 words or more is like that.

Words are lower-cased and lose ASCII punctuation. Items with fewer than five words can't be told
from chance: ``find_short_items`` names the texts that hold them word for word, and nothing is dropped for them. Null and empty texts match nothing; repeated rows of either
table match like others, once per pair of ids. Documents without ``doc_id`` are judged as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcell.llm.joins import join_hot_keys
from wordcell.llm.text import plain_words
from wordcell.session import scratch_path
from wordcell.sources.warehouse import read_table

SEED_WORDS = 5
SIMILARITY = 0.8
MISMATCH, GAP = 1, 2
BITMAP_BITS = 24
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F], np.uint64)


def seeds(words: list[bytes], size: int = SEED_WORDS) -> np.ndarray:
    """The hash of every run of ``size`` words, one to five."""
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    n = max(0, len(words) - size + 1)
    mixed = np.zeros(n, np.uint64)
    for k, factor in enumerate(_FACTORS[:size]):
        mixed += (codes[k : k + n] + np.uint64(1)) * factor
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bitmap positions of each seed."""
    mask = np.uint64((1 << BITMAP_BITS) - 1)
    return hashes & mask, (hashes >> np.uint64(32)) & mask


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where ``hashes`` has a value with both its bits set."""
    one, other = _bits(hashes)
    at = np.flatnonzero((bitmap[one >> np.uint64(3)] >> (one & np.uint64(7)).astype(np.uint8)) & 1)
    other = other[at]
    return at[((bitmap[other >> np.uint64(3)] >> (other & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)]


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [plain_words(text) for text in batch.column("text").to_pylist()]
        yield pa.record_batch(
            [
                batch.column("item_id"),
                pa.array([b" ".join(w).decode() for w in words]),
                pa.array([len(w) for w in words], pa.int32()),
                pa.array([np.unique(seeds(w, min(len(w), SEED_WORDS) or 1)).view(np.int64) for w in words], pa.list_(pa.int64())),
            ],
            ["item_id", "words", "n_words", "seeds"],
        )


def _bitmap(items: DataFrame) -> np.ndarray:
    """Two bits set for each seed, in a bitmap whose size does not depend on the items."""
    mask = (1 << BITMAP_BITS) - 1
    seed = items.select(F.explode("seeds").alias("seed"))
    bit = F.explode(F.array(F.col("seed").bitwiseAND(mask), F.shiftrightunsigned("seed", 32).bitwiseAND(mask)))
    bytes_ = seed.select(bit.alias("bit")).groupBy(F.shiftright("bit", 3).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(bit & 7 as int))")).alias("bits")
    )
    found = bytes_.toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    bitmap[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bitmap


def _passages(bitmap: np.ndarray, reach: int):
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The stretches of a text within ``reach`` words of a seed, with their seeds."""
        for batch in batches:
            ids, texts, found = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = plain_words(text)
                hashes = seeds(words)
                at = _marked(bitmap, hashes)
                if len(at):
                    for group in np.split(at, np.flatnonzero(np.diff(at) > 2 * reach) + 1):
                        ids.append(doc_id)
                        texts.append(b" ".join(words[max(0, group[0] - reach) : group[-1] + SEED_WORDS + reach]).decode())
                        found.append(np.unique(hashes[group]).view(np.int64))
            yield pa.record_batch(
                [pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "passage", "seeds"]
            )

    return passages


def alignment(item: str, passage: str) -> float:
    """The best local alignment of an item's words in a passage, as a share of a perfect one."""
    if f" {item} " in f" {passage} ":
        return 1.0
    words, text = item.split(" "), np.array(passage.split(" "), object)
    slope = GAP * np.arange(len(text) + 1)
    row, best = np.zeros(len(text) + 1, np.int64), 0
    matches = {word: np.where(text == word, 1, -MISMATCH) for word in set(words)}
    for word in words:
        new = np.maximum(row - GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + matches[word])
        row = np.maximum.accumulate(new + slope) - slope  # gaps in the item
        best = max(best, int(row.max()))
    return best / len(words)


def near_alignment(item: str, passage: str) -> float:
    """The best alignment of an item that keeps one of its seeds. Words farther from all seeds than the item is long
    and as much again can't belong to it, so a passage cut for a longer item costs no more than it must."""
    sought, words = item.encode().split(b" "), passage.encode().split(b" ")
    reach = 2 * len(sought)
    if len(words) <= 2 * reach:
        return alignment(item, passage)
    at = np.flatnonzero(np.isin(seeds(words), seeds(sought)))
    groups = np.split(at, np.flatnonzero(np.diff(at) > 2 * reach) + 1) if len(at) else []
    return max((alignment(item, b" ".join(words[max(0, g[0] - reach) : g[-1] + SEED_WORDS + reach]).decode()) for g in groups), default=0.0)


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("words").to_pylist(), batch.column("passage").to_pylist())
        scores = pa.array([near_alignment(*pair) for pair in pairs], pa.float64())
        yield pa.record_batch([batch.column("doc_id"), batch.column("item_id"), scores], ["doc_id", "item_id", "similarity"])


def _items(benchmark: DataFrame, folder: str) -> DataFrame:
    """``(item, item_id, words, n_words, seeds)`` for each item with words, kept in ``folder``."""
    texts = benchmark.select(F.col("item_id").cast("bigint"), "text").distinct()
    rows = texts.mapInArrow(_item_rows, "item_id long, words string, n_words int, seeds array<bigint>")
    rows.withColumn("item", F.monotonically_increasing_id()).write.parquet(folder)
    return benchmark.sparkSession.read.parquet(folder).where("n_words > 0")


def find_benchmark_copies(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, item_id, similarity)`` for each document and benchmark item whose alignment reaches
    ``similarity``. A replaced word costs two points, so 0.8 allows one in ten and 0.7 three in twenty."""
    spark = documents.sparkSession
    folder = scratch_path(spark, "decontamination")
    items = _items(benchmark, f"{folder}/items").where(F.col("n_words") >= SEED_WORDS)
    lost = F.floor(F.col("n_words") * (1 - similarity) + 1e-9)  # points, rounding errors aside
    longest, most_lost = items.agg(F.max("n_words"), F.max(lost)).first()
    scanned = documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _passages(_bitmap(items), (longest or 0) + (most_lost or 0)), "doc_id long, passage string, seeds array<bigint>"
    )
    scanned.withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/passages")
    passages = spark.read.parquet(f"{folder}/passages")
    found = passages.select("place", F.explode("seeds").alias("seed"))
    frequency = found.groupBy("seed").agg(F.count("*").alias("n"))
    rarest_first = Window.partitionBy("item").orderBy(F.coalesce("n", F.lit(0)), "seed")
    rare = (
        items.select("item", "n_words", F.explode("seeds").alias("seed"))
        .join(frequency, "seed", "left")
        .withColumn("rank", F.row_number().over(rarest_first))
        .where(F.col("rank") <= lost + (SEED_WORDS - 2) * F.floor(lost / 2) + 1)
    )
    candidates = found.join(rare.select("seed", "item"), "seed").select("place", "item").distinct()
    pairs = candidates.join(items.select("item", "item_id", "words"), "item").join(passages.drop("seeds"), "place")
    aligned = pairs.select("doc_id", "item_id", "words", "passage").mapInArrow(_align, "doc_id long, item_id long, similarity double")
    return aligned.where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def find_short_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id)`` for each document that holds an item of one to four words, word for word."""
    items = _items(benchmark, scratch_path(documents.sparkSession, "short-items")).where(F.col("n_words") < SEED_WORDS)
    bitmap, sizes = _bitmap(items), [row["n_words"] for row in items.select("n_words").distinct().collect()]

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = plain_words(text)
                held = {b" ".join(words[i : i + n]).decode() for n in sizes for i in _marked(bitmap, seeds(words, n))}
                ids += [doc_id] * len(held)
                found += held
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(found, pa.string())], ["doc_id", "words"])

    held = documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(phrases, "doc_id long, words string")
    return join_hot_keys(held, items.select("words", "item_id"), "words").select("doc_id", "item_id").distinct()


def without_benchmark_copies(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item. Each row is judged by its text alone, whatever its ``doc_id``."""
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    held = find_benchmark_copies(documents.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("found")).distinct()
    rows = documents.select(F.struct("*").alias("document"), key.alias("key"))
    return rows.join(held, F.col("key") == F.col("found"), "left_anti").select("document.*")


def document_benchmark_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_benchmark_copies(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
