"""Token ids of documents in compact files.

Documents are tokenised in ascending order of ``doc_id`` and their ids, each document closed
by an end id, are packed with Simple-8b. The files are a Parquet table whose rows are segments
of whole documents: ``part`` and ``first_token`` give a segment's place, ``doc_ids`` and
``n_tokens`` its documents, ``tokens`` the packed ids.

Null and empty texts have only the end id. Documents without ``doc_id`` come first, and rows
that share a ``doc_id`` are ordered by text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from wordcell.llm.simple8b import pack, unpack
from wordcell.llm.text import WordIds, slices
from wordcell.session import scratch_path
from wordcell.sources.warehouse import read_table

SEGMENT_BYTES = 4_000_000
_STOP = re.compile(r"([a-z])([.,]) ")
# First bytes of U+0300 to U+036F, the marks that join Latin letters.
_MARKS = (b"\xcc", b"\xcd")
_LETTERS = re.compile("[a-zß-öø-ÿ]+")


@lru_cache(maxsize=1)
def _word_encoder(definition: str) -> WordIds:
    """Remembers words from task to task. Valid for byte-level tokenizers that fold case, drop white
    space and mark the last token of a word, so that no token spans two words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
    tokenizer = Tokenizer.from_str(definition)
    ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
    ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    # Words of small letters need no normalising and are split at spaces alone.
    plain_tokenizer = Tokenizer.from_str(definition)
    plain_tokenizer.normalizer = None
    plain_tokenizer.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])

    def encode_texts(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [encoding.ids for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum())), lengths

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Such words have one last token each, so many can be encoded as one text.
        plain = np.fromiter((_LETTERS.fullmatch(word) is not None for word in words), bool, len(words))
        letters = [word for word, is_plain in zip(words, plain) if is_plain]
        joined, _ = encode_texts(plain_tokenizer, [" ".join(letters[i : i + 500]) for i in range(0, len(letters), 500)])
        others, lengths = encode_texts(tokenizer, [word for word, is_plain in zip(words, plain) if not is_plain])
        size = np.empty(len(words), np.int64)
        size[plain], size[~plain] = np.diff(np.flatnonzero(ends_word[joined]), prepend=-1), lengths
        from_joined = np.repeat(plain, size)
        ids = np.empty(len(from_joined), np.uint32)
        ids[from_joined], ids[~from_joined] = joined, others
        return ids, size

    return WordIds(encode, most=700_000)


def _words(text: str | None) -> list[str]:
    """The text in parts that can be encoded one by one, as alike as possible: ASCII letters are
    folded, and a full stop or comma after a word stands alone. Texts that may hold special
    tokens, which are told by case, are only split, as are texts with combining marks: some join a small
    letter but not its capital."""
    text = (text or "").replace("\n", " ")
    data = text.encode()
    if "<|" not in text and not any(lead in data for lead in _MARKS):
        text = _STOP.sub(r"\1 \2 ", data.lower().decode())
    return text.split(" ")


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenise ``documents (doc_id, text)`` into ``folder``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_encoder(definition)
        part, first = TaskContext.get().partitionId(), 0
        for batch in (piece for batch in batches for piece in slices(batch, SEGMENT_BYTES)):
            ids, lengths = encoder.encode([_words(text) for text in batch.column("text").to_pylist()])
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            lengths = lengths + 1
            row = {"part": part, "first_token": first, "doc_ids": batch.column("doc_id").to_pylist(), "n_tokens": lengths, "tokens": pack(ids)}
            yield pa.RecordBatch.from_pylist([row], schema)
            first += len(ids)

    schema = pa.schema(
        {"part": pa.int32(), "first_token": pa.int64(), "doc_ids": pa.list_(pa.int64()), "n_tokens": pa.list_(pa.int64()), "tokens": pa.binary()}
    )
    columns = "part int, first_token long, doc_ids array<bigint>, n_tokens array<bigint>, tokens binary"
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, columns).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, tokens)`` for each document: the number of ids before it in all files, and its
    ids as little-endian unsigned 32-bit integers."""
    segments = spark.read.parquet(folder)
    sizes = segments.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("size"))
    # A row for each written partition.
    before, starts = 0, []
    for part, size in sorted(sizes.collect()):
        starts.append((part, before))
        before += size
    parts = spark.createDataFrame(starts, "part int, before long")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, lengths, packed, first = (batch.column(c)[row] for c in ("doc_ids", "n_tokens", "tokens", "start"))
                ids = unpack(packed.as_py()).astype("<u4")
                ends = np.cumsum(lengths.values.to_numpy())
                offsets = pa.py_buffer(np.r_[0, ends * 4].astype(np.int64))
                tokens = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, offsets, pa.py_buffer(ids)])
                starts = first.as_py() + np.r_[0, ends[:-1]]
                yield pa.record_batch([doc_ids.values, pa.array(starts), tokens.cast(pa.binary())], ["doc_id", "start", "tokens"])

    placed = segments.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("first_token"))
    return placed.select("start", "doc_ids", "n_tokens", "tokens").mapInArrow(decode, "doc_id long, start long, tokens binary")


def document_tokens(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenise all documents into files and describe each document's ids as read from them.
    The tokenizer is ``word_bpe_49k.json`` in ``TOKENIZER_DIR`` unless another file is given."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = scratch_path(spark, "tokens")
    write_token_files(read_table(spark, root, "documents"), folder, tokenizer_file, end_id=2)
    tokens = F.col("tokens")
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length(tokens) / 4).cast("bigint").alias("n_tokens"), F.crc32(tokens).alias("ids_crc32")
    )
