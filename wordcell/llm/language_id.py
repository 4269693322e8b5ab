"""The language of a text, from its words first and from pieces of words where those are unknown.

Words are counted by language over all texts to learn from. A word that makes up at least one in
``1 / LEAST_WORD`` words of some language is known and votes for each language with the logarithm of its
frequency there. An unknown word falls back to its longest known pieces: runs of five characters, then
four, and so on down to one, the ends of the word included. They vote with their mean. The least
frequency is relative, so it bounds the model by the number of languages, however much text there is.

Frequencies are smoothed towards those in all languages together, so a language with little text neither
gains nor loses by what it has not seen. The score is the probability of the winner, given the votes and
how common each language is.

Texts without letters are ``und`` with score 0, as are all texts if there was none to learn from. Texts in
an unknown script get the most common language. Repeated rows count each time.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcell.llm.text import Numbering, letter_runs, slices
from wordcell.sources.warehouse import read_table

LEAST_WORD = 1e-5
LEAST_PIECE = 5e-5
LONGEST_PIECE = 5
UNKNOWN = "und"
_SMOOTHING = 50.0
_SLICE_BYTES = 8_000_000
_REMEMBERED = 500_000


def _words(text: str | None) -> list[bytes]:
    return letter_runs((text or "").lower())


def _pieces(word: str, size: int) -> list[str]:
    """Runs of ``size`` characters of a word between two spaces; of a single one those of the word alone."""
    word = word if size == 1 else f" {word} "
    return [word[i : i + size] for i in range(len(word) - size + 1)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for batch in batches for part in slices(batch, _SLICE_BYTES)):
        counts: dict[str, Counter] = defaultdict(Counter)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            counts[lang].update(_words(text))
        for lang, words in counts.items():
            yield pa.record_batch(
                [pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.binary()).cast(pa.string()), pa.array(list(words.values()), pa.int64())],
                ["lang", "item", "n"],
            )


def _count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[tuple[str, int], Counter] = defaultdict(Counter)
        for lang, word, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "item", "n"))):
            for size in range(1, LONGEST_PIECE + 1):
                pieces = counts[lang, size]
                for piece in _pieces(word, size):
                    pieces[piece] += n
        for (lang, size), pieces in counts.items():
            yield pa.record_batch(
                [
                    pa.array([lang] * len(pieces), pa.string()), pa.array([size] * len(pieces), pa.int32()),
                    pa.array(list(pieces), pa.string()), pa.array(list(pieces.values()), pa.int64()),
                ],
                ["lang", "size", "item", "n"],
            )


@dataclass(frozen=True)
class LanguageModel:
    """For each language the log of its share of texts, and for each known word (size 0) or piece of a size a row
    of log frequencies by language."""

    languages: list[str]
    prior: np.ndarray
    rows: dict[tuple[int, str], int]
    votes: np.ndarray

    def vote(self, word: str) -> np.ndarray:
        known = self.rows.get((0, word))
        if known is not None:
            return self.votes[known]
        for size in range(LONGEST_PIECE, 0, -1):
            found = [row for row in (self.rows.get((size, piece)) for piece in _pieces(word, size)) if row is not None]
            if found:
                return self.votes[found].mean(axis=0)
        return np.zeros(len(self.languages))


def fit_languages(documents: DataFrame) -> LanguageModel:
    """Learn from all rows of ``documents (lang, text)`` whose ``lang`` isn't null."""
    labelled = documents.select(F.col("lang").cast("string").alias("lang"), "text").where("lang is not null")
    texts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(texts)
    words = labelled.mapInArrow(_count_words, "lang string, item string, n long").groupBy("lang", "item").agg(F.sum("n").alias("n"))
    words = words.select("lang", F.lit(0).alias("size"), "item", "n").checkpoint()
    pieces = words.mapInArrow(_count_pieces, "lang string, size int, item string, n long").groupBy("lang", "size", "item").agg(F.sum("n").alias("n"))
    items = words.union(pieces).checkpoint()
    totals = {(row["lang"], row["size"]): row["n"] for row in items.groupBy("lang", "size").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        return LanguageModel(languages, np.log([texts[lang] / sum(texts.values()) for lang in languages]), {}, np.zeros((0, len(languages))))
    # A row for each language and size, so it is as small as the list of languages.
    least = [(lang, size, n * (LEAST_PIECE if size else LEAST_WORD)) for (lang, size), n in totals.items()]
    bounds = documents.sparkSession.createDataFrame(least, "lang string, size int, least double")
    known = (
        items.join(F.broadcast(bounds), ["lang", "size"])
        .groupBy("size", "item")
        .agg(F.max(F.col("n") >= F.col("least")).alias("known"), F.collect_list(F.struct("lang", "n")).alias("counts"))
        .where("known")
        .select("size", "item", "counts")
        .toArrow()
    )
    number = {lang: i for i, lang in enumerate(languages)}
    sizes, counts = known["size"].to_numpy(), known["counts"].combine_chunks()
    held = counts.flatten()
    matrix = np.zeros((len(sizes), len(languages)))
    at = np.repeat(np.arange(len(sizes)), counts.value_lengths().to_numpy())
    matrix[at, [number[lang] for lang in held.field("lang").to_pylist()]] = held.field("n").to_numpy()
    whole = np.array([[totals.get((lang, size), 0) for lang in languages] for size in range(LONGEST_PIECE + 1)], float)[sizes]
    anywhere = matrix.sum(axis=1, keepdims=True) / whole.sum(axis=1, keepdims=True)
    votes = np.log((matrix + _SMOOTHING * anywhere) / (whole + _SMOOTHING)).astype(np.float32)
    rows = {key: i for i, key in enumerate(zip(sizes.tolist(), known["item"].to_pylist()))}
    prior = np.log([texts[lang] / sum(texts.values()) for lang in languages])
    return LanguageModel(languages, prior, rows, votes)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for each row of ``documents (doc_id, text)``."""
    languages = np.array([*model.languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, votes = Numbering(), np.zeros((0, len(model.languages)), np.float32)
        for batch in (part for batch in batches for part in slices(batch, _SLICE_BYTES)):
            if len(words) > _REMEMBERED:
                words, votes = Numbering(), votes[:0]
            texts, known = batch.column("text").to_pylist(), len(words)
            codes = [words.codes(_words(text)) for text in texts]
            if len(words) > known:
                votes = np.vstack([votes, [model.vote(word.decode()) for word in words.items()[known:]]]).astype(np.float32)
            best, score = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
            for i, text in enumerate(texts):
                if model.languages and text and any(map(str.isalpha, text)):
                    total = votes[codes[i]].sum(axis=0, dtype=float) + model.prior
                    best[i] = total.argmax()
                    score[i] = 1 / np.exp(total - total.max()).sum()
            yield pa.record_batch([batch.column("doc_id"), pa.array(languages[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(predict, f"doc_id {key}, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them; the others are held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = fit_languages(documents.where(~held_out))
    return identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
