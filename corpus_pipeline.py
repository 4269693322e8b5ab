"""A pipeline that turns raw documents into token ids for language-model training.

Each stage takes ``(spark, docs, root)``, with the documents that the stage before it kept and the
folder of the other tables, and returns a DataFrame. All but the last return documents with all
their columns. ``run`` writes each stage's result to the session's checkpoint folder and hands on
what it reads back, so a failure costs one stage at most.

Null, empty and blank texts are documents like others, rows without ``doc_id`` too. Columns that the stages
don't know are handed on, whatever their names. Without documents every stage returns none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcell.llm.decontamination import without_benchmark_copies
from wordcell.llm.secrets import redact_secrets, scan_into_ledger
from wordcell.llm.sentencepiece_ids import Vocabulary, encode_documents
from wordcell.llm.simhash import keep_one_of_each
from wordcell.llm.toxicity import THRESHOLD, fit_toxicity, toxicity
from wordcell.session import scratch_path
from wordcell.sources.warehouse import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones, does not find toxic.

    Each row is judged by its text, so repeated rows stay or go together. A null or empty text gets the score of a text
    without telling words. If no document is labelled toxic, all stay."""
    model = fit_toxicity(docs, read_table(spark, root, "labels"))
    return docs.where(toxicity(F.col("text"), model) < THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest ``doc_id``.

    Of fully repeated rows one stays. All null, empty and blank texts are copies of one another. A row without ``doc_id``
    stays only if all of its group have none."""
    return keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item of five words or more, edited copies included.

    Each row is judged by its text, so a clean row stays even if another with its ``doc_id`` goes. Null and empty texts
    stay. Without benchmark items all stay."""
    return without_benchmark_copies(docs, read_table(spark, root, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets blotted out of their texts and ``n_chars`` brought up to date.

    Repeated texts are scanned once and redacted in every row. Null texts stay null, and their ``n_chars`` is null."""
    ledger = scan_into_ledger(docs, scratch_path(spark, "secret-ledger"))
    clean = redact_secrets(docs, ledger)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each document and the text they decode to: ``doc_id, ids, decoded``, a row for each document.

    Null and empty texts have no ids and decode to an empty text."""
    return encode_documents(docs, Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secrets", redact),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``root``."""
    docs = read_table(spark, root, "documents")
    folder = scratch_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
