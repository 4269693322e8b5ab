"""Encoding gives the reference library's ids, and decoding gives the text back."""

import os
import random

import pytest
import sentencepiece

from wordcell.llm.sentencepiece_ids import Vocabulary, encode_documents


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_librarys(spark, model_file, data_dir):
    rng = random.Random(3)
    texts = [None, "", " ", "hello   world\n\n  x", "a" * 5000, "北京 梦 😀 1234567", " " * 47 + "9", "x" + " " * 33 + "é\tö\r\n", "<s> </s> <0x0A>", "▁a"]
    texts += ["".join(rng.choices("abcdeinorst  ERNTé1\n.,", k=rng.randrange(60))) for _ in range(1000)]
    odd = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").selectExpr("doc_id + 10000", "text")
    both = odd.union(documents)
    got = {r["doc_id"]: r for r in encode_documents(both, Vocabulary.load(model_file)).collect()}
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for doc_id, text in both.collect():
        assert got[doc_id]["ids"] == processor.encode(text or "")
        assert got[doc_id]["decoded"] == (text or "").replace("▁", " ")
    assert encode_documents(odd.limit(0), Vocabulary.load(model_file)).count() == 0
