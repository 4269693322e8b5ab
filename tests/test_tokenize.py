from collections import Counter

import pytest
from pyspark.sql import functions as F

from wordcell.functions.text import latin_tokens, normalize_text
from wordcell.operators.segment import Segmenter, dictionary_words
from wordcell.operators.tokenize import cjk_token_counts, latin_token_counts, token_counts, uncovered_char_counts, word_counts

LATIN_CASES = [
    ("Hello hello world", ["hello", "hello", "world"]),
    ("the end.", ["the", "end", "end."]),
    ("win7 C++ a@b.io", ["win", "7", "win7", "c", "c++", "a", "b", "io", "a@b.io"]),
    ("3.14 1,000", ["3.14", "1,000"]),
    ("ación", ["aci", "n"]),
    ("ＡＢ１", ["ab", "1", "ab1"]),
    ("--- !!", []),
    ("", []),
    (None, []),
]

DICTIONARY = ["中华", "华人", "人民", "共和国", "中华人民共和国", "北京", "北京大学", "大学"]
CJK_CASES = [
    ("中华人民共和国", ["中华人民共和国", "中华", "华人", "人民", "共和国"]),
    ("我爱北京大学", ["我", "爱", "北京", "北京大学", "大学"]),
    ("北京，北京", ["北京", "北京"]),
]


def _lines(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id long, line string")


def _dictionary(spark, words):
    return dictionary_words(spark.createDataFrame([(w,) for w in words], "word string"))


@pytest.mark.parametrize("text,expected", LATIN_CASES)
def test_latin_tokens(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(latin_tokens(normalize_text("t")).alias("x")).first()["x"] or []
    assert Counter(got) == Counter(expected)


@pytest.mark.parametrize("text,expected", CJK_CASES)
def test_cjk_segmentation(spark, text, expected):
    seg = Segmenter(_dictionary(spark, DICTIONARY))
    got = cjk_token_counts(_lines(spark, [text]), ["line_id"], "line", seg).collect()
    assert Counter({r["token"]: r["n"] for r in got}) == Counter(expected)


def test_cjk_without_dictionary_gives_characters(spark):
    got = cjk_token_counts(_lines(spark, ["北京，北京 ab"]), ["line_id"], "line", Segmenter(None)).collect()
    assert {r["token"]: r["n"] for r in got} == {"北": 2, "京": 2}


def test_dictionary_cleaning(spark):
    # Made-up dirty entries: BOM, spaces, ideographic space, full width, case, empty.
    raw = ["﻿北京", " 北京 ", "北京　", "ＡＢ", "ab", "", "　", None, "大 学"]
    got = sorted(r["word"] for r in dictionary_words(spark.createDataFrame([(w,) for w in raw], "word string")).collect())
    assert got == ["ab", "北京", "大 学"]


def test_word_counts_union_latin_and_cjk(spark):
    lines = _lines(spark, ["我爱北京大学 Hello", "hello 北京", None, "", "中华人民共和国"])
    seg = Segmenter(_dictionary(spark, DICTIONARY))
    got = {r["word"]: r["cnt"] for r in word_counts(lines, "line", seg).collect()}
    expected = Counter(["我", "爱", "北京", "北京大学", "大学", "hello", "hello", "北京",
                        "中华人民共和国", "中华", "华人", "人民", "共和国"])
    assert got == dict(expected)


def test_per_line_counts_sum_to_corpus_counts(spark):
    texts = ["北京北京 x1 x1", "大学 北京大学", "北京北京 x1 x1"]
    lines = _lines(spark, texts)
    seg = Segmenter(_dictionary(spark, DICTIONARY))
    per_line = token_counts(lines, ["line_id"], "line", seg).groupBy("token").agg(F.sum("n").alias("n")).collect()
    corpus = word_counts(lines, "line", seg).collect()
    assert {r["token"]: r["n"] for r in per_line} == {r["word"]: r["cnt"] for r in corpus}


def test_uncovered_characters(spark):
    lines = _lines(spark, ["我爱北京大学", "我北"])
    seg = Segmenter(_dictionary(spark, DICTIONARY))
    got = {r["ch"]: r["cnt"] for r in uncovered_char_counts(lines, "line", seg).collect()}
    assert got == {"我": 2, "爱": 1, "北": 1}


def test_results_do_not_depend_on_partitioning(spark):
    texts = [f"北京大学 word{i % 7} 中华人民共和国" for i in range(200)]
    seg = Segmenter(_dictionary(spark, DICTIONARY))
    one = word_counts(_lines(spark, texts).coalesce(1), "line", seg).collect()
    many = word_counts(_lines(spark, texts).repartition(13), "line", seg).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_single_character_dictionary_words(spark):
    seg = Segmenter(_dictionary(spark, ["北", "北京", "京大", "学"]))
    got = cjk_token_counts(_lines(spark, ["北京大学北"]), ["line_id"], "line", seg).collect()
    assert {r["token"]: r["n"] for r in got} == {"北": 2, "北京": 1, "京大": 1, "学": 1}


def test_large_dictionary_path_uses_a_shuffle_join(spark, monkeypatch):
    import wordcell.operators.segment as segment

    monkeypatch.setattr(segment, "BROADCAST_DICTIONARY_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        seg = Segmenter(_dictionary(spark, DICTIONARY))
        lines = _lines(spark, [t for t, _ in CJK_CASES])
        counts = word_counts(lines, "line", seg)
        plan = counts._jdf.queryExecution().executedPlan().toString()
        got = {r["word"]: r["cnt"] for r in counts.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan
    assert got == dict(Counter(t for _, toks in CJK_CASES for t in toks))


@pytest.mark.parametrize("fallback", ["1", "16384"])
def test_segmentation_regroup_same_with_sort_or_hash_aggregate(spark, fallback):
    # A threshold of 1 makes the occurrence regroup fall back to sorting at once,
    # as it does on tasks holding many runs; 16384 keeps it a hash aggregate.
    texts = [t for t, _ in CJK_CASES] * 3 + ["北京大学中华人民共和国", "我", "", None]
    expected = Counter(t for _, toks in CJK_CASES for t in toks * 3)
    expected.update(["北京", "北京大学", "大学", "中华人民共和国", "中华", "华人", "人民", "共和国", "我"])
    key = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    spark.conf.set(key, fallback)
    try:
        seg = Segmenter(_dictionary(spark, DICTIONARY))
        got = {r["word"]: r["cnt"] for r in word_counts(_lines(spark, texts), "line", seg).collect()}
        per_line = cjk_token_counts(_lines(spark, texts), ["line_id"], "line", seg).collect()
    finally:
        spark.conf.unset(key)
    assert got == dict(expected)
    assert sum(r["n"] for r in per_line) == sum(expected.values())


def test_tokens_are_counted_inside_their_row(spark):
    counts = latin_token_counts(_lines(spark, ["ab b2 ab 7 7 ab", "", "ab"]), ["line_id"], "line")
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["token"], r["n"]) for r in counts.collect() if r["n"] > 1) == [("7", 2), ("ab", 3)]


def test_runs_of_a_row_are_counted_together_but_not_joined(spark):
    seg = Segmenter(dictionary_words(spark.createDataFrame([("北京",), ("京大",)], "word string")))
    got = cjk_token_counts(_lines(spark, ["北京 大学，北京"]), ["line_id"], "line", seg).collect()
    assert sorted((r["token"], r["n"]) for r in got) == sorted([("北京", 2), ("大", 1), ("学", 1)])
