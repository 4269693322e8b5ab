"""Property tests against brute-force Python versions of the tokenizer and
the segmenter, on generated text."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wordcell.functions.text import FOLD_FROM, FOLD_TO
from wordcell.operators.segment import Segmenter, dictionary_words
from wordcell.operators.tokenize import token_counts, word_counts

FOLD = str.maketrans(FOLD_FROM, FOLD_TO)
CJK = re.compile("[぀-ヿ㐀-䶿一-鿿가-힯豈-﫿]+")
ALPHA, NUM, MIXED = r"[a-z]+", r"[0-9](?:[0-9,.]*[0-9])?", r"[a-z0-9][a-z0-9#&+.@_-]*"
WORDS = ["北京", "北京大学", "大学", "学生", "生活", "中华", "华人", "人民", "共和国", "中华人民共和国", "生"]
ALPHABET = list("aZ9.,_-@+#& \t\r") + ["ｂ", "Ｃ", "３", "　", "é", "﻿"] + list("北京大学生活中华人民共和国我")


def brute_tokens(text):
    n = text.translate(FOLD)
    toks = re.findall(ALPHA, n) + re.findall(NUM, n)
    toks += [t for t in re.findall(MIXED, n) if not re.fullmatch(ALPHA, t) and not re.fullmatch(NUM, t)]
    for run in CJK.findall(n):
        covered = set()
        for s in range(len(run)):
            for w in WORDS:
                if run.startswith(w, s):
                    toks.append(w)
                    covered.update(range(s, s + len(w)))
        toks += [run[p] for p in range(len(run)) if p not in covered]
    return toks


texts = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=30, max_size=30)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_tokens_equal_brute_force(spark, batch):
    lines = spark.createDataFrame(list(enumerate(batch)), "line_id long, line string")
    seg = Segmenter(dictionary_words(spark.createDataFrame([(w,) for w in WORDS], "word string")))
    per_line = {}
    for r in token_counts(lines, ["line_id"], "line", seg).collect():
        per_line.setdefault(r["line_id"], Counter())[r["token"]] = r["n"]
    for i, text in enumerate(batch):
        assert per_line.get(i, Counter()) == Counter(brute_tokens(text)), text
    corpus = {r["word"]: r["cnt"] for r in word_counts(lines, "line", seg).collect()}
    assert corpus == dict(sum((Counter(brute_tokens(t)) for t in batch), Counter()))
