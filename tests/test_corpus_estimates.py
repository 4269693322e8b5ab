"""The sketch-based corpus reports hold their error bounds against the exact word count."""

from wordcell.plans import wordcount


def test_approx_top_words_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {r["word"]: r["cnt"] for r in wordcount.word_count_frame(spark, root).collect()}
    n = sum(exact.values())
    phi, eps = 0.001, 0.0001
    got = {r["word"]: r["est_cnt"] for r in wordcount.approx_top_words(spark, root, phi, eps).collect()}
    assert {w for w, c in exact.items() if c >= phi * n} <= set(got)
    for word, est in got.items():
        assert exact[word] >= (phi - eps) * n
        assert abs(exact[word] - est) <= eps * n


def test_approx_distinct_words_within_three_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = wordcount.word_count_frame(spark, root).count()
    est = wordcount.approx_distinct_words(spark, root).first()["words"]
    assert abs(est - exact) / exact <= 0.03


def test_wordcount_table_reads_back_the_word_count(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    table = sorted(map(tuple, wordcount.wordcount_table_read(spark, root).collect()))
    assert table == sorted(map(tuple, wordcount.word_count_frame(spark, root).collect()))
    assert table == sorted(map(tuple, wordcount.word_count(spark, root).collect()))
