"""Quality rules: a hashed n-gram log-likelihood ratio with fixed thresholds.

Words and word pairs are hashed into bins. Two multinomials over the bins are
estimated, one from trusted documents and one from the whole corpus; a text's score is
the mean log ratio over its n-grams, so length does not matter. A text is kept if the
score reaches a fixed threshold and it passes the length and repetition rules.

Everything is built-in DataFrame functions. Null and empty texts have no words and are
not kept. Repeated rows are judged alike.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcell.sources.warehouse import read_table

BINS = 1 << 13
THRESHOLD = -0.04
_SPACE = " \t\n\x0b\f\r"


def with_words(texts: DataFrame) -> DataFrame:
    """Adds ``words``: the white-space separated words of ``text``, none for a null."""
    trimmed = F.btrim(F.coalesce(F.col("text"), F.lit("")), F.lit(_SPACE))
    return texts.withColumn("words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")))


def _word(at: Column) -> Column:
    return F.get("words", at)


def _positions(width: int) -> Column:
    """0, 1, ... for each window of so many words."""
    last = F.size("words") - width
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _bin(*words: Column) -> Column:
    return F.pmod(F.xxhash64(*words), F.lit(BINS)).cast("int")


def n_repeat_words(width: int = 3) -> Column:
    """How many words lie in windows of ``width`` words that the text holds twice or more."""
    windows = F.transform(
        _positions(width), lambda i: F.struct(F.xxhash64(*[_word(i + k) for k in range(width)]).alias("h"), i.alias("at"))
    )

    def repeated(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda w, i: (w["h"] == F.get(ordered, i - 1)["h"]) | (w["h"] == F.get(ordered, i + 1)["h"]))
        covered = F.aggregate(
            F.sort_array(F.transform(twice, lambda w: w["at"])),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda seen, at: F.struct((seen["n"] + at + width - F.greatest(seen["end"], at)).alias("n"), (at + width).alias("end")),
            lambda seen: seen["n"],
        )
        return covered

    # The one-element array binds the sorted windows once for all the look-ups in them.
    return F.transform(F.array(F.sort_array(windows)), repeated)[0].cast("bigint")


def _grams() -> Column:
    """The bins of all words and word pairs of a text."""
    pairs = F.transform(_positions(2), lambda i: _bin(_word(i), _word(i + 1)))
    return F.concat(F.transform("words", lambda word: _bin(word)), pairs)


def bin_log_ratios(documents: DataFrame, trusted: DataFrame) -> list[float]:
    """For each of the ``BINS`` bins, the log of its probability in trusted documents over that in
    all documents, both with add-one smoothing. ``trusted`` is a bounded list of ``doc_id``."""
    marks = F.broadcast(trusted.select("doc_id", F.lit(1).alias("trusted")).distinct())
    texts = with_words(documents.select("doc_id", "text").join(marks, "doc_id", "left"))
    counts = texts.select("trusted", F.explode(_grams()).alias("bin")).groupBy("bin").agg(
        F.count("trusted").alias("t"), F.count("*").alias("n")
    )
    found = {row["bin"]: (row["t"], row["n"]) for row in counts.collect()}
    base = log((sum(n for _, n in found.values()) + BINS) / (sum(t for t, _ in found.values()) + BINS))
    smoothed = [found.get(b, (0, 0)) for b in range(BINS)]
    return [log((t + 1) / (n + 1)) + base for t, n in smoothed]


def mean_log_ratio(ratios: list[float]) -> Column:
    """Mean log ratio of the n-grams of ``words``; null without words."""
    # One constant array, folded by the optimiser, instead of an expression for each bin.
    table = F.split(F.lit(",".join(f"{ratio:.4f}" for ratio in ratios)), ",").cast("array<double>")
    total = F.aggregate(_grams(), F.lit(0.0), lambda seen, gram: seen + F.get(table, gram))
    return F.when(F.size("words") > 0, total / (2 * F.size("words") - 1))


def document_quality(spark: SparkSession, root: str, max_trusted: int = 20_000) -> DataFrame:
    """Rule counts and verdict for every document. At most ``max_trusted`` documents labelled as good
    make up the trusted side; the raw side is the whole corpus."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    good = read_table(spark, root, "labels").where("quality = 1 and doc_id is not null").select("doc_id")
    trusted = good.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
    ratios = bin_log_ratios(documents, trusted)
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    symbols = F.length(F.regexp_replace(F.coalesce("text", F.lit("")), r"[^#*$%&|<>]+", ""))
    chars = F.length(F.translate(F.coalesce("text", F.lit("")), _SPACE, ""))
    counted = with_words(documents).select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        chars.cast("bigint").alias("word_chars"),
        symbols.cast("bigint").alias("n_symbols"),
        F.transform(F.array(lines), lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))[0].cast("bigint").alias("n_dup_lines"),
        n_repeat_words().alias("n_repeat_words"),
        mean_log_ratio(ratios).alias("log_ratio"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("log_ratio") >= THRESHOLD)).alias("kept"),
        "log_ratio",
    )
