"""Tokenising a text column into Latin and CJK tokens, and counting them.

Two shapes of output:

* corpus counts - one row per distinct token; tokens are partially aggregated on the
  map side, so only (token, partial count) pairs are shuffled and frequent words
  never concentrate raw rows in one task;
* per-row counts - one row per input row and distinct token, for per-line and
  per-file reports. They are made inside each row, so its tokens are never shuffled.

Corpus counts segment each distinct CJK run once and weight its tokens by how often
the run occurs; per-row counts segment the runs of repeated rows once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcell.functions.text import QUANTITY, cjk_runs, latin_tokens, normalize_text, quantity_phrases, whole_tokens
from wordcell.operators.segment import CJK_CHAR, Segmenter, cjk_chars


NORM = "_norm"


def normalized(rows: DataFrame, ids: list[str], text_col: str) -> DataFrame:
    """``ids..., _norm``: the text normalised once per row; the token expressions
    that follow all read this one column."""
    return rows.select(*ids, normalize_text(text_col).alias(NORM))


def counted(tokens: Column) -> Column:
    """The distinct elements of an array with their occurrences, as an array of ``token, n``."""
    differs = lambda toks: F.transform(toks, lambda t, i: F.when(~t.eqNullSafe(F.get(toks, i - 1)), i))
    # One-element arrays bind the sorted tokens, and the places where a new token starts, once for all the look-ups in them.
    starts = lambda toks: F.array(F.filter(differs(toks), lambda i: i.isNotNull()))
    length = lambda toks, at, start, i: F.coalesce(F.get(at, i + 1), F.size(toks)) - start
    entry = lambda toks, at: lambda start, i: F.struct(
        F.get(toks, start).alias("token"), length(toks, at, start, i).cast("long").alias("n")
    )
    return F.transform(F.array(F.sort_array(tokens)), lambda toks: F.transform(starts(toks), lambda at: F.transform(at, entry(toks, at)))[0])[0]


def latin_token_counts(rows: DataFrame, ids: list[str], text_col: str) -> DataFrame:
    """Counts of letter, number and mixed tokens in each row: ``ids..., token, n``."""
    return normalized(rows, ids, text_col).select(*ids, F.inline(counted(latin_tokens(F.col(NORM)))))


def cjk_token_counts(rows: DataFrame, ids: list[str], text_col: str, segmenter: Segmenter) -> DataFrame:
    """Counts of dictionary-segmented CJK tokens in each row: ``ids..., token, n``.

    The runs of a row are segmented as one text, with a space between them that no word can span. So each row meets
    all its tokens in one join, and only the row's ids and a digest of that text are shuffled for it."""
    norm = F.col(NORM)
    rows = normalized(rows.where(F.col(text_col).rlike(CJK_CHAR)), ids, text_col)
    if segmenter.words is None:
        return rows.select(*ids, F.inline(counted(cjk_chars(norm))))
    texts = rows.select(*ids, F.array_join(cjk_runs(norm), " ").alias("_cjk"))
    # The second key gives both sides a shuffle of the join's own, whose hot partitions Spark can split.
    keys = [F.unhex(F.md5("_cjk")).alias("_digest"), F.xxhash64("_cjk").alias("_hash")]
    segmented = segmenter.segment(texts.select("_cjk").distinct(), keys=["_cjk"], run_col="_cjk").select(
        *keys, F.concat("words", F.array_remove("singles", " ")).alias("_tokens")
    )
    return texts.select(*ids, *keys).join(segmented, ["_digest", "_hash"]).select(*ids, F.inline(counted(F.col("_tokens"))))


def token_counts(rows: DataFrame, ids: list[str], text_col: str, segmenter: Segmenter) -> DataFrame:
    """Counts of all tokens in each row, Latin and CJK: ``ids..., token, n``.

    The two token families never share a token (one holds no CJK character, the
    other only CJK characters), so each is counted on its own.
    """
    return latin_token_counts(rows, ids, text_col).unionByName(cjk_token_counts(rows, ids, text_col, segmenter))


def weighted_tokens(rows: DataFrame, text_col: str, segmenter: Segmenter) -> DataFrame:
    """The corpus token multiset as ``word, w`` rows whose weights sum to each
    word's count.

    Latin tokens and whole CJK runs share one map-side-combined aggregate, so the
    text is scanned and normalised once; each distinct run is then segmented once,
    and Latin rows ride through the segmentation step untouched.
    """
    rows, norm = normalized(rows, [], text_col), F.col(NORM)
    if segmenter.words is None:
        toks = F.concat(latin_tokens(norm), cjk_chars(norm))
        return rows.select(F.explode(toks).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("w"))
    items = F.concat(
        F.transform(latin_tokens(norm), lambda t: F.struct(F.lit(False).alias("is_run"), t.alias("tok"))),
        F.transform(cjk_runs(norm), lambda r: F.struct(F.lit(True).alias("is_run"), r.alias("tok"))),
    )
    grouped = rows.select(F.inline(items)).groupBy("is_run", "tok").agg(F.count(F.lit(1)).alias("w"))
    segmented = segmenter.segment(grouped, keys=["is_run", "tok"], run_col="tok", active="is_run")
    tokens = F.when(F.col("is_run"), F.concat("words", "singles")).otherwise(F.array("tok"))
    return segmented.select(F.explode(tokens).alias("word"), "w")


def word_counts(rows: DataFrame, text_col: str, segmenter: Segmenter) -> DataFrame:
    """One row per distinct token of the corpus: ``word, cnt`` (64-bit)."""
    weighted = weighted_tokens(rows, text_col, segmenter)
    if segmenter.words is None:
        return weighted.select("word", F.col("w").cast("long").alias("cnt"))
    return weighted.groupBy("word").agg(F.sum("w").cast("long").alias("cnt"))


def whole_word_counts(rows: DataFrame, text_col: str, segmenter: Segmenter) -> DataFrame:
    """``word, cnt`` with every character in one word at most, so that compounds don't count as their parts too."""
    rows, norm = normalized(rows, [], text_col), F.col(NORM)
    items = F.concat(
        F.transform(whole_tokens(norm), lambda t: F.struct(F.lit(False).alias("is_run"), t.alias("tok"))),
        F.transform(cjk_runs(norm), lambda r: F.struct(F.lit(True).alias("is_run"), r.alias("tok"))),
    )
    grouped = rows.select(F.inline(items)).groupBy("is_run", "tok").agg(F.count(F.lit(1)).alias("w"))
    cut = segmenter.cut(grouped, keys=["is_run", "tok"], run_col="tok", active="is_run")
    words = cut.select(F.explode(F.coalesce("pieces", F.array("tok"))).alias("word"), "w")
    return words.groupBy("word").agg(F.sum("w").cast("long").alias("cnt"))


def quantity_phrase_counts(rows: DataFrame, text_col: str) -> DataFrame:
    """``phrase, number, unit, cnt`` for each distinct number phrase; ``unit`` is null without a measure word."""
    phrases = normalized(rows, [], text_col).select(F.explode(quantity_phrases(F.col(NORM))).alias("phrase"))
    part = lambda group: F.regexp_extract("phrase", QUANTITY, group)
    return phrases.groupBy("phrase").agg(F.count(F.lit(1)).alias("cnt")).select(
        "phrase", part(1).alias("number"), F.nullif(part(2), F.lit("")).alias("unit"), "cnt"
    )


def uncovered_char_counts(rows: DataFrame, text_col: str, segmenter: Segmenter) -> DataFrame:
    """CJK characters left uncovered by the dictionary: ``ch, cnt`` over all rows."""
    rows, norm = normalized(rows, [], text_col), F.col(NORM)
    runs = rows.select(F.explode(cjk_runs(norm)).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("w"))
    segmented = segmenter.segment(runs, keys=["run"])
    return (
        segmented.select(F.explode("singles").alias("ch"), "w")
        .groupBy("ch")
        .agg(F.sum("w").cast("long").alias("cnt"))
    )


def uncovered_strings(rows: DataFrame, group: str, text_col: str, segmenter: Segmenter) -> DataFrame:
    """Longest strings of two or more adjacent CJK characters that no dictionary word covers:
    ``candidate, cnt, groups``, with their occurrences and the number of ``group`` values that have them."""
    runs = normalized(rows, [group], text_col).select(group, F.explode(cjk_runs(F.col(NORM))).alias("run"))
    counted = runs.groupBy("run", group).agg(F.count(F.lit(1)).alias("w"))
    gaps = segmenter.segment(runs.select("run").distinct(), keys=["run"]).select(
        "run", F.xxhash64("run").alias("_hash"), F.filter("gaps", lambda gap: F.char_length(gap) > 1).alias("gaps")
    )
    # The second key gives both sides a shuffle of the join's own, whose hot partitions Spark can split.
    found = counted.withColumn("_hash", F.xxhash64("run")).join(gaps.where(F.size("gaps") > 0), ["run", "_hash"])
    per_group = found.select(group, "w", F.explode("gaps").alias("candidate")).groupBy("candidate", group).agg(F.sum("w").alias("w"))
    return per_group.groupBy("candidate").agg(F.sum("w").alias("cnt"), F.count(F.lit(1)).alias("groups"))


def raw_token_stream(rows: DataFrame, text_col: str, segmenter: Segmenter) -> DataFrame:
    """The token multiset as ``word, w`` rows without counting words first: Latin
    tokens straight from each row (w = 1); CJK tokens from each distinct run,
    weighted by the run's frequency. Input for sketches."""
    rows, norm = normalized(rows, [], text_col), F.col(NORM)
    latin = rows.select(F.explode(latin_tokens(norm)).alias("word"), F.lit(1).cast("long").alias("w"))
    if segmenter.words is None:
        cjk = rows.select(F.explode(cjk_chars(norm)).alias("word"), F.lit(1).cast("long").alias("w"))
        return latin.unionByName(cjk)
    runs = rows.select(F.explode(cjk_runs(norm)).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("w"))
    segmented = segmenter.segment(runs, keys=["run"])
    cjk = segmented.select(F.explode(F.concat("words", "singles")).alias("word"), F.col("w").cast("long").alias("w"))
    return latin.unionByName(cjk)


def cjk_word_counts(rows: DataFrame, text_col: str, segmenter: Segmenter) -> DataFrame:
    """Counts of the dictionary-segmented CJK tokens only: ``word, cnt``."""
    runs = normalized(rows, [], text_col).select(F.explode(cjk_runs(F.col(NORM))).alias("run")).groupBy("run").agg(
        F.count(F.lit(1)).alias("w")
    )
    segmented = segmenter.segment(runs, keys=["run"])
    return (
        segmented.select(F.explode(F.concat("words", "singles")).alias("word"), "w")
        .groupBy("word")
        .agg(F.sum("w").cast("long").alias("cnt"))
    )
