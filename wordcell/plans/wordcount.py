"""Word-count jobs over a corpus table ``text_lines`` (``line_id, file_path,
line_no, line``) and a word list ``segment_dict`` (``word``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcell.operators.cells import merge_cells
from wordcell.operators.new_words import discover_words
from wordcell.operators.partitioning import spread
from wordcell.operators.search import rank_rows
from wordcell.operators.segment import Segmenter, dictionary_words
from wordcell.operators.sketches import distinct_estimate, heavy_hitters
from wordcell.operators.tokenize import (
    cjk_token_counts,
    latin_token_counts,
    raw_token_stream,
    token_counts,
    uncovered_char_counts,
    uncovered_strings,
    whole_word_counts,
    word_counts,
)
from wordcell.session import scratch_path
from wordcell.plans.tables import write_new_table
from wordcell.sinks.tables import CellStore, decimal_cells
from wordcell.sinks.text import read_key_value_text, write_key_value_text
from wordcell.sources.text import read_lines
from wordcell.sources.warehouse import read_table, table_path
from wordcell.functions.binary import decode_utf8, utf8
from wordcell.functions.text import latin_tokens, normalize_text

CORPUS = "text_lines"
DICTIONARY = "segment_dict"
WORDCOUNT_TABLE = "wordcount"


def corpus(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, CORPUS))


def segment_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The word list as clean, distinct, normalised words: ``word``."""
    return dictionary_words(read_table(spark, root, DICTIONARY))


def segmenter(spark: SparkSession, root: str) -> Segmenter:
    return Segmenter(segment_dictionary(spark, root))


def documents_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Letter and digit tokens of ``documents.text``, counted: ``word, cnt``."""
    docs = spread(read_table(spark, root, "documents").select("text"))
    words = docs.select(F.explode(latin_tokens(normalize_text("text"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def tokenize_latin(spark: SparkSession, root: str) -> DataFrame:
    """Per line: letter, number and mixed tokens with counts: ``line_id, token, n``."""
    return latin_token_counts(corpus(spark, root), ["line_id"], "line")


def tokenize_cjk(spark: SparkSession, root: str) -> DataFrame:
    """Per line: dictionary-segmented CJK tokens with counts: ``line_id, token, n``."""
    return cjk_token_counts(corpus(spark, root), ["line_id"], "line", segmenter(spark, root))


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per line: every token with its count: ``line_id, file_path, token, n``."""
    return token_counts(corpus(spark, root), ["line_id", "file_path"], "line", segmenter(spark, root)).select(
        "line_id", "file_path", "token", "n"
    )


def word_count_frame(spark: SparkSession, root: str) -> DataFrame:
    """Corpus word counts, ``word, cnt``, without writing them."""
    return word_counts(corpus(spark, root), "line", segmenter(spark, root))


def word_count(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Count every corpus token and write ``word TAB cnt`` lines, sorted by word, to
    a new folder (failing if it exists). Returns the written rows read back."""
    output = output or scratch_path(spark, "word_count")
    write_key_value_text(word_count_frame(spark, root), output, "word", "cnt")
    return read_key_value_text(spark, output, "word", "cnt")


def word_count_folder(spark: SparkSession, source: str, output: str, dictionary: DataFrame) -> DataFrame:
    """Count the tokens of all text files directly in folder ``source`` with a word
    list ``dictionary (word)``, write ``word TAB cnt`` lines sorted by word to the new
    folder ``output`` (failing if it exists) and return them read back."""
    counts = word_counts(spread(read_lines(spark, source)), "value", Segmenter(dictionary_words(dictionary)))
    write_key_value_text(counts, output, "word", "cnt")
    return read_key_value_text(spark, output, "word", "cnt")


def word_count_no_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Corpus counts with every CJK character as its own word: ``word, cnt``."""
    return word_counts(corpus(spark, root), "line", Segmenter(None))


def word_count_no_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Corpus counts with every character in at most one word, so a compound isn't counted again as its parts:
    ``word, cnt``."""
    return whole_word_counts(corpus(spark, root), "line", segmenter(spark, root))


def new_words(spark: SparkSession, root: str) -> DataFrame:
    """Words the dictionary lacks, told by how firmly their characters hold together and how varied their surroundings
    are: ``word, cnt, cohesion, left_entropy, right_entropy``."""
    return discover_words(corpus(spark, root), "line", segment_dictionary(spark, root))


def corpus_search(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` corpus lines that match each home city of the registrar records best: ``city, rank, line_id, score``."""
    words = segmenter(spark, root)
    cities = read_table(spark, root, "student_records").where("city is not null").select("city").distinct()
    queries = token_counts(cities, ["city"], "city", words).select(F.col("city").alias("query"), "token")
    lines = token_counts(corpus(spark, root), ["line_id"], "line", words).checkpoint()
    return rank_rows(queries, lines, "line_id", k).withColumnRenamed("query", "city")


def word_count_table(
    spark: SparkSession,
    root: str,
    write_ts: int = 1735689600000,
    store: CellStore | None = None,
    table: str = WORDCOUNT_TABLE,
) -> DataFrame:
    """Count corpus tokens into a freshly recreated cell table: row key the word,
    cell ``f:c`` the count as decimal text, 3 versions kept, rows sorted by key.
    Returns the table as stored."""
    store = store or CellStore(spark, scratch_path(spark, "tables"))
    cells = decimal_cells(word_count_frame(spark, root), "word", "cnt", "f", "c", write_ts)
    store.replace(table, cells, families=("f",), max_versions=3)
    return store.raw(table)


def wordcount_from_table(cells: DataFrame) -> DataFrame:
    """``word, cnt`` from a word-count cell table: newest ``f:c`` per row."""
    f_c = cells.where((F.col("family") == "f") & (F.col("qualifier") == "c"))
    newest = f_c.groupBy("row_key").agg(F.max_by("value", "ts").alias("value"))
    return newest.select(decode_utf8("row_key").alias("word"), decode_utf8("value").cast("long").alias("cnt"))


def word_count_table_merge(
    spark: SparkSession, root: str, write_ts: int = 1735689600000, output: str | None = None
) -> DataFrame:
    """Add the corpus counts to table wordcount: each counted word gets a new ``f:c``
    cell holding its newest count there (0 if it has none in decimal digits) plus the
    corpus count. Three versions stay per cell; the table is written to a new location."""
    cells = read_table(spark, root, "wordcount_cells")
    known = cells.where("family = 'f' and qualifier = 'c'").groupBy("row_key").agg(F.max(F.struct("ts", "value")).alias("n"))
    digits = F.col("n.value").cast("string")
    old = F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("bigint"))
    counted = word_count_frame(spark, root).select(utf8("word").alias("row_key"), "cnt")
    total = F.coalesce(old, F.lit(0)) + F.col("cnt")
    batch = counted.join(known, "row_key", "left").select(
        "row_key", F.lit("f").alias("family"), F.lit("c").alias("qualifier"), F.lit(write_ts).cast("bigint").alias("ts"),
        utf8(total.cast("string")).alias("value"),
    )
    output = output or scratch_path(spark, "wordcount")
    return write_new_table(spark, merge_cells(cells, batch, 3), output, [table_path(root, "wordcount_cells")])


def wordcount_table_read(spark: SparkSession, root: str, write_ts: int = 1735689600000) -> DataFrame:
    """Write the word-count table, then read it back as ``word, cnt``."""
    return wordcount_from_table(word_count_table(spark, root, write_ts=write_ts))


def word_count_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Token counts per source file: ``file_path, word, cnt``."""
    per_line = token_counts(corpus(spark, root), ["file_path"], "line", segmenter(spark, root))
    return per_line.groupBy("file_path", F.col("token").alias("word")).agg(F.sum("n").alias("cnt"))


def word_file_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per word: number of files and of lines holding it: ``word, files, lines``."""
    per_line = token_counts(corpus(spark, root), ["line_id", "file_path"], "line", segmenter(spark, root))
    per_file = per_line.groupBy("token", "file_path").agg(F.count(F.lit(1)).alias("_lines"))
    return per_file.groupBy("token").agg(
        F.count(F.lit(1)).alias("files"), F.sum("_lines").cast("long").alias("lines")
    ).withColumnRenamed("token", "word")


def file_keywords(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` words that best characterise each file: ``file_path, rank, word, n, weight``.

    The weight is ``n * ln(files / files with the word)``; words of every file have none. Ties are
    broken by word."""
    counts = word_count_by_file(spark, root).withColumnRenamed("cnt", "n").checkpoint()
    n_files = read_table(spark, root, CORPUS).agg(F.count_distinct("file_path")).first()[0]
    spread_of = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") < n_files)
    weight = F.round(F.col("n") * F.ln(F.lit(n_files) / F.col("files")), 6)
    weighted = counts.join(spread_of, "word").withColumn("weight", weight).where("weight > 0")
    best_first = Window.partitionBy("file_path").orderBy(F.col("weight").desc(), "word")
    ranked = weighted.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("file_path", "rank", "word", "n", "weight")


def top_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: ``rank, word, cnt``, ties broken by word."""
    counts = word_count_frame(spark, root)
    top = counts.orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("cnt").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).alias("rank"), "word", "cnt")


def uncovered_cjk_chars(spark: SparkSession, root: str) -> DataFrame:
    """CJK characters the dictionary leaves uncovered, with counts: ``ch, cnt``."""
    return uncovered_char_counts(corpus(spark, root), "line", segmenter(spark, root))


def dictionary_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Strings the dictionary may lack: two or more adjacent CJK characters that none of its words
    covers, with their occurrences and files: ``candidate, cnt, files``."""
    found = uncovered_strings(corpus(spark, root), "file_path", "line", segmenter(spark, root))
    return found.withColumnRenamed("groups", "files")


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct corpus words (HyperLogLog++, 1% standard error)."""
    return distinct_estimate(raw_token_stream(corpus(spark, root), "line", segmenter(spark, root)))


def approx_top_words(spark: SparkSession, root: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Heavy-hitter words with estimated counts: ``word, est_cnt``."""
    return heavy_hitters(raw_token_stream(corpus(spark, root), "line", segmenter(spark, root)), phi, eps)
