"""Atomic stream batches, large rows and keys shared by several tasks, and the checkpoint setting."""

import re

import pytest
from pyspark.sql import functions as F
from table_rows import rows

from wordcell.operators import cells as C
from wordcell.operators.segment import Segmenter, dictionary_words
from wordcell.operators.sketches import heavy_hitters
from wordcell.operators.tokenize import cjk_token_counts
from wordcell.plans import wordcount
from wordcell.session import checkpoint_root
from wordcell.sinks.tables import sorted_by_row_key


def test_heavy_hitters_with_large_partitions_and_required_weights(spark):
    words = spark.range(450_000).select(F.concat(F.lit("w"), (F.col("id") % 7).cast("string")).alias("word"), F.lit(1).alias("w"))
    assert heavy_hitters(words.coalesce(1), 0.1, 0.01).count() == 7


def test_large_row_is_shared_by_partitions_in_order(spark):
    cells = spark.range(20_000).select(
        F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).otherwise("hot").cast("binary").alias("row_key"),
        F.lit("f").alias("family"), F.col("id").cast("string").alias("qualifier"), F.lit(1).cast("long").alias("ts"),
        F.lit(b"v").alias("value"),
    )
    # Small partitions are merged by size, so the split shows only without that.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = sorted_by_row_key(cells).select("row_key", F.spark_partition_id().alias("p")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({r["p"] for r in placed if bytes(r["row_key"]) == b"hot"}) > 2
    keys = [bytes(r["row_key"]) for r in sorted(placed, key=lambda r: r["p"])]
    assert keys == sorted(keys)


def test_hot_run_is_split(spark):
    lines = spark.range(40_000).select("id", F.when(F.col("id") % 4 > 0, "北京大学").otherwise(F.concat(F.lit("北"), F.chr(F.col("id") % 90 + 33))).alias("line"))
    lines = lines.withColumn("id", F.concat(F.sha2(F.col("id").cast("string"), 256)))
    seg = Segmenter(dictionary_words(spark.createDataFrame([("北京",), ("大学",)], "word string")))
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    }
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        counts = cjk_token_counts(lines.repartition(8), ["id"], "line", seg)
        assert counts.groupBy("token").agg(F.sum("n").alias("n")).where("token = '北京'").first()["n"] == 30_000
        counts.collect()
        assert "skew=true" in counts._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in small:
            spark.conf.unset(key)


def test_documents_word_count_has_no_cjk_tokens(spark, scratch):
    spark.createDataFrame([("北京 ab 12",)], "text string").write.parquet(f"{scratch}/documents.parquet")
    assert rows(wordcount.documents_word_count(spark, scratch)) == [("12", 1), ("ab", 1)]


def test_dictionary_keeps_space_before_other_line_ends(spark):
    from wordcell.functions.text import clean_dictionary_word

    cleaned = spark.createDataFrame([("ab \u0085",), (" ab \n",)], "word string").select(clean_dictionary_word("word").alias("word"))
    assert set(rows(cleaned)) == {("ab",), ("ab \u0085",)}


def test_missing_checkpoint_folder_is_an_error():
    class Context:
        def getCheckpointDir(self):
            return None

    class Session:
        conf = {}
        sparkContext = Context()

    with pytest.raises(RuntimeError, match="not set"):
        checkpoint_root(Session())


def test_merged_word_counts(spark, scratch):
    spark.createDataFrame([(1, "/a", 1, "ab ab cd 12")], "line_id long, file_path string, line_no long, line string").write.parquet(f"{scratch}/text_lines.parquet")
    spark.createDataFrame([("北京",)], "word string").write.parquet(f"{scratch}/segment_dict.parquet")
    now = 1735689600000
    old = [(b"ab", "f", "c", 5, b"7"), (b"cd", "f", "c", 5, b"x"), (b"cd", "f", "c", now, b"999"), (b"zz", "f", "c", 1, b"3")]
    spark.createDataFrame(old, C.CELL_SCHEMA).write.parquet(f"{scratch}/wordcount_cells.parquet")
    merged = rows(wordcount.word_count_table_merge(spark, scratch), "row_key", "ts", "value")
    assert merged == [(b"12", now, b"1"), (b"ab", now, b"9"), (b"ab", 5, b"7"), (b"cd", now, b"1000"), (b"cd", 5, b"x"), (b"zz", 1, b"3")]


def test_folder_count_fails_if_output_exists(spark, scratch):
    spark.createDataFrame([("ab ab",), ("北京",)], "value string").write.text(f"{scratch}/in")
    words = spark.createDataFrame([("北京",)], "word string")
    counts = wordcount.word_count_folder(spark, f"{scratch}/in", f"{scratch}/out", words)
    assert rows(counts) == [("ab", 2), ("北京", 1)]
    with pytest.raises(Exception, match=re.compile("exist", re.I)):
        wordcount.word_count_folder(spark, f"{scratch}/in", f"{scratch}/out", words)
