"""Streaming jobs: results equal the batch job after the whole input arrives,
including across a stop and restart."""

from pyspark.sql import functions as F

from wordcell.operators import cells as C
from wordcell.operators.segment import Segmenter, dictionary_words
from wordcell.operators.tokenize import word_counts
from wordcell.streaming.upsert import read_upserted, start_cell_upsert
from wordcell.streaming.word_count import read_word_counts, start_word_count
from table_rows import rows


def _write_batches(spark, df, folder, pieces):
    for i, piece in enumerate(pieces):
        df.where(piece).write.parquet(f"{folder}/part{i}")


def test_word_count_stream_restarts_without_loss_or_repeat(spark, scratch):
    data = [(i, f"北京大学 hello{i % 3} 北京") for i in range(60)]
    lines = spark.createDataFrame(data, "line_id long, line string")
    seg = Segmenter(dictionary_words(spark.createDataFrame([("北京",), ("大学",)], "word string")))
    source, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    lines.where(F.col("line_id") < 20).write.parquet(f"{source}/a")
    start_word_count(spark, f"{source}/*", lines.schema, seg, table, ckpt).awaitTermination()
    lines.where(F.col("line_id") >= 20).write.parquet(f"{source}/b")
    start_word_count(spark, f"{source}/*", lines.schema, seg, table, ckpt).awaitTermination()
    start_word_count(spark, f"{source}/*", lines.schema, seg, table, ckpt).awaitTermination()
    assert rows(read_word_counts(spark, table)) == rows(word_counts(lines, "line", seg))


def test_upsert_stream_equals_batch_upsert(spark, scratch):
    start = spark.createDataFrame([(b"k", "f", "q", 1, b"s1"), (b"k", "f", "q", 2, b"s2")], C.CELL_SCHEMA)
    streamed = spark.createDataFrame(
        [(b"k", "f", "q", 2, b"a"), (b"k", "f", "q", 2, b"z"), (b"k", "f", "q", 3, b"x"), (b"k", "f", "q", 4, b"y")],
        C.CELL_SCHEMA,
    )
    source, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    streamed.where(F.col("value") == b"z").write.parquet(f"{source}/a")
    start_cell_upsert(spark, f"{source}/*", table, ckpt).awaitTermination()
    streamed.where(F.col("value") != b"z").write.parquet(f"{source}/b")
    start_cell_upsert(spark, f"{source}/*", table, ckpt).awaitTermination()
    got = rows(read_upserted(spark, start, table, 3))
    assert got == rows(C.merge_cells(start, streamed, 3))
    assert (b"k", "f", "q", 2, b"z") in got


def test_compaction_keeps_results(spark, scratch):
    from wordcell.streaming.upsert import compact_upserted
    from wordcell.streaming.word_count import compact_word_counts

    start = spark.createDataFrame([(b"k", "f", "q", 1, b"s1")], C.CELL_SCHEMA)
    streamed = spark.createDataFrame([(b"k", "f", "q", t, b"v%d" % t) for t in (2, 3, 4, 5)], C.CELL_SCHEMA)
    source, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    streamed.where(F.col("ts") <= 3).write.parquet(f"{source}/a")
    start_cell_upsert(spark, f"{source}/*", table, ckpt).awaitTermination()
    upto = compact_upserted(spark, start, table, f"{scratch}/snap")
    streamed.where(F.col("ts") > 3).write.parquet(f"{source}/b")
    start_cell_upsert(spark, f"{source}/*", table, ckpt).awaitTermination()
    got = rows(read_upserted(spark, spark.read.parquet(f"{scratch}/snap"), table, 3, after_batch=upto))
    assert got == rows(C.merge_cells(start, streamed, 3))

    lines = spark.createDataFrame([(i, f"w{i % 4} 北京") for i in range(20)], "line_id long, line string")
    seg = Segmenter(None)
    lsrc, ltable, lckpt = f"{scratch}/lin", f"{scratch}/ltable", f"{scratch}/lckpt"
    lines.where(F.col("line_id") < 10).write.parquet(f"{lsrc}/a")
    start_word_count(spark, f"{lsrc}/*", lines.schema, seg, ltable, lckpt).awaitTermination()
    done = compact_word_counts(spark, ltable, f"{scratch}/counts")
    lines.where(F.col("line_id") >= 10).write.parquet(f"{lsrc}/b")
    start_word_count(spark, f"{lsrc}/*", lines.schema, seg, ltable, lckpt).awaitTermination()
    base = spark.read.parquet(f"{scratch}/counts")
    assert rows(read_word_counts(spark, ltable, base, after_batch=done)) == rows(word_counts(lines, "line", seg))
