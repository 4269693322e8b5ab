"""Words are reported with their files and lines without shuffling the tokens of each line."""

from table_rows import rows

from wordcell.plans import wordcount


def test_word_file_frequency_shuffles_no_line_tokens(spark, scratch):
    lines = [(1, "a", 1, "ab ab 北京 北京"), (2, "a", 2, "ab"), (3, "b", 1, "北京 ab"), (4, "b", 2, "")]
    spark.createDataFrame(lines, "line_id long, file_path string, line_no long, line string").write.parquet(f"{scratch}/text_lines.parquet")
    spark.createDataFrame([("北京",)], "word string").write.parquet(f"{scratch}/segment_dict.parquet")
    found = wordcount.word_file_frequency(spark, scratch)
    assert rows(found) == [("ab", 2, 3), ("北京", 2, 2)]
    assert "hashpartitioning(line_id" not in found._jdf.queryExecution().executedPlan().toString()
