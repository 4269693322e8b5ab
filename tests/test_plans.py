"""Physical-plan properties: no Python in the hot path, filters and column
selections reach the scan, partial aggregation before the shuffle."""

from wordcell.plans import tables, wordcount


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_stays_in_the_jvm_and_combines_map_side(spark, data_dir):
    text = plan(wordcount.word_count_frame(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "partial_count" in text and "partial_sum" in text
    assert "SinglePartition" not in text


def test_column_scan_pushes_filters(spark, data_dir):
    text = plan(tables.table_scan_columns(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(family,information)" in text and "Or(EqualTo(qualifier,name)" in text


def test_read_column_prunes_nothing_it_needs(spark, data_dir):
    text = plan(tables.read_column(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<row_key:binary,family:string,qualifier:string,ts:bigint,value:binary>" in text


def test_latest_versions_limits_groups_before_the_shuffle(spark, data_dir):
    text = plan(tables.latest_versions(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in text
