from wordcell.operators import cells as C
from wordcell.sinks.tables import CellStore
from table_rows import rows


def test_store_create_replace_append_read(spark, scratch):
    store = CellStore(spark, scratch)
    assert store.create_if_absent("t-1", families=("f",), max_versions=2)
    assert not store.create_if_absent("t-1")
    assert rows(store.read("t-1")) == []
    cells = spark.createDataFrame([(b"b", "f", "c", t, b"v%d" % t) for t in (1, 2, 3)], C.CELL_SCHEMA)
    store.append("t-1", cells)
    assert rows(store.read("t-1")) == [(b"b", "f", "c", 2, b"v2"), (b"b", "f", "c", 3, b"v3")]
    store.replace("t-1", cells.where("ts = 1"), max_versions=3)
    assert rows(store.read("t-1")) == [(b"b", "f", "c", 1, b"v1")]
    assert store.properties("t-1")["max_versions"] == 3


def test_failed_replace_keeps_old_table(spark, scratch):
    store = CellStore(spark, scratch)
    good = spark.createDataFrame([(b"a", "f", "c", 1, b"1")], C.CELL_SCHEMA)
    store.replace("wordcount", good)
    bad = good.selectExpr("row_key", "family", "qualifier", "ts", "raise_error('bad input') AS value")
    try:
        store.replace("wordcount", bad)
    except Exception:
        pass
    assert rows(store.read("wordcount")) == [(b"a", "f", "c", 1, b"1")]
