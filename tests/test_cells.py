import pytest

from wordcell.operators import cells as C
from wordcell.plans.tables import read_column_of
from table_rows import rows

# Rows of a small student table (row_key, family, qualifier, ts, value).
STUDENT = [
    (b"s1", "information", "name", 100, b"Ann"),
    (b"s1", "information", "name", 200, b"Anna"),
    (b"s1", "information", "city", 100, b"Xian"),
    (b"s2", "information", "name", 100, b"Bo"),
    (b"s2", "information", "city", 100, b"Xian"),
    (b"s3", "information", "city", 100, b"Wuhan"),
    (b"s4", "score", "math", 100, b"90"),
    (b"s5", "information", "name", 100, b""),
    (b"s5", "information", "city", 100, b"Wuhan"),
]
CSTUDENT = [
    (b"s1", "information", "name", 300, b"Annie"),
    (b"s2", "information", "name", 100, b"Old"),
    (b"s9", "information", "name", 50, b"Zed"),
]


@pytest.fixture()
def student(spark):
    return spark.createDataFrame(STUDENT, C.CELL_SCHEMA)


@pytest.fixture()
def cstudent(spark):
    return spark.createDataFrame(CSTUDENT, C.CELL_SCHEMA)


def test_full_scan_hides_older_versions(student):
    got = rows(C.table_scan(student))
    assert len(got) == 8
    assert (b"s1", "information", "name", 200, b"Anna") in got
    assert all(r[4] != b"Ann" for r in got)


def test_same_ts_collapses_to_greatest_value(spark):
    # Made-up values; 0x80 is a raw byte that sorts above ASCII when compared unsigned.
    cells = spark.createDataFrame(
        [(b"k", "f", "q", 5, b"\x80"), (b"k", "f", "q", 5, b"a"), (b"k", "f", "q", 5, b"a"), (b"k", "f", "q", 4, b"z")],
        C.CELL_SCHEMA,
    )
    assert rows(C.table_scan(cells)) == [(b"k", "f", "q", 5, b"\x80")]
    assert rows(C.latest_versions(cells, 3)) == [(b"k", "f", "q", 4, b"z", 2), (b"k", "f", "q", 5, b"\x80", 1)]


def test_latest_versions_with_one_equals_scan(student):
    assert rows(C.latest_versions(student, 1, with_version=False)) == rows(C.table_scan(student))


def test_read_column_keeps_rows_without_the_cell(student):
    got = {r[0]: (r[1], r[2]) for r in rows(read_column_of(student, "information", "name"))}
    assert got == {
        "s1": ("Anna", "row = s1\tAnna"),
        "s2": ("Bo", "row = s2\tBo"),
        "s3": (None, "row = s3\tnull"),
        "s4": (None, "row = s4\tnull"),
        "s5": ("", "row = s5\t"),
    }


def test_read_column_replaces_malformed_utf8(spark):
    # Deliberately malformed UTF-8 bytes, made up for the test.
    cells = spark.createDataFrame([(b"k\xff", "information", "name", 1, b"a\xe4\xb8b")], C.CELL_SCHEMA)
    (key, value, line), = rows(read_column_of(cells, "information", "name"))
    assert key == b"k\xff".decode("utf-8", "replace")
    assert value == b"a\xe4\xb8b".decode("utf-8", "replace")


def test_parse_columns():
    with pytest.warns(UserWarning):
        assert C.parse_columns("information:name,bad,,f:q:extra") == [("information", "name"), ("f", "q")]
    assert C.parse_columns(" a:b") == [(" a", "b")]
    with pytest.raises(ValueError):
        C.parse_columns("nocolon")
    with pytest.raises(ValueError):
        C.parse_columns("f:")


def test_scan_columns_drops_rows_without_them(student):
    got = rows(C.scan_columns(student, "score:math"))
    assert got == [(b"s4", "score", "math", 100, b"90")]


def test_projection_nulls_and_empties(student):
    got = rows(C.project_cells(student, [("information", "name"), ("score", "math")]))
    assert got == [
        (b"s1", b"Anna", None), (b"s2", b"Bo", None), (b"s3", None, None), (b"s4", None, b"90"), (b"s5", b"", None)
    ]


def test_copy_merges_and_is_idempotent(student, cstudent):
    once = C.copy_cells(student, cstudent, 3)
    got = rows(once)
    assert len(got) == 10
    assert all(r[4] != b"Ann" for r in got)
    assert (b"s1", "information", "name", 300, b"Annie") in got
    assert (b"s1", "information", "name", 200, b"Anna") in got
    assert (b"s2", "information", "name", 100, b"Bo") in got
    assert (b"s9", "information", "name", 50, b"Zed") in got
    assert rows(C.copy_cells(student, once, 3)) == got


def test_upsert_batch_wins_and_keeps_three(spark):
    target = spark.createDataFrame([(b"k", "f", "q", t, b"t%d" % t) for t in (1, 2, 3, 4)], C.CELL_SCHEMA)
    batch = spark.createDataFrame([(b"k", "f", "q", 4, b"b4"), (b"k", "f", "q", 4, b"a4"), (b"k", "f", "q", 0, b"b0")], C.CELL_SCHEMA)
    got = rows(C.merge_cells(target, batch, 3))
    assert got == [(b"k", "f", "q", 2, b"t2"), (b"k", "f", "q", 3, b"t3"), (b"k", "f", "q", 4, b"b4")]
    assert rows(C.merge_cells(C.merge_cells(target, batch, 3), batch, 3)) == got


def test_conflicts(student, cstudent):
    got = {r[0]: r[-1] for r in rows(C.copy_conflicts(student, cstudent))}
    assert got == {b"s1": "target_newer", b"s2": "same_ts_replaced"}


def test_snapshot_diff(student, cstudent):
    got = {(r[0], r[2]): r[-1] for r in rows(C.snapshot_diff(student, cstudent))}
    assert got[(b"s1", "name")] == "changed"
    assert got[(b"s9", "name")] == "right_only"
    assert got[(b"s4", "math")] == "left_only"
    same = C.snapshot_diff(student, student)
    assert same.count() == 0


def test_qualifier_stats(student):
    got = {(r[0], r[1]): r[2:] for r in rows(C.qualifier_stats(student))}
    assert got[("information", "name")] == (3, 4, 2, 100, 200)
    assert got[("score", "math")] == (1, 1, 1, 100, 100)


def test_copy_into_missing_target(spark, scratch):
    from wordcell.plans.tables import copy_table

    src = spark.createDataFrame(STUDENT, C.CELL_SCHEMA)
    src.write.parquet(f"{scratch}/student_cells.parquet")
    got = rows(copy_table(spark, scratch, output=f"{scratch}/out"))
    assert got == rows(C.table_scan(src))


def test_family_to_wide(spark, scratch):
    from wordcell.plans.tables import family_to_wide

    extra = [(b"s6", "information", "Name", 1, b"x"), (b"s6", "information", "name ", 1, b"y")]
    spark.createDataFrame(STUDENT + extra, C.CELL_SCHEMA).write.parquet(f"{scratch}/student_cells.parquet")
    got = {r[0]: r[1:3] for r in rows(family_to_wide(spark, scratch), "row_key", "name", "city")}
    assert got == {"s1": ("Anna", "Xian"), "s2": ("Bo", "Xian"), "s3": (None, "Wuhan"), "s5": ("", "Wuhan"), "s6": (None, None)}
