"""Tables compared by key ranges give what a full comparison gives, and equal ranges are left out."""

import random

import pytest
from table_rows import rows

from wordcell.operators import compare
from wordcell.operators.cells import CELL_SCHEMA, snapshot_diff

rng = random.Random(3)


def table(spark, cells):
    return spark.createDataFrame([(bytearray(k), "f", q, ts, bytearray(v)) for k, q, ts, v in cells], CELL_SCHEMA)


@pytest.fixture(scope="module")
def cells():
    keys = [b"student-%06d" % i for i in range(3000)] + [b"", b"\xff\xff", b"\xff\xffz", b"\x00", b"student-" + b"long" * 40]
    return [(k, q, ts, b"v%d" % rng.randrange(9)) for k in keys for q in ("a", "b") for ts in (1, 2)]


def covers(ranges, key):
    return any(a <= key and (b is None or key < b) for a, b in ranges)


@pytest.mark.parametrize("most", [20, 4096])
def test_few_changes_are_found_in_narrow_ranges(spark, cells, most):
    changed = list(cells)
    changed[40] = (*changed[40][:2], 9, b"new")
    changed[8001] = (*changed[8001][:3], b"other")
    changed += [(b"\xff\xff", "c", 1, b"x"), (b"unknown", "a", 1, b"")]
    del changed[5000:5004]
    left, right = table(spark, cells), table(spark, changed)
    ranges = compare.differing_ranges(left, right, most=most)
    held = [key for key in {c[0] for c in cells} if covers(ranges, key)]
    assert all(covers(ranges, k) for k in {c[0] for c in set(cells) ^ set(changed)})
    assert len(held) < (200 if most == 20 else 20)
    assert rows(compare.compare_tables(left, right)) == rows(snapshot_diff(left, right))


def test_many_changes_take_few_conditions(spark, cells):
    changed = [(k, q, ts, v + b"!" if rng.random() < 0.3 else v) for k, q, ts, v in cells]
    left, right = table(spark, cells), table(spark, changed)
    assert len(compare.differing_ranges(left, right)) <= compare.MOST_CONDITIONS
    assert rows(compare.compare_tables(left, right)) == rows(snapshot_diff(left, right))


def test_equal_and_empty_tables(spark, cells):
    full, empty = table(spark, cells), table(spark, [])
    assert compare.differing_ranges(full, table(spark, cells[::-1])) == []
    assert compare.compare_tables(full, full).count() == 0 and compare.compare_tables(empty, empty).count() == 0
    assert rows(compare.compare_tables(empty, full)) == rows(snapshot_diff(empty, full))


def test_changes_all_over_are_not_cut_finer(spark, cells):
    changed = [(k, q, ts, v + b"!" if rng.random() < 0.3 else v) for k, q, ts, v in cells]
    left, right = table(spark, cells), table(spark, changed)
    assert len(compare.differing_ranges(left, right)) == 1
    assert rows(compare.compare_tables(left, right)) == rows(snapshot_diff(left, right))
