import datetime

from wordcell.operators.records import records_to_cells, rejected_records
from wordcell.plans.records import FIELDS
from table_rows import rows

SCHEMA = ("student_no string, name string, gender string, city string, class_name string, email string, "
          "phone string, birth_date date, updated_at timestamp")
T1 = datetime.datetime(2024, 1, 1, 0, 0, 0, 999999, tzinfo=datetime.timezone.utc)


def test_records_to_cells_and_rejects(spark):
    # Made-up registrar rows: a repeated record, a space-prefixed key, empty and null keys.
    data = [
        ("1", "Ann", None, "", None, None, None, datetime.date(2001, 2, 3), T1),
        ("1", "Ann", None, "", None, None, None, datetime.date(2001, 2, 3), T1),
        (" 1", "Bo", "M", None, "C1", None, None, None, T1),
        ("", "X", None, None, None, None, None, None, T1),
        (None, "Y", None, None, None, None, None, None, T1),
    ]
    df = spark.createDataFrame(data, SCHEMA)
    ms = 1704067200999  # 999999 microseconds floor to 999 milliseconds
    got = rows(records_to_cells(df, "student_no", "information", FIELDS, "updated_at"))
    assert got == sorted([
        (b"1", "information", "name", ms, b"Ann"), (b"1", "information", "city", ms, b""),
        (b"1", "information", "birth", ms, b"2001-02-03"), (b" 1", "information", "name", ms, b"Bo"),
        (b" 1", "information", "gender", ms, b"M"), (b" 1", "information", "class", ms, b"C1"),
    ], key=repr)
    rejects = rows(rejected_records(df, "student_no"), "student_no", "reason")
    assert rejects == sorted([("", "empty_key"), (None, "null_key")], key=repr)
