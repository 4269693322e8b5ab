"""Loading the registrar exports ``student_records`` and ``student_exports`` into table student."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcell.operators.cells import any_column, is_column, merge_cells, table_scan, values_as_of
from wordcell.operators.records import batch_changes, emptied_fields, field_values, key_problem, last_batch_wins, rejected_records
from wordcell.operators.records import records_to_cells as to_cells
from wordcell.operators.search import one_edit_apart
from wordcell.plans.tables import write_new_table
from wordcell.session import scratch_path
from wordcell.sources.warehouse import read_table, table_path

KEY = "student_no"
FAMILY = "information"
# Qualifier of table student for each registrar column.
FIELDS = {
    "name": "name",
    "gender": "gender",
    "city": "city",
    "class": "class_name",
    "email": "email",
    "phone": "phone",
    "birth": "birth_date",
}


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "student_records")


def quarantine(spark: SparkSession, root: str, location: str | None = None) -> str:
    """Write the records without a usable student number to a new quarantine
    location, apart from any cells; returns the location."""
    location = location or scratch_path(spark, "student_records_quarantine")
    rejected_records(records(spark, root), KEY).write.mode("errorifexists").parquet(location)
    return location


def records_to_cells(spark: SparkSession, root: str, quarantine_location: str | None = None) -> DataFrame:
    """One cell per filled field of every record with a student number; records
    without one are quarantined first."""
    quarantine(spark, root, quarantine_location)
    return to_cells(records(spark, root), KEY, FAMILY, FIELDS, "updated_at")


def records_rejects(spark: SparkSession, root: str, quarantine_location: str | None = None) -> DataFrame:
    """Records that cannot become cells (student number null or empty), as
    written to the quarantine."""
    return spark.read.parquet(quarantine(spark, root, quarantine_location))


def records_bulk_load(spark: SparkSession, root: str, max_versions: int = 3, output: str | None = None) -> DataFrame:
    """Upsert the registrar cells into table student, keeping ``max_versions``
    per cell, written to a new location; rejected records are set apart."""
    output = output or scratch_path(spark, "student")
    merged = merge_cells(read_table(spark, root, "student_cells"), records_to_cells(spark, root), max_versions)
    return write_new_table(spark, merged, output, [table_path(root, "student_cells"), table_path(root, "student_records")])


def records_batch_load(
    spark: SparkSession,
    root: str,
    max_versions: int = 3,
    output: str | None = None,
    quarantine_location: str | None = None,
) -> DataFrame:
    """Load the registrar's export batches into table student in ascending order and report what each
    changed: ``batch_id, records, rejected, cells, added, replaced, unchanged``.

    The loaded table, in which the latest batch wins, goes to the new location ``output``, and records
    without a student number go to a quarantine with their batch."""
    exports = read_table(spark, root, "student_exports")
    rejected_records(exports, KEY).write.parquet(quarantine_location or scratch_path(spark, "student_exports_quarantine"))
    cells = to_cells(exports, KEY, FAMILY, FIELDS, "updated_at", by=("batch_id",)).checkpoint()
    student = read_table(spark, root, "student_cells")
    loaded = merge_cells(student, last_batch_wins(cells, "batch_id"), max_versions)
    inputs = [table_path(root, "student_cells"), table_path(root, "student_exports")]
    write_new_table(spark, loaded, output or scratch_path(spark, "student"), inputs)
    totals = exports.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(key_problem(KEY).isNotNull()).alias("rejected")
    )
    return totals.join(batch_changes(student, cells, "batch_id"), "batch_id", "left").na.fill(0)


def exports_load_deletes(
    spark: SparkSession,
    root: str,
    max_versions: int = 3,
    output: str | None = None,
    quarantine_location: str | None = None,
) -> DataFrame:
    """Load the registrar's export batches into table student so that a field emptied there disappears here: a null
    field deletes its cell's versions up to the record's time. The latest batch wins at an equal time, whatever the order
    of arrival; records without a student number go to a quarantine. Returns the table as written to ``output``."""
    exports = read_table(spark, root, "student_exports")
    rejected_records(exports, KEY).write.parquet(quarantine_location or scratch_path(spark, "student_exports_quarantine"))
    cells = last_batch_wins(to_cells(exports, KEY, FAMILY, FIELDS, "updated_at", by=("batch_id",)), "batch_id")
    deletes = emptied_fields(exports, KEY, FAMILY, FIELDS, "updated_at")
    loaded = merge_cells(read_table(spark, root, "student_cells"), cells, max_versions, deletes)
    inputs = [table_path(root, "student_cells"), table_path(root, "student_exports")]
    return write_new_table(spark, loaded, output or scratch_path(spark, "student"), inputs)


def records_history_audit(spark: SparkSession, root: str) -> DataFrame:
    """What table student held at the time of each registrar record, field by field: ``student_no, updated_at,
    qualifier, record_value, table_ts, table_value, status``. Fields empty on both sides are left out."""
    cells = read_table(spark, root, "student_cells").where(any_column([(FAMILY, qualifier) for qualifier in FIELDS]))
    held = values_as_of(cells, field_values(records(spark, root), KEY, FAMILY, FIELDS, "updated_at"))
    ours, theirs = F.col("value"), F.col("held_value")
    status = (
        F.when(theirs.isNull(), "record_only").when(ours.isNull(), "table_only").when(ours == theirs, "equal").otherwise("different")
    )
    return held.where(ours.isNotNull() | theirs.isNotNull()).select(
        KEY, "updated_at", "qualifier", ours.alias("record_value"), F.col("held_ts").alias("table_ts"), theirs.alias("table_value"),
        status.alias("status"),
    )


def name_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """For registrar names that no student bears, the student names one typing error away: ``name, suggestion,
    students``."""
    newest = table_scan(read_table(spark, root, "student_cells").where(is_column(FAMILY, "name")))
    text = F.col("value").cast("string")
    borne = newest.where(F.is_valid_utf8(text)).groupBy(text.alias("suggestion")).agg(F.count(F.lit(1)).alias("students"))
    asked = records(spark, root).where("name is not null").select("name").distinct()
    unknown = asked.join(borne.select(F.col("suggestion").alias("name")), "name", "left_anti")
    return one_edit_apart(unknown, borne.select("suggestion")).join(borne, "suggestion").select("name", "suggestion", "students")
