"""Jobs over the versioned cell tables ``student_cells`` and ``cstudent_cells``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcell.functions.binary import decode_utf8
from wordcell.functions.text import clean_dictionary_word
from wordcell.operators import cells as C
from wordcell.operators.compare import compare_tables
from wordcell.operators.search import find_terms
from wordcell.operators.segment import dictionary_words
from wordcell.session import scratch_path
from wordcell.sources.warehouse import read_table, read_table_or_empty, table_path
from wordcell.sinks.tables import sorted_by_row_key

SOURCE = "student_cells"
TARGET = "cstudent_cells"
WIDE_COLUMNS = ["name", "city", "gender", "birth", "class", "email", "phone", "note"]


def student(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SOURCE)


def cstudent(spark: SparkSession, root: str) -> DataFrame:
    """The copy target; a missing target counts as empty."""
    return read_table_or_empty(spark, root, TARGET, C.CELL_SCHEMA)


def read_column_of(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Every row of a cell table with its newest ``family:qualifier`` as text and
    the line ``row = KEY<TAB>VALUE`` (``null`` when absent). All columns are
    scanned so rows without the cell still appear: ``row_key, value, line``."""
    proj = C.project_cells(cells, [(family, qualifier)], ["_v"])
    key = decode_utf8("row_key")
    value = decode_utf8("_v")
    return proj.select(
        key.alias("row_key"),
        value.alias("value"),
        F.concat(F.lit("row = "), key, F.lit("\t"), F.coalesce(value, F.lit("null"))).alias("line"),
    )


def read_column(spark: SparkSession, root: str, column: str = "information:name") -> DataFrame:
    """Newest ``information:name`` of every row of table student, with its line."""
    family, qualifier = C.parse_columns(column)[0]
    return read_column_of(student(spark, root), family, qualifier)


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot of table student: the newest version of every cell."""
    return C.table_scan(student(spark, root))


def table_scan_columns(spark: SparkSession, root: str, columns: str = "information:name,information:city") -> DataFrame:
    """Snapshot of the listed columns of table student."""
    pairs = C.parse_columns(columns)
    return C.scan_columns(student(spark, root), pairs)


def latest_versions(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The newest ``n`` versions of every cell of table student, numbered."""
    return C.latest_versions(student(spark, root), n)


def cell_projection(
    spark: SparkSession, root: str, columns: str = "information:name,information:city,score:math"
) -> DataFrame:
    """One row per row of table student with the newest value of each listed cell."""
    return C.project_cells(student(spark, root), C.parse_columns(columns))


def family_to_wide(spark: SparkSession, root: str, family: str = "information", columns: list[str] | None = None) -> DataFrame:
    """Family ``information`` of table student as a wide table of text columns;
    one row per row holding any cell of the family."""
    columns = columns or WIDE_COLUMNS
    fam = student(spark, root).where(F.col("family") == family)
    proj = C.project_cells(fam, [(family, q) for q in columns], [f"_{q}" for q in columns])
    return proj.select(decode_utf8("row_key").alias("row_key"), *[decode_utf8(f"_{q}").alias(q) for q in columns])


def qualifier_stats(spark: SparkSession, root: str) -> DataFrame:
    """Column census of table student."""
    return C.qualifier_stats(student(spark, root))


def class_score_report(spark: SparkSession, root: str) -> DataFrame:
    """Results of every class in every subject by the newest cells of table student: ``class, subject, students,
    scored, mean, lowest, highest``. Scores that aren't plain decimal numbers count as students only."""
    subjects = ["math", "chinese", "english", "physics"]
    columns = [("information", "class"), *[("score", subject) for subject in subjects]]
    values = C.project_cells(student(spark, root).where(C.any_column(columns)), columns, ["class", *subjects])
    entries = F.array(*[F.struct(F.lit(s).alias("subject"), F.col(s).alias("score")) for s in subjects])
    results = values.where(F.col("class").isNotNull()).select(decode_utf8("class").alias("class"), F.inline(entries)).where("score is not null")
    text = clean_dictionary_word(decode_utf8("score"))
    numbers = results.select("class", "subject", F.when(text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text.try_cast("double")).alias("score"))
    return numbers.groupBy("class", "subject").agg(
        F.count(F.lit(1)).alias("students"), F.count("score").alias("scored"),
        F.avg("score").alias("mean"), F.min("score").alias("lowest"), F.max("score").alias("highest"),
    )


def cell_text_search(spark: SparkSession, root: str) -> DataFrame:
    """Every cell of table student whose newest value contains a word of the segmentation dictionary: ``term, row_key,
    family, qualifier, ts, first_at``."""
    return find_terms(table_scan(spark, root), dictionary_words(read_table(spark, root, "segment_dict")).withColumnRenamed("word", "term"))


def write_new_table(spark: SparkSession, cells: DataFrame, output: str, inputs: list[str]) -> DataFrame:
    """Write a cell table to a new location, sorted by row key, refusing any
    location the job reads; returns the table as written."""
    if output.rstrip("/") in {p.rstrip("/") for p in inputs}:
        raise ValueError(f"output {output} is also an input")
    sorted_by_row_key(cells).write.mode("errorifexists").option("compression", "zstd").parquet(output)
    return spark.read.parquet(output)


def copy_named_tables(
    spark: SparkSession,
    root: str,
    source: str = "cstudent",
    target: str = "student",
    max_versions: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Merge the newest version of every cell of table ``source`` into table ``target``, keeping
    ``max_versions`` per cell, and write the result to a new location. A missing target counts as
    empty; a missing source is an error."""
    output = output or scratch_path(spark, target)
    merged = C.copy_cells(
        read_table(spark, root, f"{source}_cells"),
        read_table_or_empty(spark, root, f"{target}_cells", C.CELL_SCHEMA),
        max_versions,
    )
    return write_new_table(spark, merged, output, [table_path(root, f"{name}_cells") for name in (source, target)])


def copy_table(spark: SparkSession, root: str, max_versions: int = 3, output: str | None = None) -> DataFrame:
    """Copy table student into cstudent; see ``copy_named_tables``."""
    return copy_named_tables(spark, root, "student", "cstudent", max_versions, output)


def copy_table_columns(
    spark: SparkSession,
    root: str,
    columns: str = "information:name,information:city",
    max_versions: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Copy only the listed ``family:qualifier`` columns of student into cstudent:
    the newest version of each listed source cell is merged into the target,
    which keeps all its other cells; written to a new location."""
    pairs = C.parse_columns(columns)
    output = output or scratch_path(spark, "cstudent")
    source = student(spark, root).where(C.any_column(pairs))
    merged = C.copy_cells(source, cstudent(spark, root), max_versions)
    return write_new_table(spark, merged, output, [table_path(root, SOURCE), table_path(root, TARGET)])


def copy_table_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Student cells whose newest value will not be newest in cstudent after a copy."""
    return C.copy_conflicts(student(spark, root), cstudent(spark, root))


def table_upsert(spark: SparkSession, root: str, max_versions: int = 3, output: str | None = None) -> DataFrame:
    """Upsert every cstudent cell (all versions) into student, keeping
    ``max_versions`` per cell, written to a new location."""
    output = output or scratch_path(spark, "student")
    merged = C.merge_cells(student(spark, root), cstudent(spark, root), max_versions)
    return write_new_table(spark, merged, output, [table_path(root, SOURCE), table_path(root, TARGET)])


def table_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Cell-by-cell differences between the snapshots of student and cstudent."""
    return C.snapshot_diff(student(spark, root), cstudent(spark, root))


def table_compare_ranges(spark: SparkSession, root: str) -> DataFrame:
    """What an upsert of the last day's cells of cstudent changed in table student. The table before and after it is
    compared by digests of key ranges, so that untouched ranges are not compared cell by cell."""
    batch = cstudent(spark, root)
    last_day = batch.agg((F.max("ts") - 86_400_000).alias("since"))
    recent = batch.join(F.broadcast(last_day), F.col("ts") > F.col("since")).drop("since")
    inputs = [table_path(root, SOURCE), table_path(root, TARGET)]
    before = write_new_table(spark, C.latest_versions(student(spark, root), 3, False), scratch_path(spark, "student"), inputs)
    after = write_new_table(spark, C.merge_cells(before, recent, 3), scratch_path(spark, "student"), inputs)
    return compare_tables(before, after)
