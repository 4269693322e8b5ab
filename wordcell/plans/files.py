"""File-tree jobs over a file-status listing ``fs_entries`` and the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcell.operators import files as FS
from wordcell.session import scratch_path
from wordcell.sinks.text import write_lines_if_absent
from wordcell.sources.warehouse import read_table

DEFAULT_ROOT = "/tenants"


def listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fs_entries")


def file_inventory(spark: SparkSession, root: str, tree_root: str = DEFAULT_ROOT) -> DataFrame:
    """Every file below ``tree_root`` with its size: ``path, length``."""
    return FS.file_inventory(listing(spark, root), tree_root)


def data_file_inventory(spark: SparkSession, root: str, tree_root: str = DEFAULT_ROOT) -> DataFrame:
    """The files below ``tree_root`` a data reader loads: ``path, length``."""
    return FS.data_files(listing(spark, root), tree_root)


def directory_usage(spark: SparkSession, root: str, tree_root: str = DEFAULT_ROOT) -> DataFrame:
    """Files and bytes below every directory: ``dir, files, bytes``."""
    return FS.directory_usage(listing(spark, root), tree_root)


def archive_plan(spark: SparkSession, root: str, tree_root: str = DEFAULT_ROOT, limit: int = 128 << 20) -> DataFrame:
    """Which archive of at most ``limit`` bytes each file below ``tree_root`` goes into, and where it starts there:
    ``path, length, archive, start_at``. Larger files are archives of their own."""
    return FS.plan_archives(file_inventory(spark, root, tree_root), limit)


def largest_file(lines: DataFrame) -> str:
    """The corpus file with the most lines (ties: smallest path)."""
    top = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "file_path").first()
    return top["file_path"]


def line_sink(spark: SparkSession, root: str, file_path: str | None = None, target: str | None = None) -> DataFrame:
    """Write the lines of one corpus file, in ``line_no`` order, to a new text
    location unless it exists: ``written, n_lines, n_bytes``. By default the
    biggest file is written to a new location under the checkpoint folder."""
    lines = read_table(spark, root, "text_lines")
    file_path = file_path or largest_file(lines)
    target = scratch_path(spark, "lines") if target is None else target
    chosen = lines.where(F.col("file_path") == file_path)
    return write_lines_if_absent(spark, chosen, "line", "line_no", target)
