"""File-tree listings: inventories and per-directory usage.

A listing is a DataFrame of ``path, is_dir, length`` rows (a file-status export,
or a live listing from ``wordcell.sources.files``). Paths compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _prefix(root: str) -> str:
    return root if root.endswith("/") else root + "/"


def below(root: str, path: Column | None = None) -> Column:
    path = F.col("path") if path is None else path
    return F.startswith(path, F.lit(_prefix(root)))


def check_root(listing: DataFrame, root: str) -> None:
    """Raise ``FileNotFoundError`` unless ``root`` is a directory of the listing."""
    if listing.where((F.col("path") == root) & F.col("is_dir")).limit(1).count() == 0:
        raise FileNotFoundError(f"[PATH_NOT_FOUND] Path does not exist: {root}")


def file_inventory(listing: DataFrame, root: str) -> DataFrame:
    """Every file below ``root`` at any depth, with its length; directories are
    not listed. An empty root gives no rows."""
    if not root:
        return listing.where(F.lit(False)).select("path", "length")
    check_root(listing, root)
    return listing.where(~F.col("is_dir") & below(root)).select("path", "length")


def data_files(listing: DataFrame, root: str) -> DataFrame:
    """The files below ``root`` that a data reader loads: non-empty, and with no
    path component after the root starting with '.' or '_'."""
    inv = file_inventory(listing, root)
    relative = F.substring(F.col("path"), len(_prefix(root)) + 1, 1 << 30)
    return inv.where((F.col("length") > 0) & ~relative.rlike("(^|/)[._]"))


def ancestors(path: Column) -> Column:
    """Every proper ancestor directory of an absolute path, '/' included."""
    slashes = F.filter(F.sequence(F.lit(1), F.length(path)), lambda i: F.substring(path, i, 1) == F.lit("/"))
    return F.transform(slashes, lambda i: F.when(i == 1, F.lit("/")).otherwise(F.substring(path, 1, i - 1)))


def directory_usage(listing: DataFrame, root: str) -> DataFrame:
    """Per directory at or below ``root``: files and bytes anywhere below it.

    Each file contributes to each of its ancestors (path depth is small), the
    per-ancestor sums are map-side combined, and directories without files join
    in with zeros.
    """
    check_root(listing, root)
    in_scope = (F.col("path") == root) | below(root)
    dirs = listing.where(F.col("is_dir") & in_scope).select(F.col("path").alias("dir"))
    files = listing.where(~F.col("is_dir") & below(root)).select("path", "length")
    up = files.select(F.explode(ancestors(F.col("path"))).alias("dir"), "length")
    up = up.where((F.col("dir") == root) | below(root, F.col("dir")))
    sums = up.groupBy("dir").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
    return dirs.join(sums, "dir", "left").select(
        "dir",
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
    )


def plan_archives(files: DataFrame, limit: int, group_rows: int = 100_000) -> DataFrame:
    """Pack ``files (path, length)`` into archives of at most ``limit`` bytes: ``path, length, archive, start_at``.

    A file over half the limit gets an archive of its own. The others are laid end to end, and all that start in
    one stretch of half the limit share an archive; the last of them may reach past the stretch, by no more than the
    other half. So there are at most ``2 * sum / limit + 1`` archives. Running sums are taken within
    groups of about ``group_rows`` files and shifted by what the groups before hold, so no task sees all files."""
    half = limit // 2
    big = F.col("length") > half
    n_groups = files.count() // group_rows + 1
    dealt = files.withColumn("_group", F.pmod(F.xxhash64("path"), F.lit(n_groups)))
    small = dealt.where(~big)
    sizes = small.groupBy("_group").agg(F.sum("length").alias("_size"))
    # A row for each group of files.
    before = F.sum("_size").over(Window.orderBy("_group")) - F.col("_size")
    in_order = Window.partitionBy("_group").orderBy("path").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = small.withColumn("_at", F.sum("length").over(in_order) - F.col("length")).join(sizes.select("_group", before.alias("_before")), "_group")
    laid = placed.select("path", "length", (F.col("_at") + F.col("_before")).alias("_at")).withColumn("archive", F.expr(f"_at div {max(half, 1)}"))
    firsts = laid.groupBy("archive").agg(F.min("_at").alias("_first"))
    shared = laid.join(firsts, "archive").select("path", "length", "archive", (F.col("_at") - F.col("_first")).alias("start_at"))
    # Archives of one file are numbered below zero.
    alone = dealt.where(big)
    counts = alone.groupBy("_group").agg(F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.orderBy("_group")) - F.col("_n")
    number = F.row_number().over(Window.partitionBy("_group").orderBy("path"))
    single = alone.withColumn("_i", number).join(counts.select("_group", earlier.alias("_earlier")), "_group")
    return shared.union(single.select("path", "length", -(F.col("_i") + F.col("_earlier")), F.lit(0).cast("bigint")))
