"""Versioned wide-column tables in long form.

A cell table has one row per cell version::

    row_key binary, family string, qualifier string, ts bigint, value binary

The cell coordinate is ``(row_key, family, qualifier)``; ``ts`` is the version.
Family and qualifier compare as exact strings. Column selection, version
selection and merging are filters, aggregates and windows over this long form.

Resolution rules used throughout:

* versions at the same coordinate and ``ts`` collapse to the greatest value in
  unsigned byte order (Spark's binary ordering);
* the newest version has the greatest ``ts``;
* in a merge, at an equal coordinate and ``ts`` the incoming batch beats the target.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

CELL_SCHEMA = StructType(
    [
        StructField("row_key", BinaryType(), False),
        StructField("family", StringType(), False),
        StructField("qualifier", StringType(), False),
        StructField("ts", LongType(), False),
        StructField("value", BinaryType(), False),
    ]
)
CELL_COLUMNS = [f.name for f in CELL_SCHEMA.fields]
COORD = ["row_key", "family", "qualifier"]


def cells_of(df: DataFrame) -> DataFrame:
    """The five cell columns, in order."""
    return df.select(*CELL_COLUMNS)


def parse_columns(spec: str | list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Parse ``'family:qualifier,family:qualifier'``.

    Split on ',' then on ':' without trimming; empty pieces vanish; an entry
    without ':' is skipped with a warning; parts after the second are ignored.
    Raises ``ValueError`` when no valid entry remains, before any job starts.
    """
    if not isinstance(spec, str):
        pairs = [(str(f), str(q)) for f, q in spec]
    else:
        pairs = []
        for entry in (e for e in spec.split(",") if e):
            if ":" not in entry:
                warnings.warn(f"column entry {entry!r} is not family:qualifier; skipped", stacklevel=2)
                continue
            parts = [p for p in entry.split(":") if p]
            if len(parts) < 2:
                raise ValueError(f"column entry {entry!r} lacks a family or qualifier")
            pairs.append((parts[0], parts[1]))
    if not pairs:
        raise ValueError(f"no family:qualifier column in {spec!r}")
    return pairs


def is_column(family: str, qualifier: str) -> Column:
    return (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier))


def any_column(pairs: list[tuple[str, str]]) -> Column:
    cond = None
    for f, q in pairs:
        c = is_column(f, q)
        cond = c if cond is None else cond | c
    return cond


def column_alias(family: str, qualifier: str) -> str:
    return f"{family}_{qualifier}"


def newest(ts: Column | str = "ts", value: Column | str = "value") -> Column:
    """Aggregate: the (ts, value) struct of the newest version, ties to the greatest value."""
    return F.max(F.struct(F.col(ts) if isinstance(ts, str) else ts, F.col(value) if isinstance(value, str) else value))


def collapse_versions(cells: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per coordinate and ``ts`` (and value of the columns ``by``): repeated cells
    count once and same-ts values collapse to the greatest."""
    return cells.groupBy(*by, *COORD, "ts").agg(F.max("value").alias("value"))


def table_scan(cells: DataFrame) -> DataFrame:
    """Snapshot: the newest version of every cell. One map-side-combined aggregate
    per coordinate, so a row with thousands of columns spreads over many groups."""
    return (
        cells.groupBy(*COORD)
        .agg(newest().alias("_n"))
        .select(*COORD, F.col("_n.ts").alias("ts"), F.col("_n.value").alias("value"))
    )


def scan_columns(cells: DataFrame, columns: str | list[tuple[str, str]]) -> DataFrame:
    """Snapshot restricted to the listed columns; the filter reaches the Parquet
    scan, and rows holding none of the columns give nothing."""
    pairs = parse_columns(columns)
    return table_scan(cells.where(any_column(pairs)))


def latest_versions(cells: DataFrame, n: int, with_version: bool = True) -> DataFrame:
    """Keep the ``n`` greatest ``ts`` of every coordinate, after collapsing same-ts values.

    ``dense_rank`` over ``ts`` lets Spark apply a per-partition group limit before
    the shuffle, so a coordinate with very many versions ships at most ``n``
    distinct versions from each map task; the same-ts collapse then runs on the
    window's partitioning without another exchange.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*COORD).orderBy(F.col("ts").desc())
    ranked = cells.withColumn("version", F.dense_rank().over(w)).where(F.col("version") <= n)
    out = ranked.groupBy(*COORD, "ts", "version").agg(F.max("value").alias("value"))
    cols = CELL_COLUMNS + (["version"] if with_version else [])
    return out.select(*cols)


def merge_cells(target: DataFrame, batch: DataFrame, max_versions: int, deletes: DataFrame | None = None) -> DataFrame:
    """Upsert ``batch`` into ``target``: all cells of both are kept, at an equal
    coordinate and ``ts`` the batch value wins (within each side the greatest
    value), then each coordinate keeps its ``max_versions`` greatest ``ts``. Versions
    of either side that ``deletes`` hides go first, see ``without_deleted``.

    Pure: the caller writes the result to a new location. Applying the same batch
    again gives the same table.
    """
    both = cells_of(target).withColumn("_side", F.lit(0)).unionByName(cells_of(batch).withColumn("_side", F.lit(1)))
    if deletes is not None:
        both = without_deleted(both, deletes)
    w = Window.partitionBy(*COORD).orderBy(F.col("ts").desc())
    ranked = both.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= max_versions)
    return (
        ranked.groupBy(*COORD, "ts")
        .agg(F.max(F.struct("_side", "value")).alias("_m"))
        .select(*COORD, "ts", F.col("_m.value").alias("value"))
    )


def without_deleted(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """The versions of ``cells`` that no delete marker hides. A marker of ``deletes (row_key, family, qualifier, ts)``
    hides every version of its cell with a ``ts`` at or below its own, whichever of the two arrived first.

    A scan or copy respects markers by reading through this filter, which leaves the cells partitioned as they need them."""
    latest = deletes.groupBy(*COORD).agg(F.max("ts").alias("_deleted"))
    return cells.join(latest, COORD, "left").where(F.col("_deleted").isNull() | (F.col("ts") > F.col("_deleted"))).drop("_deleted")


def values_as_of(cells: DataFrame, moments: DataFrame) -> DataFrame:
    """Every row of ``moments (row_key, family, qualifier, ts, ...)`` with the version that its cell held at ``ts``, as
    ``held_ts`` and ``held_value``; both are null where there was none yet.

    Versions and moments are sorted together once, and each moment takes the last version before it, so neither side
    is multiplied by the other."""
    asked = F.struct(*moments.columns)
    versions = collapse_versions(cells).select(
        *COORD, "ts", F.lit(False).alias("_asks"), F.struct("ts", "value").alias("_version"), F.lit(None).alias("_moment")
    )
    questions = moments.select(*COORD, "ts", F.lit(True).alias("_asks"), F.lit(None).alias("_version"), asked.alias("_moment"))
    so_far = Window.partitionBy(*COORD).orderBy("ts", "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = F.last("_version", ignorenulls=True).over(so_far).alias("_held")
    answered = versions.union(questions).select("_asks", "_moment", held).where("_asks")
    return answered.select("_moment.*", F.col("_held.ts").alias("held_ts"), F.col("_held.value").alias("held_value"))


def copy_cells(source: DataFrame, target: DataFrame, max_versions: int = 3) -> DataFrame:
    """Table copy: the newest version of every source cell, with its own ``ts``,
    merged into the target. A newer target version stays newest; target-only
    cells stay; copying again into the result changes nothing."""
    return merge_cells(target, table_scan(source), max_versions)


def project_cells(cells: DataFrame, columns: list[tuple[str, str]], names: list[str] | None = None) -> DataFrame:
    """One row per distinct ``row_key`` with the newest value of each requested
    cell, or null where the row lacks it.

    Two narrow inputs instead of one wide one: the distinct row keys come from a
    scan of the ``row_key`` column alone (hash aggregate, map-side combined), and
    the newest values from an aggregate over the requested cells only, with one
    conditional aggregate per cell (no pivot pass); a left join puts them together.
    """
    names = names or [column_alias(f, q) for f, q in columns]
    aggs = [
        F.max(F.when(is_column(f, q), F.struct("ts", "value"))).alias(f"_{i}") for i, (f, q) in enumerate(columns)
    ]
    values = (
        cells.where(any_column(columns))
        .groupBy("row_key")
        .agg(*aggs)
        .select("row_key", *[F.col(f"_{i}.value").alias(name) for i, name in enumerate(names)])
    )
    keys = cells.select("row_key").distinct()
    return keys.join(values, "row_key", "left")


def qualifier_stats(cells: DataFrame) -> DataFrame:
    """Per family and qualifier: rows holding it, distinct (row, ts) versions, the
    most versions in one row, and the ts range.

    Versions are made distinct on the full (family, qualifier, row, ts) key first,
    so a cell with a very large number of versions is spread over many tasks; the
    per-row and per-column counts that follow are map-side combined.
    """
    versions = cells.select("family", "qualifier", "row_key", "ts").distinct()
    per_row = versions.groupBy("family", "qualifier", "row_key").agg(
        F.count(F.lit(1)).alias("_v"), F.min("ts").alias("_lo"), F.max("ts").alias("_hi")
    )
    return per_row.groupBy("family", "qualifier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("_v").cast("long").alias("versions"),
        F.max("_v").cast("long").alias("max_versions"),
        F.min("_lo").alias("min_ts"),
        F.max("_hi").alias("max_ts"),
    )


def snapshot_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cell-by-cell comparison of two snapshots (newest versions): cells on one
    side only, or whose newest values differ. Equal bytes give no row, even at
    different ``ts``."""
    lt = table_scan(left).select(*COORD, F.col("ts").alias("left_ts"), F.col("value").alias("left_value"))
    rt = table_scan(right).select(*COORD, F.col("ts").alias("right_ts"), F.col("value").alias("right_value"))
    joined = lt.join(rt, COORD, "full_outer")
    status = (
        F.when(F.col("right_value").isNull(), "left_only")
        .when(F.col("left_value").isNull(), "right_only")
        .otherwise("changed")
    )
    return joined.where(~F.col("left_value").eqNullSafe(F.col("right_value"))).select(
        *COORD, "left_ts", "left_value", "right_ts", "right_value", status.alias("status")
    )


def copy_conflicts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source cells whose newest value will not be newest after a copy: the target
    holds a greater ``ts`` (``target_newer``), or the same ``ts`` with another
    value that the copy overwrites (``same_ts_replaced``)."""
    s = table_scan(source).select(*COORD, F.col("ts").alias("source_ts"), F.col("value").alias("source_value"))
    t = table_scan(target).select(*COORD, F.col("ts").alias("target_ts"), F.col("value").alias("target_value"))
    kind = (
        F.when(F.col("target_ts") > F.col("source_ts"), "target_newer")
        .when((F.col("target_ts") == F.col("source_ts")) & (F.col("target_value") != F.col("source_value")), "same_ts_replaced")
    )
    return (
        s.join(t, COORD, "inner")
        .withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select(*COORD, "source_ts", "source_value", "target_ts", "target_value", "kind")
    )
