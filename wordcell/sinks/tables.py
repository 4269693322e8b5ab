"""Named cell tables stored as Parquet folders below a root location.

A table ``name`` lives in ``<root>/<name>/`` as a sequence of generations
``g=<id>``. A generation is committed once its ``_properties`` record (families,
versions kept per cell, compression) is written after its data; readers use the
newest committed generation.

* ``replace`` writes a new generation: a failing input leaves the current one in
  place, and no cell of an older generation is visible afterwards. Nothing is
  deleted; older generations can be purged by the owner of the location.
* ``create_if_absent`` reuses an existing table as is.
* ``append`` only adds files to the current generation; reads apply the table's
  version limit, so a repeated or newer cell replaces older ones on read.

Cells are written range-partitioned and sorted by ``row_key``, so Parquet
row-group statistics make key-range reads selective.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcell.operators.cells import CELL_COLUMNS, CELL_SCHEMA, cells_of, latest_versions, table_scan

_PROPERTIES_SCHEMA = "generation string, families string, max_versions int, compression string"


def sorted_by_row_key(cells: DataFrame) -> DataFrame:
    """In row-key order; the whole coordinate splits the ranges, so that several tasks share a large row."""
    order = ["row_key", "family", "qualifier", "ts"]
    return cells_of(cells).repartitionByRange(*order).sortWithinPartitions(*order)


class CellStore:
    """Cell tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str) -> str:
        if not name or "/" in name:
            raise ValueError(f"bad table name {name!r}")
        return f"{self.root}/{name}"

    def _committed(self, name: str) -> list:
        try:
            props = self.spark.read.schema(_PROPERTIES_SCHEMA).json(f"{self.table_dir(name)}/g=*/_properties")
            return props.orderBy(F.col("generation").desc()).limit(1).collect()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return []
            raise

    def properties(self, name: str) -> dict:
        current = self._committed(name)
        if not current:
            raise FileNotFoundError(f"[PATH_NOT_FOUND] no table {name} below {self.root}")
        return current[0].asDict()

    def exists(self, name: str) -> bool:
        return bool(self._committed(name))

    def _generation_dir(self, name: str, generation: str) -> str:
        return f"{self.table_dir(name)}/g={generation}"

    def _write_generation(
        self, name: str, cells: DataFrame, families, max_versions: int, compression: str, presorted: bool = False
    ) -> None:
        generation = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        gen_dir = self._generation_dir(name, generation)
        (cells_of(cells) if presorted else sorted_by_row_key(cells)).write.mode("errorifexists").option("compression", compression).parquet(gen_dir)
        record = [(generation, ",".join(families), int(max_versions), compression)]
        self.spark.createDataFrame(record, _PROPERTIES_SCHEMA).coalesce(1).write.json(f"{gen_dir}/_properties")

    def replace(
        self,
        name: str,
        cells: DataFrame,
        families: tuple[str, ...] = ("f",),
        max_versions: int = 3,
        compression: str = "zstd",
        presorted: bool = False,
    ) -> None:
        """Drop and recreate table ``name`` holding exactly ``cells``.
        ``presorted`` says the cells are already range-partitioned and sorted by row key."""
        self._write_generation(name, cells, families, max_versions, compression, presorted)

    def create_if_absent(
        self,
        name: str,
        families: tuple[str, ...] = ("f",),
        max_versions: int = 1,
        compression: str = "zstd",
    ) -> bool:
        """Create an empty table unless one exists; True when it was created."""
        if self.exists(name):
            return False
        self._write_generation(name, self.spark.createDataFrame([], CELL_SCHEMA), families, max_versions, compression)
        return True

    def append(self, name: str, cells: DataFrame, presorted: bool = False) -> None:
        """Add cells to the current generation without touching what it holds."""
        props = self.properties(name)
        gen_dir = self._generation_dir(name, props["generation"])
        (cells_of(cells) if presorted else sorted_by_row_key(cells)).select(*CELL_COLUMNS).write.mode("append").option(
            "compression", props["compression"]
        ).parquet(gen_dir)

    def raw(self, name: str) -> DataFrame:
        """Every stored cell version of the current generation, before the version limit."""
        props = self.properties(name)
        return self.spark.read.schema(CELL_SCHEMA).parquet(self._generation_dir(name, props["generation"]))

    def read(self, name: str) -> DataFrame:
        """The table as its readers see it: at most ``max_versions`` per cell."""
        n = int(self.properties(name)["max_versions"])
        raw = self.raw(name)
        return table_scan(raw) if n == 1 else latest_versions(raw, n, with_version=False)


def decimal_cells(df: DataFrame, key: str, count: str, family: str, qualifier: str, write_ts: int) -> DataFrame:
    """Cells whose row key is ``key`` as UTF-8 and whose value is ``count`` as decimal text."""
    return df.select(
        F.col(key).cast("binary").alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        F.lit(write_ts).cast("long").alias("ts"),
        F.col(count).cast("string").cast("binary").alias("value"),
    )
