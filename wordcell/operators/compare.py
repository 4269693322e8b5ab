"""Comparing two cell tables that are mostly alike.

A full comparison shuffles every cell of both tables. Here each range of row keys, all keys with one prefix, is
first reduced to a few sums over the hashes of its cells, which Spark combines before it shuffles. Where the sums
are equal, so are the cells. Ranges that differ are cut finer in the same way, and only what is left is read again and
compared cell by cell. In tables stored in key order the filter on those ranges skips all other row groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcell.operators.cells import CELL_COLUMNS, cells_of, snapshot_diff

#: About how many ranges a level may have, and how many conditions the last scan gets.
MOST_RANGES, MOST_CONDITIONS = 4096, 64
#: Differences in more ranges than this are all over the table, and finer ranges would hardly leave out more of it.
SCATTERED = 4 * MOST_CONDITIONS
#: Longer common prefixes take several levels.
LENGTHS = 16

KeyRange = tuple[bytes, bytes | None]


def _after(prefix: bytes) -> bytes | None:
    """The least key above all keys that start with ``prefix``; None if there is none."""
    head = prefix.rstrip(b"\xff")
    return head[:-1] + bytes([head[-1] + 1]) if head else None


def in_ranges(ranges: list[KeyRange]) -> Column:
    """Whether ``row_key`` lies in one of the ranges; the end of a range is outside."""
    key = F.col("row_key")
    inside = [(key >= F.lit(a)) if b is None else (key >= F.lit(a)) & (key < F.lit(b)) for a, b in ranges]
    return reduce(lambda a, b: a | b, inside, F.lit(False))


def _joined(prefixes: list[bytes], most: int) -> list[KeyRange]:
    """Sorted prefixes as at most ``most`` ranges: neighbours share one, with what lies between them."""
    size = -(-len(prefixes) // most)
    return [(prefixes[i], _after(prefixes[min(i + size, len(prefixes)) - 1])) for i in range(0, len(prefixes), size or 1)]


def differing_ranges(left: DataFrame, right: DataFrame, levels: int = 3, most: int = MOST_RANGES) -> list[KeyRange]:
    """Ranges of row keys that hold all differences between two cell tables, in key order.

    All versions count, so a range may differ in older versions or in repeated rows only. Never more than
    ``MOST_CONDITIONS`` ranges are returned, whatever the size of the tables."""
    both = cells_of(left).withColumn("side", F.lit(1)).union(cells_of(right).withColumn("side", F.lit(-1)))
    ranges: list[KeyRange] = [(b"", None)]
    length = 0
    for _ in range(levels):
        cells = both.where(in_ranges(ranges))
        prefixes = [F.approx_count_distinct(F.substring("row_key", 1, length + n)) for n in range(1, LENGTHS + 1)]
        counts = cells.agg(*prefixes, F.max(F.length("row_key"))).first()
        if counts[-1] is None:  # no cells at all
            return []
        finer = length + max(1, sum(n <= most for n in counts[:-1]))
        hashed = cells.select(F.substring("row_key", 1, finer).alias("prefix"), "side", F.xxhash64(*CELL_COLUMNS).alias("hash"))
        # Three sums of 21 bits each can't overflow below four trillion cells.
        parts = [F.sum(F.col("side") * F.shiftrightunsigned("hash", 21 * i).bitwiseAND((1 << 21) - 1)) for i in range(3)]
        sums = hashed.groupBy("prefix").agg(F.sum("side").alias("n"), *[p.alias(f"part{i}") for i, p in enumerate(parts)])
        differs = reduce(lambda a, b: a | b, [F.col(c) != 0 for c in ("n", "part0", "part1", "part2")])
        found = sorted(bytes(row["prefix"]) for row in sums.where(differs).select("prefix").limit(2 * most).collect())
        if len(found) == 2 * most:  # a single byte more may give more prefixes than are wanted here
            return ranges
        if len(found) > SCATTERED:
            return _joined(found, 1 if 2 * len(found) > counts[finer - length - 1] else MOST_CONDITIONS)
        ranges, length = _joined(found, MOST_CONDITIONS), finer
        if not found or length >= counts[-1]:
            break
    return ranges


def compare_tables(left: DataFrame, right: DataFrame) -> DataFrame:
    """What ``snapshot_diff`` returns, from a comparison of the differing key ranges only."""
    within = in_ranges(differing_ranges(left, right))
    return snapshot_diff(left.where(within), right.where(within))
