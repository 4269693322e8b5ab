"""Column expressions for spans of a text: code point offsets, end exclusive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


BLOCK = 256


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums, or running values of another ``combine``, of an array of whole numbers not below zero; the first
    is 0, before any value. Works in blocks, as appending to one array for each value would take quadratic time."""

    def within(block: Column) -> Column:
        start = F.array(F.lit(0).cast("bigint"))
        return F.aggregate(block, start, lambda seen, v: F.concat(seen, F.array(combine(F.element_at(seen, -1), v))))

    def joined(blocks: Column) -> Column:
        before = within(F.transform(blocks, lambda block: F.element_at(block, -1)))
        shifted = lambda before: F.transform(
            blocks, lambda block, i: F.transform(F.slice(block, 2, BLOCK), lambda v: combine(F.get(before, i), v))
        )
        return F.flatten(F.transform(F.array(before), shifted)[0])

    # One-element arrays bind what they hold once for all the look-ups in it.
    blocks = lambda values: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int")), lambda b: within(F.slice(values, b * BLOCK + 1, BLOCK))
    )
    cut = F.transform(F.array(values), blocks)
    return F.concat(F.array(F.lit(0).cast("bigint")), F.transform(cut, joined)[0])


def replace_spans(text: Column, spans: Column, mark: str) -> Column:
    """The text with every span, given in order of start, replaced by ``mark``; overlapping spans share one."""

    def part(start: Column, end: Column) -> Column:
        return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))

    def block(spans: Column, reached: Column, b: Column) -> Column:
        """The text up to the end of a block of spans. It is cut out once, so that a span's place in it is near."""
        first = b * BLOCK
        begin, end = F.get(reached, first), F.get(reached, F.least(first + BLOCK, F.size(spans)))
        own = part(begin, end)

        def replaced(own: Column) -> Column:
            def piece(span: Column, i: Column) -> Column:
                done = F.get(reached, first + i) - begin
                gap = F.substring(own, (done + 1).cast("int"), (span["start"] - begin - done).cast("int"))
                return F.when(span["start"] - begin >= done, F.concat(gap, F.lit(mark))).otherwise("")

            return F.array_join(F.transform(F.slice(spans, first + 1, BLOCK), piece), "")

        return F.transform(F.array(own), replaced)[0]

    def whole(bound: Column) -> Column:
        spans, reached = bound["spans"], bound["reached"]
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(spans) / BLOCK).cast("int")), lambda b: block(spans, reached, b))
        return F.concat(F.array_join(blocks, ""), part(F.element_at(reached, -1), F.length(text).cast("bigint")))

    reached = running(F.transform(spans, lambda span: span["end"]), F.greatest)
    return F.transform(F.array(F.struct(spans.alias("spans"), reached.alias("reached"))), whole)[0]
