"""How the sources of a language differ in what they write about, term by term.

Texts that occur several times are collapsed first: a language's identical texts become one, with the
number of copies that each source holds. So each text is split into terms once, and its counts are
added with those numbers as weights. A term is a run of letters; only A-Z are lower-cased.

A source's share of a term is smoothed, in billionths, and two sources differ by the sum of the absolute
differences of their shares. For most pairs of a source and a term the count is zero, and then the share
is one number per source. So the shares are compared only for the terms that one of the two sources has;
all other terms of a pair add the same amount.

All arithmetic is on whole numbers. Nulls in ``text``, ``lang`` and ``source`` count as empty strings,
which are a language and a source like others. Sources without terms take part with zero counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcell.llm.text import Numbering, letter_runs, slices
from wordcell.sources.warehouse import read_table

LEAST_DOCUMENTS = 30
MOST_TERMS = 50
#: Texts are counted in slices of about so many bytes. A task keeps about so many counts before it hands them on.
SLICE_BYTES = 16_000_000
_MOST_COUNTS = 2_000_000
#: Shares are compared in blocks of so many at most, and of so many terms for each source of the language.
BLOCK_SHARES = 4_000_000
BLOCK_TERMS = 100
_BILLION, _SMOOTHING = 10**9, 5


def collapse_copies(documents: DataFrame) -> DataFrame:
    """``(lang, text, holders)``: each distinct text of a language, with the copies each source holds."""
    texts = documents.select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = texts.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies"))
    holders = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("holders"))
    distinct = texts.select("lang", "digest", "text").dropDuplicates(["lang", "digest"])
    return distinct.join(holders, ["lang", "digest"]).select("lang", "text", "holders")


def _count_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
    numbering, groups = Numbering(), Numbering()
    codes = [numbering.codes(letter_runs(text)) for text in batch.column("text").to_pylist()]
    width = max(len(numbering), 1)
    in_text = np.repeat(np.arange(len(codes)), [len(c) for c in codes]) * width
    found, times = np.unique(in_text + np.concatenate([*codes, np.empty(0, np.int32)]), return_counts=True)
    text, term = np.divmod(found, width)
    # A row for each holder of the text.
    holders = batch.column("holders")
    held = holders.flatten()
    offsets = np.r_[0, np.cumsum(holders.value_lengths().to_numpy())]
    n = np.diff(offsets)[text]
    each = np.repeat(np.arange(len(text)), n)
    holder = offsets[text][each] + np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
    langs = np.repeat(np.array(batch.column("lang").to_pylist(), object), np.diff(offsets))
    group = groups.codes(list(zip(langs, held.field("source").to_pylist())))[holder].astype(np.int64)
    copies = held.field("copies").to_numpy()[holder]
    key, at = np.unique(group * width + term[each], return_inverse=True)
    group, term = np.divmod(key, width)
    names = groups.items()
    sums = [np.bincount(at, weights, len(key)).astype(np.int64) for weights in (copies * times[each], copies)]
    return pa.record_batch(
        [
            pa.array([lang for lang, _ in names], pa.string()).take(pa.array(group)),
            pa.array([source for _, source in names], pa.string()).take(pa.array(group)),
            pa.array(numbering.items(), pa.binary()).cast(pa.string()).take(pa.array(term)),
            *map(pa.array, sums),
        ],
        ["lang", "source", "term", "n", "documents"],
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by language, source and term, summed over as many slices as fit."""
    held: list[pa.RecordBatch] = []
    for batch in (part for batch in batches for part in slices(batch, SLICE_BYTES)):
        held.append(_count_slice(batch))
        if sum(counts.num_rows for counts in held) > _MOST_COUNTS:
            yield from _summed(held)
            held = []
    yield from _summed(held)


def _summed(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    if len(counts) < 2:
        return counts
    sums = pa.Table.from_batches(counts).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("documents", "sum")])
    return sums.rename_columns(counts[0].schema.names).to_batches()


def term_counts(texts: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``(lang, term, held)`` for each term in at least so many documents of its language, ``held`` being the
    sources that have it, with their counts."""
    counted = texts.mapInArrow(_count, "lang string, source string, term string, n long, documents long")
    # One shuffle serves both sums.
    by_source = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    terms = by_source.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("held")
    )
    return terms.where(F.col("documents") >= least_documents).drop("documents")


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(a billion * (count + 5) / total), in Python's integers where 64 bits are too few."""
    if counts.max(initial=0) >= 2**33:
        counts = counts.astype(object)
    return 1 + (_BILLION * (counts + _SMOOTHING) // np.maximum(totals, 1)).astype(np.int64)


def _compare(block: pa.Table) -> pa.Table:
    """Sums of differences for each pair of sources, and each source's terms above the language's share."""
    is_base = np.array([term is None for term in block["term"].to_pylist()])
    base = int(np.flatnonzero(is_base)[0])
    everyone, n_terms = block["held"][base].as_py(), block["n_terms"][base].as_py()
    sources = [one["source"] for one in everyone]
    totals = np.array([one["n"] for one in everyone])
    rows = block.filter(pa.array(~is_base)).combine_chunks()
    terms, n = rows["term"].to_pylist(), rows.num_rows
    held = pa.concat_arrays(rows["held"].chunks) if n else None
    counts = np.zeros((len(sources), n), np.int64)
    if n:
        column = np.repeat(np.arange(n), held.value_lengths().to_numpy())
        index = {source: i for i, source in enumerate(sources)}
        counts[[index[s] for s in held.flatten().field("source").to_pylist()], column] = held.flatten().field("n").to_numpy()
    has, shares, without = counts > 0, _shares(counts, totals[:, None]), _shares(np.zeros(len(sources), np.int64), totals)
    # The language's total is the sum of its sources', but for the smoothing.
    whole = int(totals.sum()) - _SMOOTHING * n_terms * (len(sources) - 1)
    usual = _shares(counts.sum(axis=0), np.array(whole))
    found = []
    for a, source in enumerate(sources):
        mine = np.flatnonzero(has[a])
        apart = np.abs(without - without[a])
        more = np.abs(shares[:, mine] - shares[a, mine]) - apart[:, None]
        more[:a][has[:a, mine]] = 0  # counted with the earlier source
        value = more.sum(axis=1)
        value[a + 1 :] += n * apart[a + 1 :]
        others = [i for i in range(len(sources)) if i != a]
        found += [(source, "pair", sources[i], int(value[i])) for i in others]
        above = mine[shares[a, mine] > usual[mine]]
        found += [(source, "term", terms[t], int(shares[a, t] - usual[t])) for t in above]
    lang = pa.array([block["lang"][0].as_py()] * len(found), pa.string())
    columns = list(zip(*found)) or [(), (), (), ()]
    return pa.table([lang, *[pa.array(c, pa.string()) for c in columns[:3]], pa.array(columns[3], pa.int64())], ["lang", "source", "part", "item", "value"])


def compare_sources(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_terms: int = MOST_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    With part ``pair`` the items are the language's other sources, the most different first; with part
    ``term`` the ``most_terms`` terms that the source uses more than the language does."""
    terms = term_counts(collapse_copies(documents), least_documents).checkpoint()
    groups = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    totals = terms.select("lang", F.inline("held")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("n_terms"))
    smoothed = F.coalesce("n", F.lit(0)) + _SMOOTHING * F.coalesce("n_terms", F.lit(0))
    everyone = (
        groups.join(totals, ["lang", "source"], "left")
        .join(sizes, "lang", "left")
        .groupBy("lang")
        .agg(F.coalesce(F.max("n_terms"), F.lit(0)).alias("n_terms"), F.collect_list(F.struct("source", smoothed.alias("n"))).alias("held"))
        .checkpoint()
    )
    block_terms = F.greatest(F.least(F.lit(BLOCK_TERMS) * F.size("held"), F.lit(BLOCK_SHARES) / F.size("held")), F.lit(1))
    n_blocks = int(everyone.agg(F.max(F.col("n_terms") / block_terms)).first()[0] or 0) + 1
    blocks = terms.select("lang", F.pmod(F.xxhash64("term"), F.lit(n_blocks)).alias("block"), "term", F.lit(None).cast("bigint").alias("n_terms"), "held")
    numbers = F.sequence(F.lit(0).cast("bigint"), F.lit(n_blocks - 1).cast("bigint"))
    bases = everyone.select("lang", F.explode(numbers).alias("block"), F.lit(None).cast("string").alias("term"), "n_terms", "held")
    compared = bases.union(blocks).groupBy("lang", "block").applyInArrow(
        _compare, "lang string, source string, part string, item string, value long"
    ).checkpoint()
    one, other = F.least("source", "item"), F.greatest("source", "item")
    sums = compared.where("part = 'pair'").groupBy("lang", one.alias("one"), other.alias("other"), "part").agg(F.sum("value").alias("value"))
    both = F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("one").alias("item")))
    pairs = sums.select("lang", "part", "value", F.inline(both))
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(best_first)) for part in (pairs, compared.where("part = 'term'"))]
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return ranked[0].select(*columns).union(ranked[1].where(F.col("rank") <= most_terms).select(*columns))


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Compare the sources of table ``documents``."""
    return compare_sources(read_table(spark, root, "documents"))
