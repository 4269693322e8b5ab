"""Dictionary segmentation of CJK runs, fine-grained.

Every occurrence of every dictionary word at every start position is a token,
nested and overlapping ones included; each character of the run that no
occurrence covers is a one-character token.

The work is a relational plan rather than a per-row matcher:

1. each start position of each run is a probe with the characters that the longest word
   may need; its first two characters are an equi-join key against the dictionary words
   with that prefix, and the join condition checks the whole word, so every occurrence is
   found without a cap on word length and without one candidate per length;
2. the dictionary side is broadcast only when its measured size is below a bound;
3. the runs are hash-repartitioned by a digest of their key once; occurrences plus one
   marker row per run are regrouped on that partitioning without a further
   shuffle or a second pass over the runs, and uncovered positions come from
   ``array_except``.

``Segmenter.cut`` picks words from the same occurrences so that none overlap.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from wordcell.functions.text import CJK_CLASS, clean_dictionary_word, is_cjk_word
from wordcell.operators.partitioning import default_parallelism

# Largest dictionary (total UTF-8 bytes of its words) that is shipped to every
# executor; larger dictionaries are joined with a shuffle instead.
BROADCAST_DICTIONARY_BYTES = 16 * 1024 * 1024

# Long runs are read in pieces of so many characters.
PIECE_CHARS = 256

CJK_CHAR = f"[{CJK_CLASS}]"


def dictionary_words(raw: DataFrame, word_col: str = "word") -> DataFrame:
    """Clean a raw word list: normalise like text, trim edge junk, drop empties, dedupe."""
    return (
        raw.where(F.col(word_col).isNotNull())
        .select(clean_dictionary_word(word_col).alias("word"))
        .where(F.length("word") > 0)
        .distinct()
    )


def cjk_chars(col: Column) -> Column:
    """Array of the CJK characters of a normalised string, each as its own token."""
    return F.regexp_extract_all(col, F.lit(CJK_CHAR), 0)


class Segmenter:
    """A dictionary prepared for segmentation: the words that can occur inside a
    run, the word lengths present, and the join strategy chosen from its size."""

    def __init__(self, dictionary: DataFrame | None):
        self.dictionary = dictionary
        if dictionary is None:
            self.words = None
            self.lengths: list[int] = []
            return
        words = (
            dictionary.where(is_cjk_word("word"))
            .select("word")
            .distinct()
            .select("word", F.char_length("word").alias("_l"), F.substring("word", 1, 2).alias("_key"))
        )
        stats = words.agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum(F.octet_length("word")), F.lit(0)).alias("bytes"),
            F.collect_set("_l").alias("lengths"),
        ).first()
        self.lengths = sorted(stats["lengths"])
        self.words = F.broadcast(words) if stats["bytes"] <= BROADCAST_DICTIONARY_BYTES else words

    def occurrences(self, runs: DataFrame, keys: list[str], run_col: str, active: str | None) -> DataFrame:
        """Add ``_occ``, the dictionary words in each run with their starts and lengths; see ``segment``."""
        run = F.col(run_col)
        on = F.lit(True) if active is None else F.col(active)
        # Candidates multiply each run's size, which the adaptive planner cannot foresee when it coalesces
        # the small shuffle output of distinct runs into few tasks. A hash repartition with an explicit width
        # is never coalesced; it is wider than the shuffle default so that it is not folded into an upstream
        # exchange, and the regrouping below reuses it.
        width = 2 * max(int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")), default_parallelism(runs))
        named = runs.select("*", F.unhex(F.md5(F.concat_ws("\0", *keys))).alias("_id")).repartition(width, "_id")
        # A run is read in pieces that overlap by a word's length, so looking ahead from a position costs the same
        # in a run of any length. The last piece, without text, is a marker at position -1: it carries the row
        # itself and brings runs without any word to the regrouping. All other positions carry the short id only.
        longest = max(self.lengths, default=1)
        size = max(PIECE_CHARS, longest)
        tail = lambda pieces, i: F.coalesce(F.left(F.get(pieces, i + 1), F.lit(longest - 1)), F.lit(""))
        piece = lambda text, at, n: F.struct(text.alias("_text"), at.alias("_at"), n.alias("_n"))
        overlapping = lambda pieces: F.transform(
            pieces, lambda p, i: piece(F.concat(p, tail(pieces, i)), i * size, F.char_length(p))
        )
        marker = F.array(piece(F.lit(None).cast("string"), F.lit(-1), F.lit(1)))
        # The one-element array binds the pieces once for all the look-ups in them.
        cut = F.transform(F.array(F.regexp_extract_all(run, F.lit(f".{{1,{size}}}"), F.lit(0))), overlapping)[0]
        pieces = named.select("_id", *runs.columns, F.inline(F.when(on, F.concat(cut, marker)).otherwise(marker)))
        places = pieces.select("*", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_i"))
        # The join key is the first two characters, or the whole of a single-character word. Those need a probe of
        # their own, made only if the dictionary holds any.
        if 1 in self.lengths:
            alone = (F.col("_i") == F.char_length("_text")) | F.col("_text").isNull()
            places = places.select("*", F.explode(F.when(alone, F.array(F.lit(2))).otherwise(F.array(F.lit(1), F.lit(2)))).alias("_width"))
        else:
            places = places.withColumn("_width", F.lit(2))
        text, at = F.col("_text"), F.col("_i")
        row = F.struct(*runs.columns)
        positions = places.select(
            "_id",
            (F.col("_at") + at - 1).alias("_s"),
            F.substring(text, at, F.col("_width")).alias("_probe"),
            F.substring(text, at, F.lit(longest)).alias("_ahead"),
            F.when(text.isNull(), row).alias("_row"),
        )
        hit = (F.col("_probe") == F.col("_key")) & F.startswith("_ahead", "word")
        found = positions.join(self.words, hit, "left").where(F.col("word").isNotNull() | (F.col("_s") == -1))
        occurrence = F.struct(F.col("_s").alias("s"), F.col("_l").alias("l"), F.col("word").alias("w"))
        grouped = found.groupBy("_id").agg(
            F.first("_row", ignorenulls=True).alias("_row"),
            F.collect_list(F.when(F.col("word").isNotNull(), occurrence)).alias("_occ"),
        )
        return grouped.select("_row.*", "_occ")

    def segment(self, runs: DataFrame, keys: list[str], run_col: str = "run", active: str | None = None) -> DataFrame:
        """Add ``words`` (dictionary occurrences), ``singles`` (uncovered characters) and
        ``gaps`` (longest stretches of them) to each row of ``runs``; ``keys`` identify a row uniquely. Rows whose
        ``active`` column is false pass through with the arrays empty, so other rows can
        share the plan without a second scan of their source."""
        run = F.col(run_col)
        on = F.lit(True) if active is None else F.col(active)
        empty = F.array().cast("array<string>")
        if self.words is None:
            return runs.select(
                "*",
                empty.alias("words"),
                F.when(on, cjk_chars(run)).otherwise(empty).alias("singles"),
                F.when(on, F.array(run)).otherwise(empty).alias("gaps"),
            )
        found = self.occurrences(runs, keys, run_col, active)
        covered = F.array_distinct(F.flatten(F.transform("_occ", lambda o: F.sequence(o["s"], o["s"] + o["l"] - 1))))
        uncovered = F.array_except(F.sequence(F.lit(0), F.char_length(run) - 1), covered)

        def characters(chars):
            return F.transform(uncovered, lambda p: F.get(chars, p))

        def stretches(chars, positions):
            # A space goes before each character that does not follow the one before it.
            follows = lambda p, i: F.get(positions, i - 1) == p - 1
            spaced = F.transform(positions, lambda p, i: F.concat(F.when(follows(p, i), "").otherwise(" "), F.get(chars, p)))
            return F.filter(F.split(F.array_join(spaced, ""), " "), lambda gap: gap != "")

        # One-element arrays bind the characters and positions once for all the look-ups in them.
        chars = F.array(F.split(run, ""))
        gaps = F.transform(chars, lambda c: F.transform(F.array(uncovered), lambda positions: stretches(c, positions))[0])[0]
        return found.select(
            *runs.columns,
            F.transform("_occ", lambda o: o["w"]).alias("words"),
            F.when(on, F.transform(chars, characters)[0]).otherwise(empty).alias("singles"),
            F.when(on, gaps).otherwise(empty).alias("gaps"),
        )

    def cut(self, runs: DataFrame, keys: list[str], run_col: str = "run", active: str | None = None) -> DataFrame:
        """Add ``pieces`` to each row of ``runs``: its run cut into dictionary words and single characters by
        ``best_cut``. Arguments are as in ``segment``; rows that aren't active get a null."""
        run = F.col(run_col) if active is None else F.when(F.col(active), F.col(run_col))
        if self.words is None:
            return runs.select("*", cjk_chars(run).alias("pieces"))
        found = self.occurrences(runs, keys, run_col, active)
        ends = F.transform("_occ", lambda o: o["s"] + o["l"])
        return found.select(*runs.columns, _cut_all(run, ends, F.transform("_occ", lambda o: o["l"])).alias("pieces"))


def best_cut(run: str, ends: list[int], lengths: list[int]) -> list[str]:
    """Cut a run into dictionary words, given by their ends and lengths, and single characters.

    The cut has the fewest characters that aren't words, then the fewest pieces, then the longest last
    piece, then the longest piece before it, and so on. Each end of a piece keeps its best last piece, so the
    time grows with the run and its words."""
    by_end: list[list[int]] = [[] for _ in range(len(run) + 1)]
    for end, length in zip(ends, lengths):
        by_end[end].append(length)
    stray = len(run) + 1  # outweighs any number of pieces
    cost, last = [0], [0]
    for end in range(1, len(run) + 1):
        best, length = cost[end - 1] + 1 + stray, 1
        for n in sorted(by_end[end]):
            if cost[end - n] + 1 <= best:
                best, length = cost[end - n] + 1, n
        cost.append(best)
        last.append(length)
    pieces, end = [], len(run)
    while end:
        pieces.append(run[end - last[end] : end])
        end -= last[end]
    return pieces[::-1]


@F.arrow_udf(ArrayType(StringType()))
def _cut_all(runs: pa.Array, ends: pa.Array, lengths: pa.Array) -> pa.Array:
    rows = zip(runs.to_pylist(), ends.to_pylist(), lengths.to_pylist())
    return pa.array([None if run is None else best_cut(run, e, n) for run, e, n in rows], pa.list_(pa.string()))
