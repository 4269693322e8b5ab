"""Words that a dictionary lacks, told by how firmly their characters hold together.

A string of CJK characters is a word if it occurs far more often than its parts would by chance
(*cohesion*) and many different characters stand before and after it (*entropy*). Runs are counted once
per distinct run. Only frequent strings take part in the comparison with their parts, and only the few that
hold together are looked at again for their neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcell.functions.text import cjk_runs
from wordcell.operators.segment import PIECE_CHARS
from wordcell.operators.tokenize import NORM, normalized

# Largest list of candidates (total bytes) that is shipped to every executor.
BROADCAST_CANDIDATE_BYTES = 16 * 1024 * 1024
# Stands for the start or end of a run among the neighbours; no run holds a space.
EDGE = " "


def _strings(runs: DataFrame, longest: int) -> DataFrame:
    """``s, before, after, w`` for every string of up to ``longest`` characters at every position of
    ``runs (run, w)``. Runs are read in overlapping pieces, so that a position costs the same in a run of any length."""

    def overlapping(pieces: Column) -> Column:
        before = lambda i: F.when(i == 0, EDGE).otherwise(F.right(F.get(pieces, i - 1), F.lit(1)))
        after = lambda i: F.rpad(F.coalesce(F.left(F.get(pieces, i + 1), F.lit(longest)), F.lit("")), longest, EDGE)
        return F.transform(pieces, lambda p, i: F.struct(F.concat(before(i), p, after(i)).alias("text"), F.char_length(p).alias("n")))

    # The one-element array binds the pieces once for all the look-ups in them.
    pieces = F.transform(F.array(F.regexp_extract_all("run", F.lit(f".{{1,{PIECE_CHARS}}}"), F.lit(0))), overlapping)[0]
    places = runs.select("w", F.inline(pieces)).select("w", "text", F.explode(F.sequence(F.lit(2), F.col("n") + 1)).alias("at"))
    sizes = places.select("*", F.explode(F.sequence(F.lit(1), F.lit(longest))).alias("size"))
    piece = lambda start, length: F.substring("text", start, length)
    strings = sizes.select(
        piece(F.col("at"), F.col("size")).alias("s"),
        piece(F.col("at") - 1, F.lit(1)).alias("before"),
        piece(F.col("at") + F.col("size"), F.lit(1)).alias("after"),
        "w",
    )
    return strings.where(~F.endswith("s", F.lit(EDGE)))


def _entropy(found: DataFrame, side: str) -> DataFrame:
    """``word`` and the entropy of its neighbours on one side."""
    share = F.col("n") / F.col("cnt")
    seen = found.groupBy("word", "cnt", side).agg(F.sum("w").alias("n"))
    return seen.groupBy("word").agg(F.sum(-share * F.ln(share)).alias(f"{side}_entropy"))


def discover_words(
    rows: DataFrame, text_col: str, dictionary: DataFrame, longest: int = 4, least: int = 10, cohesion: float = 100.0, entropy: float = 1.0
) -> DataFrame:
    """``word, cnt, cohesion, left_entropy, right_entropy`` for strings of 2 to ``longest`` characters that occur
    ``least`` times or more, aren't in ``dictionary (word)`` and reach the thresholds."""
    runs = normalized(rows, [], text_col).select(F.explode(cjk_runs(F.col(NORM))).alias("run"))
    runs = runs.groupBy("run").agg(F.count(F.lit(1)).alias("w")).checkpoint()
    total = runs.agg(F.sum(F.char_length("run") * F.col("w"))).first()[0] or 0
    counts = _strings(runs, longest).groupBy("s").agg(F.sum("w").alias("cnt")).where(F.col("cnt") >= least).checkpoint()
    # A part occurs at least as often as the whole, so all parts of a frequent string are there.
    unknown = counts.where(F.char_length("s") > 1).join(dictionary.select(F.col("word").alias("s")), "s", "left_anti")
    n = F.char_length("s")
    cuts = unknown.select("s", "cnt", F.explode(F.sequence(F.lit(1), n - 1)).alias("at")).select(
        "s", "cnt", F.left("s", F.col("at")).alias("a"), F.substring("s", F.col("at") + 1, n).alias("b")
    )
    # Spark takes exploded strings for as few as the runs they come from, so the joins say which side may be shipped.
    part = lambda name: counts.select(F.col("s").alias(name), F.col("cnt").alias(f"cnt_{name}")).hint("merge")
    by_chance = F.col("cnt") * F.lit(float(total)) / (F.col("cnt_a").cast("double") * F.col("cnt_b"))
    firm = (
        cuts.join(part("a"), "a").join(part("b"), "b").groupBy("s", "cnt").agg(F.min(by_chance).alias("cohesion"))
        .where(F.col("cohesion") >= cohesion).withColumnRenamed("s", "word").checkpoint()
    )
    size = firm.agg(F.sum(F.octet_length("word"))).first()[0] or 0
    candidates = F.broadcast(firm) if size <= BROADCAST_CANDIDATE_BYTES else firm.hint("merge")
    around = _strings(runs, longest).join(candidates, F.col("s") == F.col("word"))
    found = around.groupBy("word", "cnt", "before", "after").agg(F.sum("w").alias("w")).checkpoint()
    words = firm.join(_entropy(found, "before"), "word").join(_entropy(found, "after"), "word")
    return words.where((F.col("before_entropy") >= entropy) & (F.col("after_entropy") >= entropy)).select(
        "word", "cnt", "cohesion", F.col("before_entropy").alias("left_entropy"), F.col("after_entropy").alias("right_entropy")
    )
