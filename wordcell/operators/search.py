"""Searching cells and text lines: terms inside values, names with a typing error, ranked lines.

All three are equi-joins on keys computed from both sides, so that no pair is looked at that
doesn't share a key, and Spark can split a key that very many rows share. Exploded rows look
smaller to Spark than they are; where they are joined, a hint keeps it from broadcasting them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordcell.operators.cells import COORD

# Largest term list (total bytes) that is shipped to every executor; a larger one is joined with a shuffle.
BROADCAST_TERM_BYTES = 16 * 1024 * 1024
_KEY_BYTES = 3
# About how many pairs of a query and a matching token one task scores.
_PAIRS_PER_TASK = 2_000_000


def find_terms(cells: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, row_key, family, qualifier, ts, first_at`` for each of ``terms (term)`` and cell whose value holds its
    UTF-8 bytes, with the 0-based position of the first occurrence.

    Each distinct value is searched once: the three bytes at each of its positions lead to the terms that begin so."""
    code = F.col("term").cast("binary")
    key = lambda data, start, n: F.substring(data, start, n)
    listed = terms.select("term", code.alias("code"), F.least(F.octet_length("term"), F.lit(_KEY_BYTES)).alias("width"))
    listed = listed.where("width > 0").distinct().withColumn("key", key(F.col("code"), F.lit(1), F.lit(_KEY_BYTES)))
    size = listed.agg(F.sum(F.octet_length("term")).alias("bytes"), F.max(F.octet_length("term")).alias("longest"), F.collect_set("width").alias("widths")).first()
    if size["bytes"] is not None and size["bytes"] <= BROADCAST_TERM_BYTES:
        listed = F.broadcast(listed)
    else:
        listed = listed.hint("merge")
    value = F.col("value")
    digest = F.unhex(F.md5("value")).alias("digest")
    places = cells.where(F.octet_length("value") > 0).select("value").distinct().select(
        digest, "value", F.explode(F.sequence(F.lit(1), F.octet_length("value"))).alias("at")
    )
    widths = F.array(*[F.lit(w) for w in size["widths"]]).cast("array<int>")
    probes = places.select("*", F.explode(widths).alias("probe_width")).select(
        "digest", "at", "probe_width", key(value, F.col("at"), F.col("probe_width")).alias("probe"),
        F.substring(value, F.col("at"), F.lit(size["longest"] or 0)).alias("ahead"),
    )
    begins = (F.col("probe") == F.col("key")) & (F.col("probe_width") == F.col("width")) & F.startswith("ahead", "code")
    found = probes.join(listed, begins).groupBy("digest", "term").agg((F.min("at") - 1).cast("bigint").alias("first_at"))
    return cells.select(*COORD, "ts", digest).join(found.hint("merge"), "digest").select("term", *COORD, "ts", "first_at")


def one_edit_apart(probes: DataFrame, names: DataFrame) -> DataFrame:
    """``name, suggestion`` for each of ``probes (name)`` and ``names (suggestion)``, both distinct, that differ by one
    inserted, deleted or replaced character.

    A probe and a name one replacement apart are equal once both lose the character at that place; with an insertion or
    deletion the longer one becomes the shorter by losing a character. So each side lists what it becomes, and equal
    entries are exactly the pairs wanted."""

    def entries(text: Column, longer: int, shorter: int) -> Column:
        lost = lambda i: F.concat(F.left(text, i - 1), F.substring(text, i + 1, F.char_length(text)))
        places = F.when(F.char_length(text) > 0, F.sequence(F.lit(1), F.char_length(text))).otherwise(F.array().cast("array<int>"))
        entry = lambda kind, at, rest: F.struct(F.lit(kind).alias("kind"), at.cast("int").alias("at"), rest.alias("rest"))
        lacking = F.flatten(F.transform(places, lambda i: F.array(entry(0, i, lost(i)), entry(longer, F.lit(0), lost(i)))))
        return F.concat(lacking, F.array(entry(shorter, F.lit(0), text)))

    ours = probes.select("name", F.inline(entries(F.col("name"), 1, 2)))
    theirs = names.select("suggestion", F.inline(entries(F.col("suggestion"), 2, 1)))
    # A replaced character must differ, or the two are equal.
    return ours.join(theirs.hint("merge"), ["kind", "at", "rest"]).where("name != suggestion").select("name", "suggestion").distinct()


def rank_rows(queries: DataFrame, tokens: DataFrame, row: str, k: int, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """The ``k`` best matches of each query by BM25: ``query, rank, <row>, score``.

    ``queries`` holds ``query, token`` pairs, ``tokens`` a corpus as ``<row>, token, n``. Scores are rounded to six
    decimals; equal ones go by ``row``. Only tokens of some query are scored."""
    lengths = tokens.groupBy(row).agg(F.sum("n").alias("len"))
    total = lengths.agg(F.count(F.lit(1)).alias("rows"), F.avg("len").alias("len")).first()
    queries = queries.distinct()
    asked = queries.groupBy("token").agg(F.count(F.lit(1)).alias("queries"))
    matched = tokens.join(asked.select("token"), "token", "left_semi")
    spread = matched.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    # Each row meets all queries that share a token with it, which Spark cannot foresee when it sizes the tasks.
    pairs = spread.join(asked, "token").agg(F.sum(F.col("df") * F.col("queries"))).first()[0] or 0
    width = max(int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions")), pairs // _PAIRS_PER_TASK + 1)
    rarity = F.ln(1 + (F.lit(total["rows"]) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    damped = (k1 + 1) * F.col("n") / (F.col("n") + k1 * (1 - b) + k1 * b * F.col("len") / F.lit(total["len"] or 1.0))
    scored = matched.join(spread, "token").repartition(width, row).join(lengths.hint("merge"), row).select("token", row, (rarity * damped).alias("score"))
    matches = queries.join(scored, "token").groupBy("query", row).agg(F.round(F.sum("score"), 6).alias("score"))
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), row)
    return matches.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query", "rank", row, "score")
