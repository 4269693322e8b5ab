"""Secret scans that look at every distinct text once.

A text is addressed by its SHA-256 digest, so copies and unchanged versions share one
*blob*. The ledger is a table with a row for each blob and rule version that has been
scanned, findings or not. A scan takes the blobs and rule versions the ledger lacks,
returns their new ledger rows, and a join leads findings back to every path that holds
the blob. Editing a rule changes its version, so only that rule runs again.

Everything is built-in DataFrame functions. Null texts count as empty; empty texts
and texts without secrets get a ledger row with no spans.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcell.llm.joins import join_hot_keys
from wordcell.llm.spans import replace_spans, running
from wordcell.session import scratch_path
from wordcell.sources.warehouse import read_table

LEDGER = "blob string, rule string, spans array<struct<start: bigint, rank: int, kind: string, end: bigint>>"
SPANS = "array<struct<start: bigint, rank: int, kind: string, end: bigint>>"


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least
    ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int

    @property
    def version(self) -> str:
        return f"{self.kind}-{sha256(f'{self.pattern}/{self.group}/{self.least}'.encode()).hexdigest()[:12]}"


# Greedy runs of one character class can state their least length in the pattern; an
# assignment can't, or a dropped match would free its characters for another one.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)


def blob_id(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Code point spans of a rule's matches, from the lengths of matches and of the gaps between them."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )

    def placed(bound: Column) -> Column:
        """The kept matches with their places, given the parts and where each of them ends."""

        def span(part: Column, i: Column) -> Column:
            end = F.get(bound["ends"], i + 1)
            start = end - F.length(part["match"])
            place = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
            return F.when(F.length(part["value"]) >= rule.least, place)

        return F.array_compact(F.transform(bound["parts"], span)).cast(SPANS)

    def with_ends(parts: Column) -> Column:
        length = lambda part: (F.length(part["gap"]) + F.coalesce(F.length(part["match"]), F.lit(0))).cast("bigint")
        return F.struct(parts.alias("parts"), running(F.transform(parts, length), lambda a, b: a + b).alias("ends"))

    # One-element arrays bind what they hold once for all the look-ups in it.
    spans = F.transform(F.transform(F.array(parts), with_ends), placed)[0]
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(SPANS))


def scan_new_blobs(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for every (blob, rule version) of ``versions.text`` that ``ledger`` lacks."""
    text = F.coalesce(F.col("text"), F.lit(""))
    blobs = versions.select(blob_id(F.col("text")).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    if ledger is None:
        blobs = blobs.withColumn("seen", F.array().cast("array<string>"))
    else:
        seen = ledger.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
    scans = [
        F.when(
            ~F.array_contains("seen", rule.version),
            F.struct(F.lit(rule.version).alias("rule"), _spans(F.col("text"), rule, rank).alias("spans")),
        )
        for rank, rule in enumerate(rules)
    ]
    scanned = blobs.select("blob", F.explode(F.array_compact(F.array(*scans))).alias("scan"))
    return scanned.select("blob", "scan.rule", "scan.spans")


def blob_findings(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row for each blob with secrets under the given rules: its spans by start, then rule order."""
    current = ledger.where(F.col("rule").isin([rule.version for rule in rules]) & (F.size("spans") > 0))
    # Equal spans are neighbours once sorted; array_distinct would compare all structs with each other.
    once = lambda spans: F.filter(spans, lambda span, i: (i == 0) | (span != F.get(spans, i - 1)))
    found = F.array_sort(F.flatten(F.collect_list("spans")))
    return current.groupBy("blob").agg(found.alias("spans")).select("blob", F.transform(F.array("spans"), once)[0].alias("spans"))


def redact_secrets(documents: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with the secrets the ledger knows blotted out of ``text``; all else as it was."""
    rows = documents.select(F.struct("*").alias("document"), blob_id(F.col("text")).alias("blob"))
    joined = join_hot_keys(rows, blob_findings(ledger, rules), "blob", "left")
    text = F.col("document.text")
    clean = F.when(F.col("spans").isNull(), text).otherwise(replace_spans(text, F.col("spans"), mark))
    return joined.select(
        *[clean.alias(c) if c == "text" else F.col("document").getField(c).alias(c) for c in documents.columns]
    )


def scan_into_ledger(versions: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger in ``folder`` lacks, append it there and return the whole ledger."""
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(folder)
    known = spark.read.schema(LEDGER).parquet(folder)
    known = None if known.isEmpty() else known
    scan_new_blobs(versions, known, rules).write.mode("append").parquet(folder)
    return spark.read.schema(LEDGER).parquet(folder)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and spans of the secrets in every document, through a new ledger."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    ledger = scan_into_ledger(documents, scratch_path(spark, "secret-ledger"))
    paths = documents.select("doc_id", blob_id(F.col("text")).alias("blob"))
    found = join_hot_keys(paths, blob_findings(ledger), "blob", "left")
    spans = F.coalesce("spans", F.array().cast(SPANS))
    listed = F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [counted(kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
