"""Log-probabilities of texts under a word-pair model, read off a weighted backoff automaton.

The automaton has a state for each word, the one just read. A pair seen in training is an arc
with its smoothed log-probability. For any other pair a failure arc leads from the state to the
root, at the cost of the mass left for unseen successors, and the root has an arc for every word.
One pass from left to right carries the state and adds up what the arcs weigh.

With c as training counts and p(w) = (c(w) + 1) / (N + V + 1), the smoothed estimate is

    p(w | v) = (c(v w) + k p(w)) / (c(v) + k),   k = (c(v) + 1) ** 0.7

where k stands in for the number of distinct successors, which grows like that with c(v).

No task needs the whole model. Texts are dealt into buckets of bounded size; each bucket asks for
the counts of its own words and pairs, which are summed over all buckets by slices of their
hashes, and then builds the part of the automaton that its texts can reach. Only counts travel
back, in the order of the question. Questions and answers together are as many rows as a shuffle
between the buckets has blocks.

Null, empty and blank texts consist of their end token. Repeated rows count each time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wordcell.llm.text import Numbering, ascii_lower_words
from wordcell.session import scratch_path
from wordcell.sources.warehouse import read_table

BUCKET_BYTES = 12_000_000
#: Words that one lane of a traversal reads; longer texts take several lanes.
LANE = 256
_END = b"\n"  # no word holds white space
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Grams:
    """The words and word pairs of a bucket's texts, the start of a text being the state after an end."""

    def __init__(self, texts: list[str | None]) -> None:
        numbering = Numbering()
        numbering.codes([_END])
        codes = [numbering.codes([_END, *ascii_lower_words(text), _END]) for text in texts]
        self.lengths = np.fromiter(map(len, codes), np.int64, len(codes)) - 1
        tokens = np.concatenate([*codes, np.empty(0, np.int32)])
        first = np.zeros(len(tokens), bool)
        first[np.cumsum(self.lengths + 1) - self.lengths - 1] = True
        self.words = tokens[~first]
        self.states = tokens[:-1][~first[1:]]
        self.n_words = len(numbering)
        pairs = self.states.astype(np.int64) * self.n_words + self.words
        self.pairs = np.unique(pairs)
        hashes = np.fromiter(map(xxh64_intdigest, numbering.items()), np.uint64, self.n_words)
        left, right = np.divmod(self.pairs, self.n_words)
        # The lowest bit tells words from pairs.
        word_keys = hashes & ~np.uint64(1)
        pair_keys = (hashes[left] * _LEFT + hashes[right] * _RIGHT) | np.uint64(1)
        self.keys = np.concatenate([word_keys, pair_keys])
        self.order = np.argsort(self.keys, kind="stable")

    def counts(self, learn: np.ndarray) -> np.ndarray:
        """Occurrences of every word and pair in the texts to learn from."""
        learnt = np.repeat(learn, self.lengths)
        words, states = self.words[learnt], self.states[learnt]
        seen, times = np.unique(states.astype(np.int64) * self.n_words + words, return_counts=True)
        pairs = np.zeros(len(self.pairs), np.int64)
        pairs[np.searchsorted(self.pairs, seen)] = times
        return np.concatenate([np.bincount(words, minlength=self.n_words), pairs])


@dataclass
class Automaton:
    """Arcs are sorted by state * n_words + word. All weights are log10 probabilities."""

    n_words: int
    arcs: np.ndarray
    arc_weights: np.ndarray
    failure_weights: np.ndarray
    root_weights: np.ndarray

    @classmethod
    def build(cls, n_words: int, pairs: np.ndarray, counts: np.ndarray, n_tokens: int, n_types: int) -> Automaton:
        words, seen = counts[:n_words], counts[n_words:] > 0
        root = (words + 1) / (n_tokens + n_types + 1)
        reserve = (words + 1.0) ** 0.7
        arcs = pairs[seen]
        state, word = np.divmod(arcs, n_words)
        weights = (counts[n_words:][seen] + reserve[state] * root[word]) / (words[state] + reserve[state])
        return cls(n_words, arcs, np.log10(weights), np.log10(reserve / (words + reserve)), np.log10(root))

    def traverse(self, states: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The log-probability of each text. All texts are read side by side, a word at a time; as a state
        is the last word, a long text can go on in a new lane from the state before it."""
        lanes = -(-lengths // LANE)
        text = np.repeat(np.arange(len(lengths)), lanes)
        number = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = (np.cumsum(lengths) - lengths)[text] + number * LANE
        left = np.minimum(lengths[text] - number * LANE, LANE)
        longest_first = np.argsort(-left, kind="stable")
        text, at, left = text[longest_first], at[longest_first], left[longest_first]
        total, state = np.zeros(len(text)), states[at].astype(np.int64)
        for step in range(int(left.max(initial=0))):
            active = int(np.searchsorted(-left, -step, "left"))
            word = words[at[:active] + step]
            arc = state[:active] * self.n_words + word
            found = np.minimum(np.searchsorted(self.arcs, arc), max(0, len(self.arcs) - 1))
            hit = self.arcs[found] == arc if len(self.arcs) else np.zeros(active, bool)
            total[:active] += self.failure_weights[state[:active]] * ~hit + self.root_weights[word] * ~hit
            total[:active][hit] += self.arc_weights[found[hit]]
            state[:active] = word
        return np.bincount(text, total, len(lengths))


def _questions(n_slices: int):
    def ask(texts: pa.Table) -> pa.Table:
        """For each slice of the hash range, the bucket's hashes there in order and their counts in it."""
        grams = Grams(texts["text"].to_pylist())
        counts = grams.counts(texts["learn"].to_numpy())[grams.order].astype(np.uint32)
        keys = grams.keys[grams.order]
        of = ((keys >> np.uint64(32)) * np.uint64(n_slices) >> np.uint64(32)).astype(np.int64)
        edges = np.searchsorted(of, np.arange(n_slices + 1))
        spans = [(s, a, b) for s, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
        return pa.table(
            {
                "bucket": pa.array([texts["bucket"][0].as_py()] * len(spans), pa.int32()),
                "slice": pa.array([s for s, _, _ in spans], pa.int32()),
                "keys": pa.array([keys[a:b].tobytes() for _, a, b in spans], pa.binary()),
                "counts": pa.array([counts[a:b].tobytes() for _, a, b in spans], pa.binary()),
            }
        )

    return ask


def _answers(questions: pa.Table) -> pa.Table:
    """The counts of each question's hashes, summed over all of a slice's questions."""
    keys = [np.frombuffer(k, np.uint64) for k in questions["keys"].to_pylist()]
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in questions["counts"].to_pylist()])
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(which, counts, len(distinct)).astype(np.int64)
    is_word = distinct & np.uint64(1) == 0
    answers = np.split(totals[which], np.cumsum([len(k) for k in keys])[:-1])
    once = [0] * (len(keys) - 1)
    return pa.table(
        {
            "bucket": questions["bucket"],
            "slice": questions["slice"],
            "totals": pa.array([a.tobytes() for a in answers], pa.binary()),
            "n_tokens": pa.array([int(totals[is_word].sum()), *once], pa.int64()),
            "n_types": pa.array([int((totals[is_word] > 0).sum()), *once], pa.int64()),
        }
    )


def _scores(n_tokens: int, n_types: int):
    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        grams = Grams(texts["text"].to_pylist())
        in_order = answers.sort_by("slice")["totals"].to_pylist()
        counts = np.empty(len(grams.keys), np.int64)
        counts[grams.order] = np.concatenate([np.frombuffer(t, np.int64) for t in in_order])
        automaton = Automaton.build(grams.n_words, grams.pairs, counts, n_tokens, n_types)
        starts = np.cumsum(grams.lengths) - grams.lengths
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "learn": texts["learn"],
                "n_tokens": pa.array(grams.lengths),
                "n_known": pa.array(np.add.reduceat((counts[grams.words] > 0).astype(np.int64), starts)),
                "base_score": pa.array(np.add.reduceat(automaton.root_weights[grams.words], starts)),
                "score": pa.array(automaton.traverse(grams.states, grams.words, grams.lengths)),
            }
        )

    return score


def score_texts(documents: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Score every row of ``documents (doc_id, text, learn)``, learning from those with ``learn``.

    Returns ``doc_id``, ``learn``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (all tokens by p(w) alone) and ``score``. A task's memory is some 20 times ``bucket_bytes``."""
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = size // bucket_bytes + 1
    bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_buckets)).cast("int")
    texts = documents.select(F.col("doc_id").cast("bigint"), "text", "learn", bucket.alias("bucket"))
    questions = texts.groupBy("bucket").applyInArrow(_questions(n_buckets), "bucket int, slice int, keys binary, counts binary")
    folder = scratch_path(spark, "ngram-counts")
    questions.groupBy("slice").applyInArrow(
        _answers, "bucket int, slice int, totals binary, n_tokens long, n_types long"
    ).write.parquet(folder)
    answers = spark.read.parquet(folder)
    n_tokens, n_types = answers.agg(F.sum("n_tokens"), F.sum("n_types")).first()
    scored = texts.groupBy("bucket").cogroup(answers.select("bucket", "slice", "totals").groupBy("bucket")).applyInArrow(
        _scores(n_tokens or 0, n_types or 0),
        "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.withColumn("train_tokens", F.lit(n_tokens or 0).cast("bigint"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; a fixed seventh of them is held out of training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    scored = score_texts(read_table(spark, root, "documents").select("doc_id", "text", (~held_out).alias("learn")))
    return scored.select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
