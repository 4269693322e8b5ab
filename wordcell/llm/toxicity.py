"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic texts count as labelled; all other texts are unlabelled and
may be toxic too. A logistic classifier over word presence minimises

    prior * R+(toxic) + max(0, R-(unlabelled) - prior * R-(toxic))

where ``prior`` is the share of toxic texts. The second term estimates the risk on
clean texts; when it turns negative the classifier has begun to memorise the
unlabelled texts, and the step goes the other way. The loss is the sigmoid's, which is
bounded, so a few high scores can't drive that estimate down.

Null and empty texts hold no words and get the score of a text without evidence.
Without any toxic example every text gets the (floored) prior.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcell.llm.text import plain_words
from wordcell.sources.warehouse import read_table

FEATURE_BITS = 20
THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each hashed word, and the score of a text that holds none of them."""

    weights: dict[int, float]
    bias: float


def _features(text: str | None) -> set[int]:
    return {crc32(word) & ((1 << FEATURE_BITS) - 1) for word in set(plain_words(text))}


def _hashed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [list(_features(text)) for text in batch.column("text").to_pylist()]
        yield pa.record_batch(
            [batch.column("toxic"), batch.column("unlabelled"), pa.array(words, pa.list_(pa.int32()))],
            ["toxic", "unlabelled", "words"],
        )


def _sample(ids: DataFrame, size: int) -> DataFrame:
    """A fixed pseudo-random choice of at most ``size`` ids."""
    return ids.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def _informative(toxic: np.ndarray, unlabelled: np.ndarray, n_toxic: int, n_unlabelled: int, most: int) -> np.ndarray:
    """Features whose document frequency differs by over five standard errors, strongest first."""
    pooled = (toxic + unlabelled) / (n_toxic + n_unlabelled)
    error = np.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_unlabelled)) + 1e-12
    z = np.abs(toxic / n_toxic - unlabelled / n_unlabelled) / error
    z[toxic + unlabelled < 10] = 0
    order = np.argsort(-z, kind="stable")[:most]
    return order[z[order] > 5]


def minimise_risk(
    toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05, decay: float = 1e-5
) -> np.ndarray:
    """Weights, the bias last, that minimise the non-negative risk estimate (Adam, full batch)."""
    toxic = np.hstack([toxic, np.ones((len(toxic), 1), toxic.dtype)])
    unlabelled = np.hstack([unlabelled, np.ones((len(unlabelled), 1), unlabelled.dtype)])
    weights = np.zeros(toxic.shape[1])
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        on_toxic, on_unlabelled = toxic @ weights, unlabelled @ weights
        p_toxic, p_unlabelled = 1 / (1 + np.exp(-on_toxic)), 1 / (1 + np.exp(-on_unlabelled))
        clean_risk = p_unlabelled.mean() - prior * p_toxic.mean()
        steep_toxic, steep_unlabelled = p_toxic * (1 - p_toxic), p_unlabelled * (1 - p_unlabelled)
        toxic_slope = prior * (steep_toxic @ toxic) / len(toxic)
        clean_slope = steep_unlabelled @ unlabelled / len(unlabelled) - toxic_slope
        slope = clean_slope - toxic_slope if clean_risk >= 0 else -clean_slope
        slope[:-1] += decay * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_toxic: int = 8_000,
    max_unlabelled: int = 16_000,
    max_features: int = 256,
) -> ToxicityModel:
    """Fit on at most ``max_toxic`` confirmed toxic documents and ``max_unlabelled``
    documents of any kind, a row of each. The class prior is the toxic share of all ``labels`` rows."""
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0]
    prior = min(max(prior or 0.0, 1e-3), 0.9)
    texts = documents.select("doc_id", "text")
    chosen = (
        _sample(labels.where("toxic = 1").select("doc_id").distinct(), max_toxic)
        .select("doc_id", F.lit(True).alias("toxic"), F.lit(False).alias("unlabelled"))
        .union(_sample(texts.select("doc_id").distinct(), max_unlabelled).select("doc_id", F.lit(False), F.lit(True)))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"), F.max("unlabelled").alias("unlabelled"))
    )
    # At most max_toxic + max_unlabelled ids, so the broadcast is bounded.
    examples = (
        texts.join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id", "toxic", "unlabelled")
        .agg(F.min("text").alias("text"))
        .select("text", "toxic", "unlabelled")
        .mapInArrow(_hashed_words, "toxic boolean, unlabelled boolean, words array<int>")
        .toArrow()
        .combine_chunks()
    )
    bias = float(np.log(prior / (1 - prior)))
    is_toxic = examples["toxic"].to_numpy().astype(bool)
    is_unlabelled = examples["unlabelled"].to_numpy().astype(bool)
    if not is_toxic.any() or not is_unlabelled.any():
        return ToxicityModel({}, bias)
    words = pa.concat_arrays(examples["words"].chunks)
    lengths = np.diff(words.offsets.to_numpy())
    row = np.repeat(np.arange(len(lengths)), lengths)
    feature = words.flatten().to_numpy()
    frequency = [np.bincount(feature[mask[row]], minlength=1 << FEATURE_BITS) for mask in (is_toxic, is_unlabelled)]
    kept = _informative(*frequency, is_toxic.sum(), is_unlabelled.sum(), max_features)
    column = np.full(1 << FEATURE_BITS, -1)
    column[kept] = np.arange(len(kept))
    used = column[feature] >= 0
    present = np.zeros((len(lengths), len(kept)), np.float32)
    present[row[used], column[feature[used]]] = 1
    weights = minimise_risk(present[is_toxic], present[is_unlabelled], prior)
    return ToxicityModel({int(f): float(w) for f, w in zip(kept, weights)}, float(weights[-1]))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability, 0 to 1, that a whole text is toxic."""
    weights, bias = model.weights, model.bias

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        logits = [bias + sum(weights.get(f, 0.0) for f in _features(text)) for text in texts.to_pylist()]
        return pa.array(1 / (1 + np.exp(-np.array(logits, float))), pa.float64())

    return score(text)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document. Labels of a fixed quarter of the documents are
    held out of training, so accuracy can be measured on them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    model = fit_toxicity(documents.where(~held_out), labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
