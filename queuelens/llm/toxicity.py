"""Toxicity scores from non-negative positive-unlabelled learning.

Only texts confirmed as toxic teach the classifier what toxic is; all other
training texts count as unlabelled, toxic ones among them.  With the share of
toxic texts (the class prior), the risk on the unseen negatives is the
unlabelled risk less the prior's part of the positive one.  That difference
can't be negative; where a step would push it below zero, the step is turned
round instead (Kiryo et al., 2017), which keeps the model from learning the
sample by heart.

The features are words and word beginnings of five to eight bytes, by how
densely they occur in a text, so that long texts aren't toxic by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.llm import tokens

BITS = 20
BEGINNINGS = (5, 6, 7, 8)
#: How many standard errors apart a feature's means must lie for the model to use it.
LEAST_CONTRAST = 5.0
NOT_LETTER = np.ones(256, bool)
NOT_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False


def _features(column: pa.Array, chosen: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice: number of rows, then row, feature and density of what occurs.

    ``chosen`` tells for each feature whether it is of interest; all are by default.
    """
    for _, data, borders in tokens.text_slices(column):
        start, end, row = tokens.word_spans(data, borders, NOT_LETTER)
        prefix, n = tokens.prefix_hash(data), len(borders) - 1
        hashes, rows = [tokens.span_hash(prefix, start, end)], [row]
        for length in BEGINNINGS:
            long = end - start > length
            hashes.append(tokens.span_hash(prefix, start[long], start[long] + length))
            rows.append(row[long])
        feature, at = (np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(rows)
        if chosen is not None:
            feature, at = feature[chosen[feature]], at[chosen[feature]]
        found, count = np.unique(at << BITS | feature, return_counts=True)
        at = found >> BITS
        words = np.bincount(row, minlength=n)
        yield n, at, found & (1 << BITS) - 1, np.log1p(1000 * count / np.maximum(words[at], 50))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """A linear model over the chosen features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str = "text") -> Column:
        """Column of scores from 0 to 1 for a text column; null text scores as empty."""
        features, weights, bias = self.features, self.weights, self.bias

        @F.arrow_udf("double")
        def scores(column: pa.Array) -> pa.Array:
            table, chosen = np.zeros(1 << BITS), np.zeros(1 << BITS, bool)
            table[features], chosen[features] = weights, True
            parts = [np.bincount(at, table[feature] * density, n) for n, at, feature, density in _features(column, chosen)]
            return pa.array(_sigmoid(np.concatenate([*parts, np.zeros(0)]) + bias))

        return scores(F.col(text))


def learn(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk of a logistic model (Adam, full batch)."""
    n = positive.shape[1]
    w, mean, square = np.zeros(n + 1), np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, steps + 1):
        p, u = _sigmoid(positive @ w[:n] + w[n]), _sigmoid(unlabelled @ w[:n] + w[n])
        negative_risk = prior * np.log(1 - p + 1e-9).mean() - np.log(1 - u + 1e-9).mean()
        sign = 1 if negative_risk >= 0 else -1
        on_p = (prior * (p - 1) - sign * prior * p) / len(p)
        on_u = sign * u / len(u)
        slope = np.r_[on_p @ positive + on_u @ unlabelled, on_p.sum() + on_u.sum()]
        slope[:n] += decay * w[:n]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.05 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w[:n], float(w[n])


def fit(
    docs: DataFrame, labels: DataFrame, positives: int = 3000, unlabelled: int = 6000, n_features: int = 512
) -> ToxicityModel:
    """Train on at most ``positives`` toxic and ``unlabelled`` other texts.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``toxic`` (1: confirmed).  Both hold what may be learned from, and nothing
    else is read.  The samples are drawn by a hash of doc_id, so reruns agree.
    The class prior is the toxic share of ``labels``.  Without a toxic text
    every score is 0.
    """
    docs, labels = docs.select("doc_id", "text"), labels.select("doc_id", "toxic").where("doc_id is not null")
    prior = labels.agg(F.avg((F.coalesce("toxic", F.lit(0)) == 1).cast("double"))).first()[0] or 0.0
    order = F.xxhash64("doc_id")
    wanted = labels.where("toxic = 1").select("doc_id", F.lit(True).alias("positive")).orderBy(order, "doc_id").limit(positives)
    others = docs.where("doc_id is not null").select("doc_id", F.lit(False).alias("positive")).orderBy(order, "doc_id").limit(unlabelled)
    # At most positives + unlabelled rows of two small columns.
    sample = docs.join(F.broadcast(wanted.union(others)), "doc_id").select("positive", "text")
    rows = sample.mapInArrow(_sampled, "positive boolean, feature array<int>, density array<float>").toArrow().combine_chunks()
    positive = rows["positive"].to_numpy(zero_copy_only=False).astype(bool)
    if not positive.any() or positive.all():
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -30.0)
    row = np.repeat(np.arange(len(positive)), [len(x) for x in rows["feature"]])
    feature = np.concatenate([x.values.to_numpy() for x in rows["feature"]])
    density = np.concatenate([x.values.to_numpy() for x in rows["density"]])

    def moments(of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        use = of[row]
        return tuple(np.bincount(feature[use], density[use] ** k, 1 << BITS) / of.sum() for k in (1, 2))

    (p1, _), (u1, u2) = moments(positive), moments(~positive)
    # In standard errors of the positive mean; the floor keeps features that a text or two have from standing out.
    n = positive.sum()
    contrast = np.abs(p1 - u1) / np.sqrt((np.maximum(u2 - u1**2, 0) + 1 / n) / n)
    best = np.argsort(-contrast, kind="stable")[:n_features]
    best = np.sort(best[contrast[best] > LEAST_CONTRAST])
    place = np.full(1 << BITS, -1)
    place[best] = np.arange(len(best))
    use = place[feature] >= 0
    matrix = np.zeros((len(positive), len(best)), np.float32)
    matrix[row[use], place[feature[use]]] = density[use]
    weights, bias = learn(matrix[positive], matrix[~positive], prior)
    return ToxicityModel(best, weights, bias)


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for n, at, feature, density in _features(batch.column("text")):
            first = pa.array(np.searchsorted(at, np.arange(n + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(first, pa.array(x)) for x in (feature.astype(np.int32), density.astype(np.float32))]
            yield pa.RecordBatch.from_arrays([batch.column("positive").slice(done, n), *lists], names=["positive", "feature", "density"])
            done += n


def holdout(doc_id: Column, parts: int = 3, part: int = 1) -> Column:
    """Whether a document belongs to the part kept from training, by the CRC of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, cut: float = 0.7) -> DataFrame:
    """Score every text with a model trained on the documents that aren't held out.

    Returns one row per input row: ``doc_id``, ``held_out``, ``score`` (0 to 1)
    and ``predicted`` (1 from ``cut``).  Null and empty text gets the score of
    a text without telling words; a row without doc_id isn't held out, but can't be
    labelled either.
    """
    docs = docs.select("doc_id", "text")
    train = ~holdout(F.col("doc_id"))
    score = fit(docs.where(train), labels.where(train)).score()
    scored = docs.select("doc_id", holdout(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= cut).cast("int"))
