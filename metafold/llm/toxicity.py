"""Toxicity scores: logistic regression trained by FTRL-proximal over hashed word features.

Features are single words, word pairs and pairs that skip one word.
Per-coordinate learning rates suit their uneven frequencies, and the L1 term
leaves most weights at exactly zero, so that the model is small to ship.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metafold.llm.sampling import about_per_class
from metafold.llm.text import mix, pieces, span_hashes, words

BITS = 20
PIECE_BYTES = 1 << 20


class ToxicityModel(NamedTuple):
    weights: np.ndarray  # float32, 2 ** BITS of them
    intercept: float


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For bounded pieces of the column: number of rows, the row of each feature, and the feature."""
    for piece in pieces(texts, PIECE_BYTES, lower=True):
        found = words(piece)
        h = span_hashes(piece.data, found.starts, found.ends)
        rows, values = [found.rows], [h]
        for gap, salt in ((1, 3), (2, 5)):
            same = found.rows[gap:] == found.rows[:-gap]
            rows.append(found.rows[gap:][same])
            values.append(mix(h[:-gap][same] * np.uint64(salt) + h[gap:][same]))
        yield piece.rows, np.concatenate(rows), (np.concatenate(values) >> np.uint64(64 - BITS)).astype(np.int64)


def feature_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for n, rows, values in features(batch.column("text")):
            pairs = np.unique((rows << BITS) | values)
            bounds = np.searchsorted(pairs, np.arange(n + 1) << BITS)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array((pairs & ((1 << BITS) - 1)).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(at, n), lists], ["label", "features"])
            at += n


def ftrl(examples: list[np.ndarray], labels: np.ndarray, epochs: int, alpha: float, beta: float, l1: float, l2: float) -> ToxicityModel:
    """FTRL-proximal over sparse 0/1 examples, in an order fixed by a seed."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    z0 = n0 = 0.0
    weigh = lambda z, n: np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at = examples[i]
            w = weigh(z[at], n[at])
            w0 = -z0 * alpha / (beta + n0**0.5)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + w0, -35, 35))) - labels[i]
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
            z0 += g - ((n0 + g * g) ** 0.5 - n0**0.5) / alpha * w0
            n0 += g * g
    return ToxicityModel(weigh(z, n).astype(np.float32), float(-z0 * alpha / (beta + n0**0.5)))


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    docs_per_class: int = 5000,
    epochs: int = 3,
    alpha: float = 2.0,
    beta: float = 1.0,
    l1: float = 3.0,
    l2: float = 0.0,
) -> ToxicityModel:
    """Learns from about ``docs_per_class`` documents labelled 1 and as many labelled 0.

    Rows with a null id, text or label are left out; an id labelled both ways
    counts as 1.  The intercept is set for the class shares among all labels.
    Without labelled documents the model scores every text 0.5.
    """
    marks = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    sample, counts = about_per_class(marks, "label", "id", docs_per_class, 2)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    # About docs_per_class rows of each class: small enough to broadcast at any input size.
    rows = texts.join(F.broadcast(sample), "id").select("text", "label").mapInArrow(feature_lists, "label int, features array<int>").toArrow().combine_chunks()
    y = rows.column("label").to_numpy().astype(float)
    lists = [x for chunk in rows.column("features").chunks for x in np.split(chunk.flatten().to_numpy(), (chunk.offsets.to_numpy() - chunk.offsets[0].as_py())[1:-1])]
    order = sorted(range(len(y)), key=lambda i: (y[i], len(lists[i]), lists[i].tobytes()))  # the same model whatever order the rows arrive in
    model = ftrl([lists[i] for i in order], y[order], epochs, alpha, beta, l1, l2)
    if len(set(counts)) < 2 or not 0 < y.sum() < len(y):
        return model
    shift = np.log(counts[1] / counts[0]) - np.log(y.sum() / (len(y) - y.sum()))
    return model._replace(intercept=model.intercept + float(shift))


def score_texts(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    total = np.full(len(texts), model.intercept)
    at = 0
    for n, rows, values in features(texts):
        heavy = np.flatnonzero(model.weights[values])
        pairs = np.unique((rows[heavy] << BITS) | values[heavy])
        total[at : at + n] += np.bincount(pairs >> BITS, model.weights[pairs & ((1 << BITS) - 1)], n)
        at += n
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out_col: str = "toxicity") -> DataFrame:
    """``docs`` with ``out_col``, the chance (0 to 1) that the whole text is toxic.

    Null and empty texts get the chance of a text without features.  Repeated
    texts get equal scores.  An existing column ``out_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def chance(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(shared.value, texts), pa.float64())

    return docs.withColumn(out_col, chance.asNondeterministic()(F.col(text_col)))  # run once, not for each use
