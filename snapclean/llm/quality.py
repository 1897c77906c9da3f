"""Text quality scores from a naive-Bayes support vector machine.

A text is the set of its byte n-grams (1 to 3 bytes), as indicators. Each indicator is scaled by the
log ratio of how common it is in good and in poor texts, the scaled vectors get unit length, and a
linear hinge-loss model is fitted on them by dual coordinate descent. A logistic curve, fitted on
texts that the model has not seen, turns margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: N-grams fall into this many cells by hash.
CELLS = 1 << 18
#: Labelled texts that a model is fitted on at most; the choice is by a hash of the id.
FITTED_ON = 6000


def cells(text: bytes, seen: np.ndarray) -> np.ndarray:
    """Sorted cells of the text's n-grams. ``seen`` is an all-false array of ``CELLS``; it is left so."""
    at = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    seen[at] = True
    if len(at) > 1:
        pairs = (at[:-1] << 8) | at[1:]
        seen[256 + (pairs * np.uint32(2654435761) >> 15)] = True
        if len(at) > 2:
            triples = (pairs[:-1] << 8) | at[2:]
            seen[256 + (1 << 17) + (triples * np.uint32(2246822519) >> 15) % (CELLS - 256 - (1 << 17))] = True
    found = np.flatnonzero(seen).astype(np.int32)
    seen[found] = False
    return found


class Model(NamedTuple):
    weights: np.ndarray  # of the hinge-loss model, by cell, times the cell's log-count ratio
    ratios: np.ndarray  # log-count ratio by cell
    bias: float
    slope: float  # of the logistic curve over margins
    shift: float

    def score(self, found: np.ndarray) -> float:
        length = float(np.sqrt(np.square(self.ratios[found]).sum())) or 1.0
        margin = float(self.weights[found].sum()) / length + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def fit_hinge(rows: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, rounds: int = 15) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear L1-loss support vector machine by dual coordinate descent. The
    bias is the weight of a feature that every row has; rarer labels cost more."""
    weights, bias, duals = np.zeros(CELLS), 0.0, np.zeros(len(rows))
    norms = np.array([float(np.square(v).sum()) + 1.0 for v in values])
    limits = cost * len(rows) / (2 * np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum()))
    order = np.random.default_rng(7)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            gradient = labels[i] * (weights[rows[i]] @ values[i] + bias) - 1
            dual = min(max(duals[i] - gradient / norms[i], 0.0), limits[i])
            if dual != duals[i]:
                step = (dual - duals[i]) * labels[i]
                weights[rows[i]] += step * values[i]
                bias += step
                duals[i] = dual
    return weights, bias


def fit_logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through (margin, label), by Newton's method with a weak pull to (1, 0)."""
    x, pull = np.stack([margins, np.ones(len(margins))]), np.diag([0.1, 0.1])
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        slope = x @ (p - good) + pull @ (at - [1.0, 0.0])
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + pull, slope)
        at = at - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(at[0]), float(at[1])


def fit(rows: list[np.ndarray], good: np.ndarray) -> Model:
    """A model of cell sets and 0/1 labels. With one label only, or none, every text gets the share
    of label 1 as its score (a half if there are no labels)."""
    if len(np.unique(good)) < 2:
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(CELLS), np.zeros(CELLS), 0.0, 0.0, float(np.log(share / (1 - share))))

    def learn(rows: list[np.ndarray], good: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        counts = [np.bincount(np.concatenate([r for r, g in zip(rows, good, strict=True) if g == label]), minlength=CELLS) + 1.0 for label in (0, 1)]
        ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
        values = [ratios[r] / (np.sqrt(np.square(ratios[r]).sum()) or 1.0) for r in rows]
        weights, bias = fit_hinge(rows, values, np.where(good == 1, 1.0, -1.0))
        return weights * ratios, ratios, bias

    unseen = np.arange(len(rows)) % 4 == 0
    if len(set(good[~unseen])) == 2 and len(set(good[unseen])) == 2:
        weights, ratios, bias = learn([r for r, u in zip(rows, unseen, strict=True) if not u], good[~unseen])
        plain = Model(weights, ratios, bias, 1.0, 0.0)
        scores = np.clip([plain.score(r) for r, u in zip(rows, unseen, strict=True) if u], 1e-13, 1 - 1e-13)
        slope, shift = fit_logistic(np.log(scores / (1 - scores)), good[unseen])
    else:
        slope, shift = 1.0, 0.0
    return Model(*learn(rows, good), slope, shift)


def fit_model(documents: DataFrame, labels: DataFrame, label: str = "quality", learnable: Column | None = None, fitted_on: int = FITTED_ON) -> Model:
    """Fit on at most ``fitted_on`` documents that ``labels`` (``doc_id`` and ``label``, 0 or 1) marks
    and whose ``doc_id`` meets ``learnable``. Ids are chosen before any text is read; the texts'
    cell sets, about 6 kB each, are all that reaches the driver."""
    known = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("good")).filter(F.col("good").isin(0, 1) & F.col("doc_id").isNotNull())
    known = known if learnable is None else known.filter(learnable)
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fitted_on)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CELLS, dtype=bool)
        for batch in batches:
            sets = [cells((text or "").encode("utf-8"), seen).tobytes() for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sets, pa.binary())], names=["doc_id", "good", "cells"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    rows = sorted(texts.select("doc_id", "good", "text").mapInArrow(found, "doc_id long, good int, cells binary").collect(), key=lambda r: (hash(r[0]) % 1009, r[0], r[1], bytes(r[2])))
    return fit([np.frombuffer(bytes(r[2]), dtype=np.int32) for r in rows], np.array([r[1] for r in rows], dtype=np.int64))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``score`` (0 to 1, higher for better texts) and
    ``predicted`` (1 from a score of 0.5). A null text counts as empty and is scored like any other;
    repeated rows stay repeated; no rows give no rows. Only ``doc_id`` and ``text`` are read. One
    narrow stage; the model goes to the tasks once, with a size fixed by ``CELLS``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = shared.value, np.zeros(CELLS, dtype=bool)
        for batch in batches:
            scores = np.array([model.score(cells((text or "").encode("utf-8"), seen)) for text in batch.column(1).to_pylist()], dtype=np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scored, "doc_id long, score double, predicted int")


def keep_good(documents: DataFrame, model: Model) -> DataFrame:
    """The rows of ``documents`` that score at least 0.5, with all their columns."""
    shared, at = documents.sparkSession.sparkContext.broadcast(model), documents.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = shared.value, np.zeros(CELLS, dtype=bool)
        for batch in batches:
            good = [model.score(cells((text or "").encode("utf-8"), seen)) >= 0.5 for text in batch.column(at).to_pylist()]
            yield batch.filter(pa.array(good, pa.bool_()))

    return documents.mapInArrow(kept, documents.schema)
