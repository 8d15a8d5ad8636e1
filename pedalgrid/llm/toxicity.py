"""Toxicity of a text by a factorization machine over hashed terms.

A document's terms are its words and their first four and five bytes, so
inflected forms share evidence. Each kept term has a weight and a short vector;
two terms that occur together add the product of their vectors, which learns
what neither term says alone, such as an insult beside the name of a group.

The model is fitted on a bounded sample (``per_class`` labelled documents of
each class). It keeps the terms whose presence differs most between the
classes; the others say nothing, so a long text isn't diluted. NULL and empty
texts have no terms and get the base score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.llm.learning import labelled_sample
from pedalgrid.llm.text_arrays import NOT_ALNUM, U64, runs, word_hashes

FEATURES = 1 << 18
KEPT_TERMS = 1024
FACTORS = 8
PREFIXES = (None, 4, 5)


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, term) for every occurrence of a hashed term."""
    rows, found = [], []
    for i, prefix in enumerate(PREFIXES):
        hashed, bounds = word_hashes(texts, NOT_ALNUM, prefix)
        found.append(((hashed + U64(i)) * U64(0x9E3779B97F4A7C15)) >> U64(46))
        rows.append(np.repeat(np.arange(len(texts)), np.diff(bounds)))
    return np.concatenate(rows), np.concatenate(found).astype(np.int64)


def present(rows: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, term) once for every term that a row holds, in order."""
    return np.divmod(np.unique(rows * FEATURES + found), FEATURES)


@dataclass
class ToxicityModel:
    base: float
    weights: np.ndarray  # per feature
    vectors: np.ndarray  # (features, FACTORS)

    def score(self, text: Column) -> Column:
        """Chance, from 0 to 1, that a whole text is toxic."""
        kept = np.flatnonzero(self.weights)
        small = (self.base, kept, self.weights[kept], self.vectors[kept])

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            base, kept, weights, vectors = small
            place = np.full(FEATURES, -1)
            place[kept] = np.arange(len(kept))
            raw = np.full(len(texts), base)
            for start, end in runs(texts):
                rows, found = terms(texts.slice(start, end - start))
                known = place[found] >= 0
                rows, found = present(rows[known], found[known])
                at = place[found]
                raw[start:end] += np.bincount(rows, weights[at], end - start)
                for f in range(vectors.shape[1]):
                    v = vectors[at, f]
                    raw[start:end] += 0.5 * (
                        np.bincount(rows, v, end - start) ** 2 - np.bincount(rows, v * v, end - start))
            return pa.array(1 / (1 + np.exp(-np.clip(raw, -40, 40))))

        return scored(text)


def fit_machine(x: np.ndarray, y: np.ndarray, steps: int = 400, batch: int = 512, rate: float = 0.02,
                decay: float = 1e-3, seed: int = 3) -> tuple[float, np.ndarray, np.ndarray]:
    """(base, weights, vectors) for presence rows ``x`` and labels ``y``, by Adam.

    Both classes weigh the same, however rare one of them is.
    """
    draw = np.random.default_rng(seed)
    weigh = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    values = [np.zeros(1), np.zeros(x.shape[1]), draw.normal(0, 0.02, (x.shape[1], FACTORS))]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        at = draw.integers(0, len(x), batch)
        rows, (base, w, v) = x[at].astype(np.float64), values
        mixed = rows @ v
        raw = base + rows @ w + 0.5 * (mixed**2 - rows @ v**2).sum(axis=1)
        error = weigh[at] * (1 / (1 + np.exp(-np.clip(raw, -40, 40))) - y[at]) / batch
        slopes = [
            np.array([error.sum()]),
            rows.T @ error + decay * w,
            rows.T @ (error[:, None] * mixed) - (rows.T @ error)[:, None] * v + decay * v,
        ]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope**2
            values[i] = values[i] - rate * (first[i] / (1 - 0.9**step)) / (
                np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    return float(values[0][0]), values[1], values[2]


def _term_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        for start, end in runs(texts):
            rows, found = present(*terms(texts.slice(start, end - start)))
            cuts = np.searchsorted(rows, np.arange(1, end - start))
            sets = [s.astype(np.int32).tobytes() for s in np.split(found, cuts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic").slice(start, end - start), pa.array(sets, pa.binary())], ["toxic", "terms"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 5000) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1)."""
    known = labels.filter("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = F.broadcast(labelled_sample(known, "toxic", per_class))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text").mapInArrow(
        _term_sets, "toxic int, terms binary").toArrow().sort_by([("toxic", "ascending"), ("terms", "ascending")])
    y = sample["toxic"].to_numpy().astype(np.float64)
    sets = [np.frombuffer(t, np.int32) for t in sample["terms"].to_pylist()]
    weights, vectors = np.zeros(FEATURES), np.zeros((FEATURES, FACTORS))
    if not 0 < y.sum() < len(y):
        return ToxicityModel(-4.0 if not y.any() else 4.0, weights, vectors)
    toxic, clean = (
        np.bincount(np.concatenate([s for s, t in zip(sets, y) if t == c]), minlength=FEATURES) for c in (1, 0))
    n = np.array([y.sum(), len(y) - y.sum()])
    share = (toxic + clean + 1) / (n.sum() + 2)
    contrast = np.abs(toxic / n[0] - clean / n[1]) / np.sqrt(share * (1 - share))
    kept = np.sort(np.argsort(-contrast, kind="stable")[:KEPT_TERMS])
    x = np.zeros((len(sets), len(kept)), dtype=np.float32)
    for row, s in enumerate(sets):
        x[row, np.searchsorted(kept, np.intersect1d(s, kept))] = 1
    base, weights[kept], vectors[kept] = fit_machine(x, y)
    return ToxicityModel(base, weights, vectors)
