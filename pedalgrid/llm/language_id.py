"""Language of a text by sparse multinomial logistic regression.

Features are hashed character n-grams of one to three characters of the
lower-cased text, weighted by their share of the text and their inverse
document frequency. Frequencies come from every training document. The
weights are fitted on a bounded sample (``per_language`` documents each) by
follow-the-regularised-leader with elastic-net penalties, and one temperature,
fitted on a part of the sample kept for it, turns scores into probabilities.

A text that is NULL or has no letter gets ``und`` and score 0, and so does
every text when there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.llm.learning import labelled_sample

FEATURES = 1 << 16
RUN_CHARS = 1 << 18
UNKNOWN = "und"
_MIX = np.array([2654435761, 2246822519, 3266489917], dtype=np.uint32)
# Mean weights are around 1 / text length; this brings them near 1.
_SCALE = 50.0


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(features of shape (3, characters), where each text starts).

    Texts are set apart by two spaces, so no n-gram spans two of them.
    """
    lowered = [t.lower() + "  " for t in texts]
    starts = np.cumsum([0, *map(len, lowered[:-1])])
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    one = codes * _MIX[0]
    two = (one ^ (one >> 15)) + np.append(codes[1:], 32).astype(np.uint32) * _MIX[1]
    three = (two ^ (two >> 13)) + np.append(codes[2:], [32, 32]).astype(np.uint32) * _MIX[2]
    hashed = np.stack([one, two, three])
    return ((hashed ^ (hashed >> 15)) * _MIX[1]) >> 16, starts


def text_runs(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about RUN_CHARS characters; NULL counts as empty."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= RUN_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(feature, documents) over one partition; feature -1 counts the documents."""
    counts, documents = np.zeros(FEATURES, dtype=np.int64), 0
    for batch in batches:
        for texts in text_runs(batch.column(0)):
            found, starts = ngrams(texts)
            documents += len(texts)
            for a, b in zip(starts, [*starts[1:], found.shape[1]]):
                seen = np.zeros(FEATURES, dtype=bool)
                seen[found[:, a:b]] = True
                counts += seen
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(at, -1)), pa.array(np.append(counts[at], documents))], ["feature", "documents"])


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Smoothed inverse document frequency of every feature over all of ``texts``."""
    counted = texts.mapInArrow(_document_frequencies, "feature bigint, documents bigint")
    rows = counted.groupBy("feature").agg(F.sum("documents").alias("n")).collect()
    counts = np.zeros(FEATURES + 1)
    for r in rows:
        counts[r["feature"]] = r["n"]
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1


def weighted_features(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, _ = ngrams([text])
    at, counts = np.unique(found, return_counts=True)
    return at, counts / found.shape[1] * idf[at] * _SCALE


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 3,
    rate: float = 0.5, smooth: float = 1.0, l1: float = 0.02, l2: float = 0.1, seed: int = 5,
) -> np.ndarray:
    """Weights of shape (FEATURES, classes), zero where the evidence is weak."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((smooth + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = weights(z[at], n[at])
            error = softmax(x @ w)
            error[labels[i]] -= 1
            slope = x[:, None] * error
            grown = n[at] + slope**2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    return weights(z, n)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the true labels are likeliest."""
    tried = np.geomspace(0.05, 20, 120)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def has_letter(text: Column) -> Column:
    """False for NULL too."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (FEATURES, languages): regression weight times inverse frequency

    def predict(self, text: Column) -> Column:
        """Struct (lang, score) of each whole text."""
        languages, weights = self.languages, self.weights
        if not languages:
            return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))

        @F.arrow_udf("struct<lang: string, score: double>")
        def predicted(texts: pa.Array) -> pa.Array:
            best, score = [np.zeros(0, dtype=np.int64)], [np.zeros(0)]
            for run in text_runs(texts):
                found, starts = ngrams(run)
                total = sum(np.add.reduceat(weights[f], starts, axis=0, dtype=np.float64) for f in found)
                lengths = np.diff(np.append(starts, found.shape[1]))
                chance = softmax(total / lengths[:, None])
                best.append(chance.argmax(axis=1))
                score.append(chance.max(axis=1))
            named = pa.array(languages).take(pa.array(np.concatenate(best)))
            return pa.StructArray.from_arrays([named, pa.array(np.concatenate(score))], ["lang", "score"])

        unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
        return F.when(has_letter(text), predicted(text)).otherwise(unknown)


def fit_language_model(labelled: DataFrame, per_language: int = 700) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); rows without either are left out."""
    labelled = labelled.select("doc_id", "text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    idf = inverse_frequencies(labelled.select("text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [weighted_features(t.as_py(), idf) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("lang"),
                pa.array([r[0].astype(np.int32).tobytes() for r in rows], pa.binary()),
                pa.array([r[1].astype(np.float32).tobytes() for r in rows], pa.binary()),
            ], ["lang", "at", "x"])

    sample = labelled_sample(labelled, "lang", per_language).mapInArrow(
        features, "lang string, at binary, x binary").toArrow().sort_by([("lang", "ascending"), ("at", "ascending")])
    languages = sorted(set(sample["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), dtype=np.float32))
    labels = np.array([languages.index(v) for v in sample["lang"].to_pylist()])
    rows = [(np.frombuffer(a, np.int32), np.frombuffer(x, np.float32).astype(np.float64))
            for a, x in zip(sample["at"].to_pylist(), sample["x"].to_pylist())]
    calibration = np.arange(len(rows)) % 5 == 4
    fitted = fit_ftrl([r for r, c in zip(rows, calibration) if not c], labels[~calibration], len(languages))
    temperature = 1.0
    if calibration.any():
        kept = np.array([x @ fitted[at] for (at, x), c in zip(rows, calibration) if c])
        temperature = fit_temperature(kept, labels[calibration])
    return LanguageModel(languages, (fitted * idf[:, None] * _SCALE / temperature).astype(np.float32))
