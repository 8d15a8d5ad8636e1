"""Quality of a text from its lines, by a linear-chain conditional random field.

Every line with a character other than white space is good or bad. The
evidence is how often each pair of character kinds (letter, capital, digit,
each punctuation mark) occurs in it, how many of its words are distinct or
repeat the word before, and how long it is; the lines before and after it give evidence of their own.
Transition weights tie neighbouring labels together. Forward and backward sums
give each line's chance to be good, and their mean, weighted by line length, is
the document's score.

The field is fitted on a bounded sample: ``per_class`` labelled documents of
each class, none over ``max_chars`` characters. Their lines inherit the label,
and the classes weigh as much as they do among all labelled documents. A text
that is NULL or blank gets the share of good documents. Without both labels to
learn from, every text gets that share, or 0.5 if there is no label at all.
Rows that repeat a text get the same score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.llm.learning import labelled_sample
from pedalgrid.llm.text_arrays import U64, mix, runs, utf8, word_hashes

_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
LETTER, CAPITAL, DIGIT, SPACE, BREAK = range(5)
KINDS = 5 + len(_MARKS)
_KIND = np.full(256, LETTER)
_KIND[:33] = SPACE
_KIND[127] = SPACE
_KIND[10] = BREAK
_KIND[48:58] = DIGIT
_KIND[65:91] = CAPITAL
_KIND[_MARKS] = np.arange(5, KINDS)
PAIRS = KINDS * KINDS
# Line features beside the pairs: one, the shares of distinct words and of words that repeat the one before, and
# the number of words.
EXTRAS = 4


class TextLines:
    """The filled lines of a few texts, in order, with their features."""

    def __init__(self, texts: pa.Array):
        raw, offsets = utf8(texts)
        breaks = np.flatnonzero(raw == 10)
        start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
        end = np.sort(np.concatenate([offsets[1:], breaks]))
        black = np.concatenate([[0], np.cumsum(raw > 32)])
        filled = black[end] > black[start]
        # Each line with its line feed; the words of all lines are hashed at once.
        whole = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(np.append(start, len(raw))), pa.py_buffer(raw))
        words, bounds = word_hashes(whole)
        count = np.diff(bounds)
        line = np.repeat(np.arange(len(start)), count)
        distinct = np.unique(mix(words + mix(line.view(U64))), return_index=True)[1]
        different = np.bincount(line[distinct], minlength=len(start))
        stutters = np.bincount(line[1:][(words[1:] == words[:-1]) & (line[1:] == line[:-1])], minlength=len(start))
        self.extras = np.stack([
            np.ones(len(start)), different / np.maximum(count, 1), stutters / np.maximum(count, 1), np.log1p(count) / 5,
        ], axis=1)[filled]
        self.start, self.end = start[filled], end[filled]
        self.size = self.end - self.start
        row = np.searchsorted(offsets, self.start, side="right") - 1
        self.counts = np.bincount(row, minlength=len(texts))
        kind = _KIND[raw]
        after = np.append(kind[1:], BREAK)
        after[self.end - 1] = BREAK
        self.pairs = kind * KINDS + after

    def weigh(self, weights: np.ndarray) -> np.ndarray:
        """Features times ``weights`` (PAIRS + EXTRAS, columns), per line."""
        sums = np.zeros((len(self.pairs) + 1, weights.shape[1]))
        np.cumsum(weights[self.pairs], axis=0, out=sums[1:])
        return (sums[self.end] - sums[self.start]) / self.size[:, None] + self.extras @ weights[PAIRS:]

    def table(self) -> np.ndarray:
        """The features themselves, one row per line."""
        line = np.repeat(np.arange(len(self.size)), self.size)
        at = np.arange(len(line)) - np.repeat(np.cumsum(self.size) - self.size, self.size) + self.start[line]
        found = np.bincount(line * PAIRS + self.pairs[at], minlength=len(self.size) * PAIRS)
        return np.hstack([found.reshape(-1, PAIRS) / self.size[:, None], self.extras]).astype(np.float32)


class Chains:
    """Consecutive lines of documents, walked side by side from either end."""

    def __init__(self, counts: np.ndarray):
        self.total = int(counts.sum())
        begin = np.cumsum(counts) - counts
        order = np.argsort(-counts, kind="stable")
        going = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)))
        #: The lines at each position, longest documents first.
        self.steps = [begin[order[:n]] + i for i, n in enumerate(going)]
        self.first, self.last = np.zeros((2, self.total + 1), dtype=bool)
        self.first[begin[counts > 0]] = True
        self.last[(begin + counts - 1)[counts > 0]] = True
        self.first, self.last = self.first[:-1], self.last[:-1]

    def evidence(self, parts: np.ndarray) -> np.ndarray:
        """Own evidence of each line (column 0), the line before's (1) and the line after's (2)."""
        sums = parts[:, 0].copy()
        sums[1:] += np.where(self.first[1:], 0, parts[:-1, 1])
        sums[:-1] += np.where(self.last[:-1], 0, parts[1:, 2])
        return sums

    def spread(self, error: np.ndarray) -> np.ndarray:
        """The transpose of ``evidence``."""
        parts = np.zeros((self.total, 3))
        parts[:, 0] = error
        parts[:-1, 1] = np.where(self.first[1:], 0, error[1:])
        parts[1:, 2] = np.where(self.last[:-1], 0, error[:-1])
        return parts

    def marginals(self, evidence: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(chance that each line is good, chances of each pair of labels with the line before)."""
        own = np.ones((self.total, 2))
        own[:, 1] = np.exp(np.clip(evidence, -30, 30))
        link = np.exp(links)
        forward, backward = np.ones((2, self.total, 2))
        for i, at in enumerate(self.steps):
            reached = own[at] * (forward[at - 1] @ link if i else 1)
            forward[at] = reached / reached.sum(axis=1, keepdims=True)
        for at in reversed(self.steps[1:]):
            came = (own[at] * backward[at]) @ link.T
            backward[at - 1] = came / came.sum(axis=1, keepdims=True)
        both = forward * backward
        later = np.flatnonzero(~self.first)
        pairs = forward[later - 1][:, :, None] * link * (own[later] * backward[later])[:, None, :]
        return both[:, 1] / both.sum(axis=1), pairs / pairs.sum(axis=(1, 2), keepdims=True)


def fit_field(x: np.ndarray, counts: np.ndarray, good: np.ndarray, weigh: np.ndarray, steps: int = 300,
              rate: float = 0.3, decay: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """(weights, links) of the likeliest field, by Adam.

    ``x`` has the features of all lines, ``counts`` the lines of each document,
    ``good`` its label and ``weigh`` its weight.
    """
    chains = Chains(counts)
    label, share = np.repeat(good, counts), np.repeat(weigh / np.maximum(counts, 1) / weigh.sum(), counts)
    later = np.flatnonzero(~chains.first)
    same = np.zeros((len(later), 2, 2))
    same[np.arange(len(later)), label[later], label[later]] = 1
    values = [np.zeros((x.shape[1], 3)), np.zeros((2, 2))]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        weights, links = values
        chance, pairs = chains.marginals(chains.evidence(x @ weights), links)
        slopes = [
            x.T @ chains.spread(share * (chance - label)) + decay * weights,
            (share[later, None, None] * (pairs - same)).sum(axis=0) + 1000 * decay * links,
        ]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope**2
            values[i] = values[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    return values[0], values[1]


@dataclass
class QualityModel:
    share: float  # of good documents
    weights: np.ndarray | None  # (PAIRS + EXTRAS, 3)
    links: np.ndarray | None

    def line_chances(self, texts: pa.Array) -> tuple[TextLines, np.ndarray]:
        """The filled lines of ``texts`` and each one's chance to be good."""
        lines = TextLines(texts)
        chains = Chains(lines.counts)
        return lines, chains.marginals(chains.evidence(lines.weigh(self.weights)), self.links)[0]

    def score(self, text: Column) -> Column:
        """Chance, from 0 to 1, that a whole text is good."""
        model = self
        if model.weights is None:
            return F.lit(model.share)

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            out = np.full(len(texts), model.share)
            for start, end in runs(texts):
                lines, chance = model.line_chances(texts.slice(start, end - start))
                row = np.repeat(np.arange(start, end), lines.counts)
                size = np.bincount(row, lines.size, len(texts))
                filled = size > 0
                out[filled] = np.bincount(row, lines.size * chance, len(texts))[filled] / size[filled]
            return pa.array(np.clip(out, 0, 1))

        return scored(text)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2000, max_chars: int = 50_000) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1)."""
    known = labels.filter("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    counted = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    share = counted.get(1, 0) / sum(counted.values()) if counted else 0.5
    chosen = F.broadcast(labelled_sample(known, "quality", per_class))
    sample = docs.select("doc_id", "text").filter(F.length("text") <= max_chars).join(chosen, "doc_id").select(
        "quality", "text").toArrow().sort_by([("quality", "ascending"), ("text", "ascending")])
    good = sample["quality"].to_numpy().astype(int)
    if not 0 < good.sum() < len(good):
        return QualityModel(share, None, None)
    x, counts = _features(sample["text"])
    used = np.flatnonzero(x.any(axis=0))
    weigh = np.where(good == 1, share / good.mean(), (1 - share) / (1 - good.mean()))
    weights = np.zeros((PAIRS + EXTRAS, 3))
    weights[used], links = fit_field(x[:, used], counts, good, weigh)
    return QualityModel(share, weights, links)


def _features(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(features of all lines, lines of each text)."""
    def tables() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        whole = texts.combine_chunks()
        for start, end in runs(whole):
            lines = TextLines(whole.slice(start, end - start))
            yield lines.table(), lines.counts
    x, counts = zip(*tables())
    return np.concatenate(x), np.concatenate(counts)
