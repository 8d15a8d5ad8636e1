"""Ranked lexical search: documents with the highest term scores for given texts.

A document is a vector with one impact per term, and its score for an item is
the inner product with the item's term counts. Only terms of the items count,
so vectors stay short. They are ordered by length and cut into buckets:

1. an item skips a bucket whose longest vector can't reach the score that is
   already needed (Cauchy-Schwarz inequality);
2. inside, every term has a largest impact. Terms are taken from the strongest
   on; a document without any of those that are needed to reach that score is
   left out, and so is one whose rest of terms can't close the gap;
3. the scores of the documents left are summed exactly, in integers.

The needed score is the k-th best of a first round over one bucket of each
task, and rises within a task. No document that could enter the list is lost.

``items`` are searched in blocks of bounded size, each against all documents.
Terms are runs of letters and digits, with A-Z in lower case; every character
beyond ASCII is part of a term. NULL texts and texts without a term match
nothing. Every row of ``docs`` is a document of its own, also when it repeats
another; of equal scores the smaller ``doc_id`` comes first, and a NULL last.
Rows that repeat an item and its text are one item.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.llm.text_arrays import NOT_ALNUM, runs, word_hashes
from pedalgrid.session import materialize

# Items searched in one pass over the documents, and bytes of their texts.
BLOCK_ITEMS = 1000
BLOCK_BYTES = 1 << 24
# Documents in a bucket, and bytes of their vectors.
BUCKET_ROWS = 4096
BUCKET_BYTES = 1 << 24
VECTOR = "doc_id bigint, n bigint, at binary, tf binary"
RANKED = "item bigint, doc_id bigint, score bigint"


class Items:
    """Term counts of a block of items over their own vocabulary."""

    def __init__(self, texts: list[str]):
        words, bounds = word_hashes(pa.array(texts, pa.large_string()), NOT_ALNUM)
        self.vocabulary, place = np.unique(words, return_inverse=True)
        self.terms = [np.unique(place[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]


def _vectors(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number of terms, and places and counts of those in the vocabulary, of every document that has a term."""
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in runs(batch.column("text")):
                part = batch.slice(start, end - start)
                words, bounds = word_hashes(part.column("text"), NOT_ALNUM)
                place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                row = np.repeat(np.arange(len(part)), np.diff(bounds))
                known = vocabulary[place] == words
                found, counts = np.unique(row[known] * len(vocabulary) + place[known], return_counts=True)
                cuts = np.searchsorted(found, np.arange(len(part) + 1) * len(vocabulary))
                at, tf = (found % len(vocabulary)).astype(np.int32), counts.astype(np.int32)
                some = np.flatnonzero(np.diff(bounds))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(some)), pa.array(np.diff(bounds)[some]),
                    *(pa.array([v[cuts[i]:cuts[i + 1]].tobytes() for i in some], pa.binary()) for v in (at, tf)),
                ], ["doc_id", "n", "at", "tf"])
    return mapped


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(values, bounds) of a column of integer arrays."""
    values = [np.frombuffer(v, np.int32) for v in column.to_pylist()]
    return np.concatenate([np.zeros(0, np.int32), *values]).astype(np.int64), np.cumsum([0, *map(len, values)])


def _totals(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(at, n): the documents that hold each term; -1 counts the documents and -2 their terms."""
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, terms = np.zeros(size, dtype=np.int64), 0, 0
        for batch in batches:
            holding += np.bincount(_joined(batch.column("at"))[0], minlength=size)
            documents += len(batch)
            terms += int(batch.column("n").to_numpy().sum())
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, -2, *at], pa.int64()), pa.array([documents, terms, *holding[at]], pa.int64())], ["at", "n"])
    return mapped


class Impacts:
    """Weights of the terms and the length norm of a document, from totals over all documents."""

    def __init__(self, documents: int, terms: int, holding: np.ndarray):
        self.documents, self.terms = documents, terms
        self.weights = np.array(
            [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding], dtype=np.int64)

    def of(self, n: np.ndarray, bounds: np.ndarray, at: np.ndarray, tf: np.ndarray) -> np.ndarray:
        m = np.repeat(25 + 75 * n * self.documents // self.terms, np.diff(bounds))
        return self.weights[at] * (1_000_000_000 * tf // (1000 * tf + 8 * m))


class Bucket:
    """Impact vectors of about the same length, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, impacts: Impacts):
        self.doc_id = batch.column("doc_id")
        self.order = np.array(self.doc_id.fill_null(np.iinfo(np.int64).max))
        self.at, self.bounds = _joined(batch.column("at"))
        self.impact = impacts.of(batch.column("n").to_numpy(), self.bounds, self.at, _joined(batch.column("tf"))[0])
        size = np.diff(self.bounds)
        self.length = np.sqrt(np.bincount(np.repeat(np.arange(len(size)), size), self.impact.astype(float) ** 2, len(size)))
        by_term = np.argsort(self.at, kind="stable")
        self.row, self.by_term = np.repeat(np.arange(len(size)), size)[by_term], self.impact[by_term]
        self.cuts = np.searchsorted(self.at[by_term], np.arange(len(impacts.weights) + 1))
        self.most = np.zeros(len(impacts.weights), dtype=np.int64)
        np.maximum.at(self.most, self.at, self.impact)

    def candidates(self, terms: np.ndarray, counts: np.ndarray, needed: int) -> np.ndarray:
        """Rows that may score at least ``needed``."""
        if np.linalg.norm(counts) * self.length.max(initial=0) * (1 + 1e-9) < needed:
            return np.zeros(0, dtype=np.int64)
        most = counts * self.most[terms]
        order = np.argsort(-most, kind="stable")
        terms, counts, most = terms[order], counts[order], most[order]
        # What the terms from each one on can add at most; those past ``strong`` don't reach the score alone.
        rest = np.append(np.cumsum(most[::-1])[::-1], 0)
        strong = int(np.count_nonzero(rest[:-1] >= max(needed, 1)))
        sums, met = np.zeros(len(self.length), dtype=np.int64), np.zeros(len(self.length), dtype=bool)
        for t, c in zip(terms[:strong].tolist(), counts[:strong].tolist()):
            rows = self.row[self.cuts[t]:self.cuts[t + 1]]
            sums[rows] += c * self.by_term[self.cuts[t]:self.cuts[t + 1]]
            met[rows] = True
        remainder = np.minimum(rest[strong], np.linalg.norm(counts[strong:]) * self.length * (1 + 1e-9))
        return np.flatnonzero(met & (sums + remainder >= needed))

    def scores(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Exact scores of ``rows``; ``counts`` is the item over the whole vocabulary."""
        size = self.bounds[rows + 1] - self.bounds[rows]
        ends = np.cumsum(size)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.bounds[rows] - (ends - size), size)
        sums = np.append(0, np.cumsum(counts[self.at[at]] * self.impact[at]))
        return sums[ends] - sums[ends - size]


def _search(items: Items, impacts: Impacts, k: int, needed: np.ndarray, first_only: bool):
    """(item, doc_id, score): the ``k`` best documents of a task, or of its first bucket, for each item."""
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor = needed.copy()
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items.terms]
        wanted = np.zeros(len(impacts.weights), dtype=np.int64)
        for bucket in (Bucket(part, impacts) for batch in batches for part in _buckets(batch)):
            for item, (terms, counts) in enumerate(items.terms):
                rows = bucket.candidates(terms, counts, floor[item])
                if not len(rows):
                    continue
                wanted[terms] = counts
                score = np.concatenate([best[item][0], bucket.scores(rows, wanted)])
                doc_id = np.concatenate([best[item][1], bucket.order[rows]])
                wanted[terms] = 0
                top = np.lexsort((doc_id, -score))[:k]
                top = top[score[top] > 0]
                best[item] = score[top], doc_id[top]
                if len(top) == k:
                    floor[item] = max(floor[item], score[top[-1]])
            if first_only:
                break
        item = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
        score, doc_id = (np.concatenate([np.zeros(0, np.int64), *v]) for v in zip(*best))
        missing = doc_id == np.iinfo(np.int64).max
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(doc_id, mask=missing), pa.array(score)], ["item", "doc_id", "score"])
    return mapped


def _buckets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    size = np.cumsum([0, *(len(v) for v in batch.column("at").to_pylist())])
    start = 0
    while start < len(batch):
        end = int(np.searchsorted(size, size[start] + BUCKET_BYTES, side="right")) - 1
        end = min(len(batch), start + BUCKET_ROWS, max(end, start + 1))
        yield batch.slice(start, end - start)
        start = end


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _search_block(docs: DataFrame, texts: list[str], k: int) -> DataFrame:
    """(item, doc_id, score, rank) of a few items, numbered as in ``texts``."""
    items = Items(texts)
    size = len(items.vocabulary)
    vectors = materialize(docs.mapInArrow(_vectors(items.vocabulary), VECTOR), "vectors")
    totals = {r["at"]: r["n"] for r in vectors.mapInArrow(_totals(size), "at bigint, n bigint").groupBy("at").agg(
        F.sum("n").alias("n")).collect()}
    documents, terms = totals.get(-1, 0), totals.get(-2, 0)
    impacts = Impacts(documents, max(terms, 1), np.array([totals.get(i, 0) for i in range(size)]))

    @F.arrow_udf("double")
    def length(n: pa.Array, at: pa.Array, tf: pa.Array) -> pa.Array:
        return pa.array(Bucket(pa.record_batch([n, n, at, tf], ["doc_id", "n", "at", "tf"]), impacts).length)

    # Vectors of equal length, such as those of copies, are dealt by document.
    measured = vectors.filter(F.length("at") > 0).withColumn("length", length("n", "at", "tf"))
    ordered = materialize(measured.repartitionByRange(F.desc("length"), F.xxhash64("doc_id")).sortWithinPartitions(
        F.desc("length")), "ordered")
    search = lambda needed, first: _ranked(ordered.mapInArrow(_search(items, impacts, k, needed, first), RANKED), k)
    needed = np.zeros(len(texts), dtype=np.int64)
    for r in search(needed, True).filter(F.col("rank") == k).collect():
        needed[r["item"]] = r["score"]
    return search(needed, False)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best of ``docs`` (doc_id, text) for ``items`` (item_id, text)."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    wanted = materialize(items.select("item_id", "text").filter("text IS NOT NULL").distinct().withColumn(
        "_item", F.monotonically_increasing_id()), "items")
    # An item over BLOCK_BYTES is a block of its own.
    size = wanted.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(size[0] // BLOCK_ITEMS, size[1] // BLOCK_BYTES) + 1
    found = docs.sparkSession.createDataFrame([], "_item bigint, rank int, doc_id bigint, score bigint")
    for block in range(blocks):
        rows = wanted.filter(F.pmod(F.xxhash64("_item"), F.lit(blocks)) == block).select("_item", "text").toArrow()
        if len(rows) and len(Items(rows["text"].to_pylist()).vocabulary):
            numbers = docs.sparkSession.createDataFrame(
                list(enumerate(rows["_item"].to_pylist())), "item bigint, _item bigint")
            best = _search_block(docs, rows["text"].to_pylist(), k).join(F.broadcast(numbers), "item")
            found = found.unionByName(materialize(best.select("_item", "rank", "doc_id", "score"), "ranked"))
    return wanted.join(found, "_item").select("item_id", "rank", "doc_id", "score")
