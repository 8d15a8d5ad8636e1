"""Documents whose sets of word n-grams are nearly equal, joined to components.

N-grams are ordered by a hash, and this order is cut into fragments. Two sets
that are similar enough differ in at most ``d`` n-grams, so of ``d + 1``
fragments at least one is the same in both. A few more fragments are cut, so
that similar sets share several, and a set without so many shared ones is left
out. The others form clusters of candidates by the fragments they share. Within a cluster the n-grams are counted
fragment by fragment, the partial overlaps are summed per pair, and the exact
similarity decides; nothing similar is missed and nothing else is linked.

Equal sets, told by a 64-bit hash, are compared once. Large clusters
are compared in blocks, and each comparison returns at most one link per
document. A hot cluster costs time with the square of its size, in blocks of
bounded memory, but never a row per pair.

Words are runs of anything but ASCII white space, with A-Z in lower case. A
text with fewer than ``words`` words is one n-gram; without words, or NULL, it
is linked with nothing. Rows that repeat an identifier are one document; a row
without an identifier is linked with nothing and has no component.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalgrid.llm.components import connected_components, pair_blocks, place_in_clusters
from pedalgrid.llm.text_arrays import U64, mix, runs, word_hashes
from pedalgrid.session import broadcast_if_small, materialize

BAND = 1.25  # sizes of one band differ by at most this factor
BLOCK_NGRAMS = 1 << 20
FRAGMENT_NGRAMS = 4096


def ngram_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each whole text."""
    for start, end in runs(texts):
        hashed, bounds = word_hashes(texts.slice(start, end - start))
        rolled = np.zeros(max(len(hashed) - words + 1, 0), dtype=U64)
        for i in range(words):
            rolled = mix(rolled + hashed[i:i + len(rolled)] + U64(i + 1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= words:
                yield np.unique(rolled[a:b - words + 1])
            elif b > a:
                yield mix(np.array([a - b], dtype=np.int64).view(U64) + mix(hashed[a:b] * U64(31) + np.arange(b - a, dtype=U64)).sum())
            else:
                yield hashed[:0]


def band(size: int) -> int:
    return int(math.log(size) / math.log(BAND) + 1e-9)


def signatures(ngrams: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """(a hash per fragment, how many of them a partner has at least).

    Fragments are cut anew for each band of sizes that a partner may have.
    Empty ones are left out; a set with more of them than spare ones is marked.
    """
    n, out, needed = len(ngrams), [], []
    total = np.concatenate([np.zeros(1, dtype=U64), np.cumsum(mix(ngrams))])
    for b in range(band(n), band(max(n * 100 // percent, n)) + 1):
        largest = math.floor(BAND ** (b + 1) + 1e-6)
        apart = 2 * largest * (100 - percent) // (100 + percent)
        if apart == 0:
            continue  # only equal sets are similar
        spare = 2 + apart // 8
        count = apart + 1 + spare
        edges = np.arange(1, count, dtype=U64) * U64((1 << 64) // count)
        cuts = np.concatenate([[0], np.searchsorted(ngrams, edges), [n]])
        full = np.flatnonzero(np.diff(cuts))
        sums = total[cuts[full + 1]] - total[cuts[full]]
        out.append(mix(sums + mix(full.astype(U64) + U64((b + 1) << 32))))
        empty = count - len(full)
        needed.append(max(1, 1 + spare - empty))
        if empty > spare:
            out.append(mix(np.array([b], dtype=U64)))
    return np.concatenate([np.zeros(0, dtype=U64), *out]).view(np.int64), min(needed, default=1)


def set_hash(ngrams: np.ndarray) -> int:
    return int(mix(np.array([mix(ngrams).sum()]) + U64(len(ngrams))).view(np.int64)[0])


def _mapped(words: int, columns: list[str], rows: Callable[[list[np.ndarray], pa.RecordBatch], list]):
    """A batch function that makes rows of the n-gram sets of whole texts."""
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in runs(batch.column("text")):
                part = batch.slice(start, end - start)
                made = rows(list(ngram_sets(part.column("text"), words)), part)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in made], columns)
    return mapped


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Common n-grams of every pair, summed over fragments of the n-gram order."""
    flat = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    new = np.concatenate([[True], flat[1:] != flat[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.cumsum(new[shared]) - 1
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, FRAGMENT_NGRAMS):
        a, b = np.searchsorted(column, [start, start + FRAGMENT_NGRAMS])
        held = np.zeros((len(left) + len(right), int(column[b - 1]) - start + 1), dtype=np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        total += held[:len(left)] @ held[len(left):].T
    return total


def block_links(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """(document, smallest document it is linked to through the others), at most one each."""
    first, second = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    within = len(second) == 0
    second = first if within else second
    common = overlaps([sets[i] for i in first], [sets[i] for i in second])
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    linked = 100 * common >= percent * (sizes[first][:, None] + sizes[second][None, :] - common)
    label = ids.copy()
    far = np.iinfo(np.int64).max
    while True:
        before = label.copy()
        label[first] = np.minimum(label[first], np.where(linked, label[second][None, :], far).min(axis=1, initial=far))
        label[second] = np.minimum(label[second], np.where(linked, label[first][:, None], far).min(axis=0, initial=far))
        if (label == before).all():
            return ((int(i), int(l)) for i, l in zip(ids, label) if i != l)


def _compared(percent: int):
    def compare(group: pa.Table) -> pa.Table:
        cluster, ids, side = (group[c].to_numpy() for c in ("cluster", "node", "side"))
        sets = [np.frombuffer(s, dtype=U64) for s in group["ngrams"].to_pylist()]
        order = np.argsort(cluster, kind="stable")
        cuts = np.flatnonzero(np.diff(cluster[order])) + 1
        found = [link for part in np.split(order, cuts) if len(part) > 1
                 for link in block_links(ids[part], [sets[i] for i in part], side[part], percent)]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return compare


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_ngrams, component_id), one row per row of ``docs`` (doc_id, text).

    Documents are linked when the size of the common set is at least
    ``percent`` % of that of the union. ``component_id`` is the smallest
    identifier that links reach.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sized = lambda sets, part: [
        part.column("doc_id"), np.array([len(s) for s in sets], np.int64), np.array([set_hash(s) for s in sets], np.int64)]
    rows = materialize(texts.mapInArrow(
        _mapped(words, ["doc_id", "n_ngrams", "node"], sized), "doc_id bigint, n_ngrams bigint, node bigint"), "sets")
    known = (F.col("n_ngrams") > 0) & F.col("doc_id").isNotNull()

    def signed(sets: list[np.ndarray], _) -> list:
        made = [(set_hash(s), *signatures(s, percent)) for s in sets if len(s)]
        counts = [len(m[1]) for m in made]
        repeat = lambda values: np.repeat(np.array(values, dtype=np.int64), counts)
        return [repeat([m[0] for m in made]), np.concatenate([np.zeros(0, np.int64), *[m[1] for m in made]]),
                repeat([m[2] for m in made])]

    present = texts.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("text")
    parts = present.mapInArrow(
        _mapped(words, ["node", "signature", "needed"], signed), "node bigint, signature bigint, needed bigint")

    def in_common(parts: DataFrame) -> DataFrame:
        """Signatures of two or more sets, with the smallest of these."""
        held = parts.groupBy("signature").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        return held.filter(F.col("hub") < F.col("last")).drop("last")

    shared = materialize(in_common(parts).select("signature"), "shared")
    met = materialize(parts.join(broadcast_if_small(shared), "signature").distinct(), "met")
    enough = met.groupBy("node", "needed").count().filter(F.col("count") >= F.col("needed")).select("node")
    kept = materialize(met.join(enough, "node").select("node", "signature"), "met")
    clusters = connected_components(kept.join(in_common(kept), "signature").select("node", "hub"))
    sizes = rows.filter(known).select("node", F.col("n_ngrams").alias("size")).distinct()
    placed = place_in_clusters(clusters, sizes, BLOCK_NGRAMS)

    spelled = lambda sets, _: [np.array([set_hash(s) for s in sets], np.int64), pa.array([s.tobytes() for s in sets], pa.binary())]
    sets = present.mapInArrow(_mapped(words, ["node", "ngrams"], spelled), "node bigint, ngrams binary")
    candidates = sets.join(broadcast_if_small(placed), "node").dropDuplicates(["node"])
    links = pair_blocks(candidates, placed.count()).groupBy("pair").applyInArrow(_compared(percent), "a bigint, b bigint")

    reached = rows.join(connected_components(links), "node", "left").select(
        "doc_id", "n_ngrams", F.when(known, F.coalesce("root", "node")).alias("_component"))
    first = reached.groupBy("_component").agg(F.min("doc_id").alias("_first"))
    return reached.join(first, "_component", "left").select(
        "doc_id", "n_ngrams", F.when(known, F.col("_first")).otherwise(F.col("doc_id")).alias("component_id"))
