"""Spelling variants: words one edit apart, found in tries of letter-group counts.

Letters are dealt into ``GROUPS`` groups. Words that differ by one inserted,
deleted or replaced character have nearly the same number of letters in every
group: at most one group has one more, and at most one has one fewer. A trie
orders words by the successive counts. A depth-first search takes all words
that can still match down a branch together; each may spend one surplus and one
deficit on the way. At a leaf the words themselves are compared.

An edit leaves the first or the last three characters of a word as they were,
so there is one trie for every such beginning and ending. The words of a common
one are cut into parts, and every two parts meet in a task of their own.

``near_words`` takes (word, n) with words of at least six characters; NULL and
shorter words are left out, and the counts of repeated words are added. An
empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.session import materialize

GROUPS = 12
LEAF_WORDS = 16
LEAST_LENGTH = 6
# Words of one beginning or ending that are searched in one task.
TRIE_WORDS = 20_000
# Distinct words that a task counts before it hands them on.
HELD_WORDS = 200_000
# Characters compared by array operations; longer words are compared one by one.
WIDTH = 32
BEGINNING, ENDING = "<", ">"
_RUN = re.compile("[A-Za-zÀ-ÿ]+")


def thinned(word: str, seed: int) -> str:
    """``word``, without one character in one of 199 cases; ``seed`` is the CRC-32 of what precedes it."""
    h = zlib.crc32(word.encode(), seed)
    if h % 199:
        return word
    return word[:h % len(word)] + word[h % len(word) + 1:]


def count_words(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = 5) -> DataFrame:
    """(word, n) of the letter runs of ``docs`` (doc_id, text), with A-Z in lower case.

    In one of 199 words of a document, chosen by a checksum of its identifier
    and the word, one character is left out; this puts rare misspellings beside
    their words. A NULL text has no words; a NULL identifier counts as empty.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(*(batch.column(c) for c in ("doc_id", "text"))):
                seed = zlib.crc32(f"{'' if doc_id.as_py() is None else doc_id}:".encode())
                lowered = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
                for word, n in Counter(_RUN.findall(lowered)).items():
                    if len(word) >= least_length:
                        held[thinned(word, seed)] += n
                if len(held) >= HELD_WORDS:
                    yield _rows(held)
                    held = Counter()
        yield _rows(held)

    def _rows(held: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

    words = docs.select("doc_id", "text").mapInArrow(counted, "word string, n bigint")
    return words.filter(F.length("word") >= least_length).groupBy("word").agg(F.sum("n").alias("n")).filter(
        F.col("n") >= least_count)


def letter_counts(words: list[str]) -> np.ndarray:
    """Letters of each group in each word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    found = np.bincount(row * GROUPS + codes % GROUPS, minlength=len(words) * GROUPS)
    return found.reshape(-1, GROUPS)


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


class Spelled:
    """Words as arrays: their letters of each group, and their characters from either side."""

    def __init__(self, words: list[str]):
        self.words = words
        # Beyond 60, counts that differ may look equal; the words are compared anyway.
        self.counts = np.minimum(letter_counts(words), 60).astype(np.int8)
        self.length = np.array([len(w) for w in words])
        self.ahead, self.back = (
            np.frombuffer("".join(cut.ljust(WIDTH, "\0") for cut in side).encode("utf-32-le", "surrogatepass"), np.uint32)
            .reshape(-1, WIDTH) for side in ([w[:WIDTH] for w in words], [w[:-WIDTH - 1:-1] for w in words]))

    def one_edit_apart(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether each word ``i`` is one edit from the word ``j``, which is another one."""
        longer = np.maximum(self.length[i], self.length[j])
        same = sum(np.logical_and.accumulate(side[i] == side[j], axis=1).sum(axis=1) for side in (self.ahead, self.back))
        near = (same >= longer - 1) & (np.abs(self.length[i] - self.length[j]) <= 1)
        for k in np.flatnonzero(longer > WIDTH):
            near[k] = one_edit(self.words[i[k]], self.words[j[k]])
        return near


def search_trie(spelled: Spelled, stored: np.ndarray, visits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(stored word, visiting word) of every two that are one edit apart."""
    counts = spelled.counts
    stored = stored[np.lexsort(counts[stored].T[::-1])]
    nobody = np.zeros(len(visits), dtype=np.int8)
    ahead = [(0, 0, len(stored), visits, nobody, nobody)]
    while ahead:
        level, begin, end, live, surplus, deficit = ahead.pop()
        if not len(live):
            continue
        if level == GROUPS or end - begin <= LEAF_WORDS:
            more = counts[stored[begin:end], None, level:] - counts[None, live, level:]
            fits = (np.maximum(more, 0).sum(axis=2) + surplus <= 1) & (np.maximum(-more, 0).sum(axis=2) + deficit <= 1)
            at, of = np.nonzero(fits & (stored[begin:end, None] != live))
            i, j = stored[begin + at], live[of]
            near = spelled.one_edit_apart(i, j)
            yield i[near], j[near]
            continue
        column = counts[stored[begin:end], level]
        cuts = [0, *(np.flatnonzero(column[1:] != column[:-1]) + 1), end - begin]
        for a, b in zip(cuts[:-1], cuts[1:]):
            more = column[a] - counts[live, level]
            up, down = surplus + (more == 1), deficit + (more == -1)
            fits = (np.abs(more) <= 1) & (up <= 1) & (down <= 1)
            ahead.append((level + 1, begin + a, begin + b, live[fits], up[fits], down[fits]))


def _search(group: pa.Table) -> pa.Table:
    """(word, n_near, form_n, form) of the words that visit these tries and are near a stored one."""
    # Of the words in a trie, the best form now comes first.
    group = group.combine_chunks().sort_by([("end", "ascending"), ("n", "descending"), ("word", "ascending")])
    end = group["end"].to_pylist()
    stored, visits = (group[c].to_numpy() for c in ("stored", "visits"))
    spelled = Spelled(group["word"].to_pylist())
    near, form = np.zeros(len(end), dtype=np.int64), np.full(len(end), len(end))
    a = 0
    while a < len(end):
        b = bisect_right(end, end[a], a)
        for i, j in search_trie(spelled, a + np.flatnonzero(stored[a:b]), a + np.flatnonzero(visits[a:b])):
            if end[a][0] == ENDING:
                # Words that also begin alike have met in the trie of their beginning.
                new = (spelled.ahead[i, :3] != spelled.ahead[j, :3]).any(axis=1)
                i, j = i[new], j[new]
            np.add.at(near, j, 1)
            np.minimum.at(form, j, i)
        a = b
    at = np.flatnonzero(near)
    return pa.table({
        "word": group["word"].take(at), "n_near": near[at], "form_n": group["n"].take(form[at]),
        "form": group["word"].take(form[at])})


def near_words(words: DataFrame, times: int = 5) -> DataFrame:
    """``words`` with ``n_near`` and the commonest near word, as ``form`` and ``form_n``.

    Of equally common near words the first in code-point order counts. A word
    less than ``times`` as common as the word itself is no form of it.
    """
    words = materialize(words.filter(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.sum("n").alias("n")), "words")
    ends = words.withColumn("end", F.explode(F.array(
        F.concat(F.lit(BEGINNING), F.substring("word", 1, 3)), F.concat(F.lit(ENDING), F.substring("word", -3, 3)))))
    parts = ends.groupBy("end").agg(F.floor(F.count(F.lit(1)) / TRIE_WORDS + 1).alias("parts"))
    tries = 2 * words.count() // TRIE_WORDS + 1
    own, other = F.pmod(F.xxhash64("word"), "parts"), F.col("other")
    met = ends.join(parts, "end").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pairs = F.when(F.col("own") == other, F.array(_meeting("own", "own", True, True))).otherwise(
        F.array(_meeting("own", "other", True, False), _meeting("other", "own", False, True)))
    found = met.select(F.pmod(F.xxhash64("end"), F.lit(tries)).alias("trie"), "end", "word", "n", F.inline(pairs)).groupBy(
        "trie", "store", "guests").applyInArrow(_search, "word string, n_near bigint, form_n bigint, form string")
    best = found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    return words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"))


def _meeting(store: str, guests: str, stored: bool, visits: bool) -> Column:
    """A word's place in the task where one part is stored and another one visits."""
    return F.struct(F.col(store).cast("bigint").alias("store"), F.col(guests).cast("bigint").alias("guests"),
                    F.lit(stored).alias("stored"), F.lit(visits).alias("visits"))


def with_roots(variants: DataFrame) -> DataFrame:
    """``variants`` (word, form, ...) with ``root``, the last word that the forms lead to.

    A form is commoner than its word, so the way ends. Each round doubles the
    steps taken.
    """
    variants = materialize(variants, "variants")
    roots = materialize(variants.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = roots.join(after, "root", "left")
        if further.filter("_next IS NOT NULL").isEmpty():
            return variants.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
        roots = materialize(further.select("word", F.coalesce("_next", "root").alias("root")), "roots")
