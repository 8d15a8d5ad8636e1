"""Remove lines that occur before, exactly or nearly.

Two lines of at least ``MIN_NEAR`` bytes are nearly equal when up to ``edits``
edited bytes turn one into the other, or when they have as many words and at
most a tenth of these are replaced. Shorter lines count as repeated only when
equal. Characters of three or more bytes count as words, as many of their
scripts set no spaces.

Lines within ``edits`` edits agree in at least one of ``edits + 1`` segments,
up to a small shift, and lines with ``n`` replaced words agree in at least one
of ``n + 1`` segments of words. Lines that share a segment form clusters of
candidates, in which the lines themselves are compared.

Lines are taken in order, by document id and position. A line goes when it is
equal or nearly equal to an earlier one that stays. Edits are counted in UTF-8
bytes. Blank lines always stay and match nothing, and so does a document
without an identifier. A NULL text has no lines and stays NULL. Rows that share
an identifier are told apart by their texts; those that repeat the text too are
one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.llm.components import connected_components
from pedalgrid.llm.running import running_totals
from pedalgrid.llm.text_arrays import U64, Prefixes, mix, runs, utf8
from pedalgrid.session import broadcast_if_small, materialize

EDITS = 2
# One word in so many may be replaced.
WORDS_PER_EDIT = 10
MIN_NEAR = 40
BLOCK_BYTES = 1 << 22
# Text whose lines are hashed at a time, so that a task needs little memory.
LINE_BYTES = 1 << 18
# What puts lines in order.
PLACE = ["doc_id", "text_id", "line_no"]
ROWS_PER_CHUNK = 50_000
_WORD = (1 << 64) - 1


class Lines:
    """The lines of a few texts: where they start and end in ``raw``, and their row."""

    def __init__(self, texts: pa.Array):
        self.raw, offsets = utf8(texts)
        breaks = np.flatnonzero(self.raw == 10)
        counts = np.diff(np.searchsorted(breaks, offsets)) + 1
        ends = np.cumsum(counts)
        self.row = np.repeat(np.arange(len(counts)), counts)
        self.number = np.arange(len(self.row)) - np.repeat(ends - counts, counts)
        first, last = self.number == 0, np.zeros(len(self.row), dtype=bool)
        last[ends - 1] = True
        self.start, self.end = np.zeros((2, len(self.row)), dtype=np.int64)
        self.start[first], self.start[~first] = offsets[:-1], breaks + 1
        self.end[last], self.end[~last] = offsets[1:], breaks
        self.hashes = Prefixes(self.raw)
        self.id = mix(self.hashes.of(self.start, self.end) + (self.end - self.start).view(U64)).view(np.int64)
        black = np.concatenate([[0], np.cumsum((self.raw > 32))])
        self.filled = black[self.end] > black[self.start]

    def find_words(self) -> None:
        """Hash the words, and set each line's first word and number of words."""
        inside, wide = self.raw > 32, self.raw >= 0xE0
        opens = np.ones(len(self.raw) + 1, dtype=bool)
        opens[1:-1] = ~inside[:-1] | wide[1:]
        opens[self.start] = True
        start = np.flatnonzero(inside & opens[:-1])
        end = np.flatnonzero(inside & (opens[1:] | ~np.append(inside[1:], False))) + 1
        self.word = self.hashes.of(start, end)
        self.first_word = np.searchsorted(start, self.start)
        self.words = np.searchsorted(start, self.end) - self.first_word

    def keys(self, at: np.ndarray, edits: int) -> Iterator[tuple]:
        """(lines, keys) of the lines ``at``; lines that are nearly equal share a key."""
        yield from self.probes(at, edits)
        yield self.word_segments(at)

    def word_segments(self, at: np.ndarray) -> tuple:
        """One segment more than words may be replaced, so one of them is left as it was."""
        self.find_words()
        at = at[self.words[at] >= WORDS_PER_EDIT]
        place = np.arange(len(self.word)) - np.repeat(self.first_word, self.words)
        sums = np.concatenate([np.zeros(1, dtype=U64), np.cumsum(mix(self.word + mix(place.view(U64))))])
        count = self.words[at] // WORDS_PER_EDIT + 1
        line, count = np.repeat(at, count), np.repeat(count, count)
        i = np.arange(len(line)) - np.searchsorted(line, line) if len(line) else line
        first, words = self.first_word[line], self.words[line]
        part = sums[first + (i + 1) * words // count] - sums[first + i * words // count]
        return line, mix(part + mix((words << 32 | i).view(U64))).view(np.int64)

    def words_replaced(self, i: int, j: int) -> bool:
        """Whether a few replaced words turn one line into the other."""
        n, a, b = self.words[i], self.first_word[i], self.first_word[j]
        return n == self.words[j] and np.count_nonzero(self.word[a:a + n] != self.word[b:b + n]) <= n // WORDS_PER_EDIT

    def segment_keys(self, at: np.ndarray, edits: int, shorter: int, shifts: Callable[[int], range]) -> Iterator[tuple]:
        """(lines, keys) of the segments of lines ``shorter`` bytes shorter, shifted."""
        start, size = self.start[at], self.end[at] - self.start[at]
        length = size - shorter
        for i in range(edits + 1):
            begin, stop = i * length // (edits + 1), (i + 1) * length // (edits + 1)
            for shift in shifts(i):
                fits = (begin + shift >= 0) & (stop + shift <= size)
                part = self.hashes.of((start + begin + shift)[fits], (start + stop + shift)[fits])
                yield at[fits], mix(part + mix(length[fits].view(U64) * U64(edits + 1) + U64(i))).view(np.int64)

    def probes(self, at: np.ndarray, edits: int) -> Iterator[tuple]:
        """Of all shifts, those that neither the edits before nor after the segment rule out."""
        for shorter in range(edits + 1):
            yield from self.segment_keys(at, edits, shorter, lambda i: range(
                max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1))


def within_edits(a: bytes, b: bytes, most: int) -> bool:
    """Whether ``most`` edits turn ``a`` into ``b``; only a band of 64 cells is kept.

    Bits hold where values rise (``up``) or fall (``down``) between the cells of
    a column of the distance table. The band moves along the diagonal.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return False
    n = len(b)
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    differ = np.flatnonzero(x[:n] != y)
    if not len(differ):
        return True
    head = int(differ[0])
    differ = np.flatnonzero(x[len(a) - n:] != y)
    tail = min(n - 1 - int(differ[-1]) if len(differ) else n, n - head)
    a, b = a[head:len(a) - tail], b[head:n - tail]
    if len(a) <= most:
        return True
    places: dict[int, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << (i + 64)
    up, down, distance = (_WORD << (63 - most)) & _WORD, 0, most
    edge = 1 << 62
    for j, c in enumerate(b):
        same = places.get(c, 0) >> (j + most + 1) & _WORD
        flat = ((((same & up) + up) ^ up) | same | down) & _WORD
        right, left = down | ~(flat | up) & _WORD, flat & up
        if j < len(a) - most:
            distance += not flat >> 63
        else:
            distance += bool(right & edge) - bool(left & edge)
            edge >>= 1
        up, down = left | ~(flat >> 1 | right) & _WORD, flat >> 1 & right
        if distance > 2 * most + len(b) - len(a) + most:
            return False
    return distance <= most


def _mapped(schema: list[str], rows: Callable[[Lines, pa.RecordBatch], Iterator[list]]):
    """A batch function that makes rows of the lines of each few texts."""
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in runs(batch.column("text"), LINE_BYTES):
                part = batch.slice(start, end - start)
                for columns in rows(Lines(part.column("text")), part):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema)
    return mapped


def _occurrences(lines: Lines, part: pa.RecordBatch) -> Iterator[list]:
    at = np.flatnonzero(lines.filled)
    row = pa.array(lines.row[at])
    yield [lines.id[at], part.column("doc_id").take(row), part.column("text_id").take(row), lines.number[at].astype(np.int32),
           (lines.end - lines.start)[at]]


def _near(lines: Lines) -> np.ndarray:
    """One of each of the lines that are long enough to be compared."""
    at = np.flatnonzero(lines.filled & (lines.end - lines.start >= MIN_NEAR))
    return at[np.sort(np.unique(lines.id[at], return_index=True)[1])]


def _compared(edits: int, turn: int):
    """(line, root): the lines of a group that go, and the earlier line that stays for each.

    Lines of the block whose ``turn`` it is are settled; those of later blocks
    are only compared with the ones of them that stay.
    """
    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by([(c, "ascending") for c in ("block", *PLACE)])
        ids, cluster, block, at = (group[c].to_numpy() for c in ("node", "cluster", "block", "at"))
        texts = group["line"].to_pylist()
        lines = Lines(pa.array([t.decode("utf-8", "replace") for t in texts]))
        owner, keys = map(np.concatenate, zip(*lines.keys(np.arange(len(ids)), edits)))
        keys = mix(keys.view(U64) + mix(cluster[owner].view(U64)))
        _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
        order = np.flatnonzero(count[number] > 1)
        order = order[np.argsort(owner[order], kind="stable")]
        cuts = np.searchsorted(owner[order], np.arange(len(ids) + 1)).tolist()
        number = number[order].tolist()
        staying: dict[int, list[int]] = {}

        def earlier(i: int, own: set[int]) -> int | None:
            seen = set()
            for key in own:
                for j in staying.get(key, ()):
                    if j not in seen:
                        seen.add(j)
                        if lines.words_replaced(i, j) or within_edits(texts[i], texts[j], edits):
                            return j
            return None

        gone = []
        for i in range(len(ids)):
            own = set(number[cuts[i]:cuts[i + 1]])
            j = earlier(i, own)
            if j is not None:
                if block[i] == at[i]:
                    gone.append((int(ids[i]), int(ids[j])))
            elif block[i] == turn:
                for key in own:
                    staying.setdefault(key, []).append(i)
        a, b = zip(*gone) if gone else ((), ())
        return pa.table({"line": pa.array(a, pa.int64()), "root": pa.array(b, pa.int64())})
    return compare


def _placed(clusters: DataFrame, first: DataFrame) -> DataFrame:
    """(node, cluster, block, blocks, doc_id, text_id, line_no) of every line of ``clusters`` (node, root).

    The lines of a cluster are cut in order into blocks of about ``BLOCK_BYTES``.
    """
    hubs = clusters.select(F.col("root").alias("node"), "root").distinct()
    members = materialize(clusters.unionByName(hubs).join(first, "node"), "members")
    chunks = members.count() // ROWS_PER_CHUNK + 1
    cuts = members.approxQuantile("doc_id", [i / chunks for i in range(1, chunks)], 0.1 / chunks) if chunks > 1 else []
    chunk = F.size(F.filter(F.lit(cuts).cast("array<double>"), lambda c: c <= F.col("doc_id"))) if cuts else F.lit(0)
    block = F.floor((F.col("size_upto") - F.col("size")) / BLOCK_BYTES).cast("int")
    ordered = materialize(running_totals(members, ["root"], chunk, PLACE, ["size"]).select(
        "node", F.col("root").alias("cluster"), block.alias("block"), *PLACE), "ordered")
    return ordered.join(ordered.groupBy("cluster").agg((F.max("block") + 1).alias("blocks")), "cluster")


def _settled(candidates: DataFrame, edits: int) -> DataFrame:
    """(line, root) of every candidate that goes; the blocks of a cluster take turns."""
    turns, size = candidates.agg(F.coalesce(F.max("blocks"), F.lit(0)), F.coalesce(F.sum(F.length("line")), F.lit(0))).first()
    gone = candidates.select(F.col("node").alias("line"), F.col("node").alias("root")).limit(0)
    shared = F.struct(F.pmod(F.xxhash64("cluster"), F.lit(size // BLOCK_BYTES + 1)).alias("of"), F.lit(-1).alias("at"))
    for turn in range(turns):
        left = candidates.filter((F.col("blocks") > turn) & (F.col("block") >= turn))
        if turn:
            left = left.join(gone.select(F.col("line").alias("node")), "node", "left_anti")
        met = F.when(F.col("block") == turn, F.sequence(F.lit(turn), F.col("blocks") - 1)).otherwise(F.array("block"))
        task = F.when(F.col("blocks") == 1, shared).otherwise(F.struct(F.col("cluster").alias("of"), "at"))
        found = left.withColumn("at", F.explode(met)).withColumn("task", task).groupBy("task").applyInArrow(
            _compared(edits, turn), "line bigint, root bigint")
        gone = gone.unionByName(materialize(found, "gone")) if turn else materialize(found, "gone")
    return gone


def text_id() -> Column:
    """Tells texts under one identifier apart."""
    return F.xxhash64("text")


def repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """(doc_id, text_id, line_no) of every line that occurs before."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")
    found = materialize(texts.withColumn("text_id", text_id()).mapInArrow(
        _mapped(["line", *PLACE, "size"], _occurrences), "line bigint, doc_id bigint, text_id bigint, line_no int, size bigint"),
        "lines")

    # The keys are shuffled once, for the groups and for the join. Both need the same filter for that.
    rows = lambda lines, _: ([lines.id[at], k] for at, k in lines.keys(_near(lines), edits))
    keyed = texts.select("text").mapInArrow(_mapped(["line", "key"], rows), "line bigint, key bigint").filter(
        "line IS NOT NULL AND key IS NOT NULL").repartition("key")
    hubs = keyed.groupBy("key").agg(F.min("line").alias("hub"), F.max("line").alias("_last")).filter("hub < _last").drop("_last")
    met = keyed.join(hubs, "key").filter(F.col("line") != F.col("hub")).select("line", "hub")
    first = found.filter(F.col("size") >= MIN_NEAR).groupBy(F.col("line").alias("node")).agg(
        F.min(F.struct(*PLACE)).alias("_first"), F.max("size").alias("size")).select("node", "size", "_first.*")
    placed = materialize(_placed(connected_components(met), first), "placed")

    def spelled(lines: Lines, _) -> Iterator[list]:
        at = _near(lines)
        raw = lines.raw.tobytes()
        yield [lines.id[at], pa.array([raw[a:b] for a, b in zip(lines.start[at], lines.end[at])], pa.binary())]

    spelling = texts.select("text").mapInArrow(_mapped(["node", "line"], spelled), "node bigint, line binary")
    candidates = materialize(spelling.join(broadcast_if_small(placed), "node").dropDuplicates(["node"]), "candidates")

    classed = found.join(_settled(candidates, edits), "line", "left").select(*PLACE, F.coalesce("root", "line").alias("line"))
    first = classed.groupBy("line").agg(F.min(F.struct(*PLACE)).alias("first"), F.count(F.lit(1)).alias("n"))
    return classed.join(first.filter("n > 1"), "line").filter(F.struct(*PLACE) != F.col("first")).select(*PLACE)


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_lines`` and ``n_dropped``."""
    gone = repeated_lines(docs, edits).groupBy(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text")).agg(
        F.collect_set("line_no").alias("_gone"))
    lines = F.split("text", "\n", -1)
    count = F.size(lines)
    kept = F.array_except(F.sequence(F.lit(0), count - 1), "_gone")
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: lines[i]), "\n"))
    return docs.join(gone, (F.col("doc_id") == F.col("_id")) & (text_id() == F.col("_text")), "left").withColumns({
        "n_lines": F.coalesce(F.when(F.col("text").isNotNull(), count), F.lit(0)),
        "n_dropped": F.coalesce(F.size(F.array_distinct("_gone")), F.lit(0)),
        "text": text,
    }).drop("_id", "_text", "_gone")
