"""Approximate nearest neighbours by a small-world graph per shard.

Vectors are dealt into shards of about ``SHARD_ROWS`` by a hash of their id. A
shard's graph has layers: all its vectors at the bottom, and on each layer
above about one in ``LINKS`` of those below. Neighbours are a flat array of
positions per layer. A search walks down the upper layers to the closest
entry, then widens to the ``breadth`` closest positions at the bottom. Blocks
of queries meet every shard, and the nearest of all shards are merged. A search
costs about the same in a large shard as in a small one, so shards are large.

Equal vectors share one node, so that a very common one doesn't cut its
neighbourhood off from the rest. A node keeps as many of its smallest ids as
an answer can hold, which is all that ties to the smaller id can return.

Vectors that are NULL, all zero, of another length than most, or that hold a
NULL or non-finite component take no part, and neither do NULL ids. Rows that
repeat an id count once, with the nearest of their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pedalgrid.session import materialize

SHARD_ROWS = 16384
QUERY_BLOCK = 16384
# Queries that walk a graph together; each marks the positions it has seen.
SEARCH_ROWS = 1024
LINKS = 16
BREADTH = 192
# Positions whose links a query follows in one step.
OPENED = 4


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(vec_id, vector) of the rows that take part, components in double precision."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    kept = rows.filter(F.col("vec_id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))
    usual = kept.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.filter(F.size("vector") == (usual["n"] if usual else 0))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0)


def layer_links(points: np.ndarray, links: int) -> np.ndarray:
    """Up to ``2 * links`` neighbours per point; -1 fills the rest.

    Half of the links go to the closest points that aren't closer to a link
    already chosen than to the point itself, so they lead in all directions.
    The other half are links back from the points that chose it.
    """
    n = len(points)
    chosen = np.full((n, 2 * links), -1, dtype=np.int32)
    if n < 2:
        return chosen
    pool = min(n - 1, 3 * links)
    step = max(1, (1 << 21) // n)
    for start in range(0, n, step):
        rows = np.arange(start, min(n, start + step))
        apart = squared_distances(points[rows], points)
        apart[np.arange(len(rows)), rows] = np.inf
        near = np.argpartition(apart, pool - 1, axis=1)[:, :pool]
        order = np.argsort(np.take_along_axis(apart, near, 1), axis=1, kind="stable")
        near = np.take_along_axis(near, order, 1)
        own = np.take_along_axis(apart, near, 1)
        among = points[near]
        norm = (among**2).sum(-1)
        between = norm[:, :, None] + norm[:, None, :] - 2 * among @ among.transpose(0, 2, 1)
        taken, count = np.zeros(near.shape, dtype=bool), np.zeros(len(rows), dtype=np.int64)
        for j in range(pool):
            hidden = (taken & (between[:, j] < own[:, j, None])).any(axis=1)
            pick = ~hidden & (count < links)
            chosen[rows[pick], count[pick]] = near[pick, j]
            taken[pick, j] = True
            count += pick
    source, slot = np.nonzero(chosen[:, :links] >= 0)
    target = chosen[source, slot]
    order = np.argsort(target, kind="stable")
    target, source = target[order], source[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    fits = place < links
    chosen[target[fits], links + place[fits]] = source[fits]
    return chosen


class Graph:
    """The layers of one shard: positions of their members and flat neighbour arrays."""

    def __init__(self, points: np.ndarray, links: int = LINKS, seed: int = 11):
        self.points = points
        height = np.floor(-np.log(1 - np.random.default_rng(seed).random(len(points))) / np.log(links))
        self.layers = []
        level = 0
        while (members := np.flatnonzero(height >= level)).size:
            near = layer_links(points[members], links)
            linked = np.full((len(points), near.shape[1]), -1, dtype=np.int32)
            linked[members] = np.where(near >= 0, members[near], -1)
            self.layers.append(linked)
            entry, level = members, level + 1
        self.entry = int(entry[0])

    def _distance(self, queries: np.ndarray, at: np.ndarray) -> np.ndarray:
        apart = ((self.points[at] - queries[:, None, :]) ** 2).sum(-1)
        return np.where(at >= 0, apart, np.inf)

    def search(self, queries: np.ndarray, breadth: int = BREADTH) -> np.ndarray:
        """Positions of the ``breadth`` closest points found for each query, in no order; -1 where there are fewer."""
        every = np.arange(len(queries))
        at = np.full((len(queries), 1), self.entry)
        best = self._distance(queries, at)
        for linked in self.layers[:0:-1]:
            while True:
                near = linked[at[:, 0]]
                apart = self._distance(queries, near)
                closest = apart.argmin(axis=1)
                better = apart[every, closest] < best[:, 0]
                if not better.any():
                    break
                at[better, 0] = near[better, closest[better]]
                best[better, 0] = apart[better, closest[better]]
        found = np.full((len(queries), breadth), -1)
        apart = np.full((len(queries), breadth), np.inf)
        found[:, :1], apart[:, :1] = at, best
        opened = np.zeros((len(queries), breadth), dtype=bool)
        seen = np.zeros((len(queries), len(self.points)), dtype=bool)
        seen[every, at[:, 0]] = True
        active = every
        while active.size:
            waiting = np.where(opened[active] | (found[active] < 0), np.inf, apart[active])
            nearest = np.argpartition(waiting, OPENED - 1, axis=1)[:, :OPENED] if breadth > OPENED else np.tile(
                np.arange(breadth), (len(active), 1))
            open_now = np.isfinite(np.take_along_axis(waiting, nearest, 1))
            going = open_now.any(axis=1)
            active, nearest, open_now = active[going], nearest[going], open_now[going]
            opened[active[:, None], nearest] |= open_now
            near = np.where(open_now[:, :, None], self.layers[0][found[active[:, None], nearest]], -1)
            near = np.sort(near.reshape(len(active), near.shape[1] * near.shape[2]), axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[active[:, None], near]] = -1
            row, column = np.nonzero(near >= 0)
            new = near[row, column]
            seen[active[row], new] = True
            between = self.points[new] - queries[active[row]]
            far = np.full(near.shape, np.inf)
            far[row, column] = np.einsum("ij,ij->i", between, between)
            both = np.concatenate([apart[active], far], axis=1)
            keep = np.argpartition(both, breadth - 1, axis=1)[:, :breadth]
            apart[active] = np.take_along_axis(both, keep, 1)
            found[active] = np.take_along_axis(np.concatenate([found[active], near], axis=1), keep, 1)
            opened[active] = np.take_along_axis(
                np.concatenate([opened[active], np.zeros(near.shape, dtype=bool)], axis=1), keep, 1)
        return np.where(np.isfinite(apart), found, -1)


def _matrix(vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype=np.float64).reshape(len(vectors), -1)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding",
    breadth: int = BREADTH,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for each query.

    ``score`` is the Euclidean distance. A query's own id is never an answer.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(v, dtype=np.float64).tobytes() for v in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(rows, pa.binary())], ["vec_id", "vector"])

    schema = "vec_id bigint, vector binary"
    stored = materialize(usable(vectors, vec_id, vector).mapInArrow(packed, schema), "vectors")
    asked = materialize(usable(queries, vec_id, vector).mapInArrow(packed, schema).dropDuplicates(), "queries")
    shards = stored.count() // SHARD_ROWS + 1
    blocks = asked.count() // QUERY_BLOCK + 1

    def built(group: pa.Table) -> pa.Table:
        order = np.argsort(group["vec_id"].to_numpy(), kind="stable")
        ids = group["vec_id"].to_numpy()[order]
        rows = np.array(group["vector"].to_pylist(), dtype=object)[order]
        nodes: dict[bytes, list[int]] = {}
        for row, i in zip(rows, ids.tolist()):
            held = nodes.setdefault(row, [])
            if len(held) <= k and (not held or held[-1] != i):
                held.append(i)
        graph = Graph(_matrix(list(nodes)))
        return pa.table({
            "shard": group["shard"][:1],
            "points": pa.array([graph.points.tobytes()], pa.binary()),
            "ids": [list(nodes.values())],
            "links": [[layer.tobytes() for layer in graph.layers]],
            "entry": [graph.entry],
        }).cast(graph_schema)

    graph_schema = pa.schema([
        ("shard", pa.int32()), ("points", pa.binary()), ("ids", pa.list_(pa.list_(pa.int64()))),
        ("links", pa.list_(pa.binary())), ("entry", pa.int64())])
    graphs = materialize(
        stored.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).groupBy("shard").applyInArrow(
            built, "shard int, points binary, ids array<array<bigint>>, links array<binary>, entry bigint"),
        "graphs")

    def searched(shard: pa.Table, block: pa.Table) -> pa.Table:
        queries, vecs, scores = [], [], []
        if shard.num_rows and block.num_rows:
            row = shard.to_pylist()[0]
            graph = Graph.__new__(Graph)
            asked = _matrix(block["vector"].to_pylist())
            graph.points = np.frombuffer(row["points"], dtype=np.float64).reshape(-1, asked.shape[1])
            graph.layers = [np.frombuffer(b, dtype=np.int32).reshape(len(graph.points), -1) for b in row["links"]]
            graph.entry = row["entry"]
            query_ids = block["vec_id"].to_pylist()
            for start in range(0, len(asked), SEARCH_ROWS):
                some = asked[start:start + SEARCH_ROWS]
                for query, q, found in zip(query_ids[start:], some, graph.search(some, breadth)):
                    found = found[found >= 0]
                    apart = np.sqrt(((graph.points[found] - q) ** 2).sum(axis=1))
                    answers = sorted((d, i) for d, at in zip(apart.tolist(), found) for i in row["ids"][at] if i != query)[:k]
                    queries += [query] * len(answers)
                    vecs += [i for _, i in answers]
                    scores += [d for d, _ in answers]
        return pa.table({
            "query_id": pa.array(queries, pa.int64()), "vec_id": pa.array(vecs, pa.int64()),
            "score": pa.array(scores, pa.float64())})

    # A block's size is bounded, and so is a shard's; each pair of them is one piece of work.
    pieces = int(shards * blocks)

    def dealt(rows: DataFrame, other: str, n: int) -> GroupedData:
        every = rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<int>")))
        return every.repartition(pieces, "shard", "block").groupBy("shard", "block")

    blocked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))
    answers = dealt(graphs, "block", blocks).cogroup(dealt(blocked, "shard", shards)).applyInArrow(
        searched, "query_id bigint, vec_id bigint, score double")
    once = answers.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = once.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
