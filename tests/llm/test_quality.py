"""The line-labelling field against sums over all labellings, and on made-up documents."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pedalgrid.llm import quality


def test_marginals_equal_sums_over_all_labellings():
    draw = np.random.default_rng(2)
    counts, links = np.array([3, 0, 1, 4]), draw.normal(size=(2, 2))
    evidence = draw.normal(size=8)
    chance, pairs = quality.Chains(counts).marginals(evidence, links)
    at = later = 0
    for n in counts:
        weights = {y: np.exp(sum(evidence[at + i] for i in range(n) if y[i]) + sum(links[a, b] for a, b in itertools.pairwise(y)))
                   for y in itertools.product((0, 1), repeat=int(n))}
        total = sum(weights.values())
        for i in range(n):
            assert chance[at + i] == pytest.approx(sum(w for y, w in weights.items() if y[i]) / total)
        for i in range(1, n):
            both = sum(w for y, w in weights.items() if y[i - 1] and y[i]) / total
            assert pairs[later][1, 1] == pytest.approx(both)
            later += 1
        at += n


def test_neighbours_give_evidence_within_their_document_only():
    chains = quality.Chains(np.array([2, 1]))
    parts = np.array([[1.0, 10, 100], [2, 20, 200], [3, 30, 300]])
    assert chains.evidence(parts).tolist() == [1 + 200, 2 + 10, 3]
    error = np.array([0.5, 0.25, 2])
    assert (chains.spread(error) * parts).sum() == pytest.approx((chains.evidence(parts) * error).sum())


def test_features_of_lines():
    lines = quality.TextLines(pa.array(["ab ab\n\n \nC!", None, "", "x"]))
    assert lines.counts.tolist() == [2, 0, 0, 1]
    assert lines.size.tolist() == [5, 2, 1]
    weights = np.random.default_rng(1).normal(size=(quality.PAIRS + quality.EXTRAS, 3))
    assert np.allclose(lines.weigh(weights), lines.table() @ weights, atol=1e-5)
    assert lines.extras[0, :3].tolist() == [1, 0.5, 0.5]


def made_documents():
    """Made-up prose, and lines of marks and capitals for low quality."""
    draw = random.Random(7)
    words = ["wheel", "lane", "road", "rides", "the", "a", "slow", "quiet"]
    prose = lambda: "\n".join(" ".join(draw.choices(words, k=9)).capitalize() + "." for _ in range(draw.randint(1, 5)))
    junk = lambda: "\n".join(" ".join(w.upper() + "$$" for w in draw.choices(words, k=6)) for _ in range(draw.randint(1, 5)))
    return [(i, junk() if i % 4 == 0 else prose(), int(i % 4 != 0)) for i in range(400)]


def test_quality_of_held_out_documents(spark):
    rows = made_documents() + [(1000, None, 1), (1001, "", 1), (1002, "The quiet lane.\n" * 80_000, 1), (None, "\n", 1)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.fit_quality(table.select("doc_id", "text"), table.filter("doc_id < 300").select("doc_id", "quality"))
    found = {r["doc_id"]: r["score"] for r in table.select("doc_id", model.score(F.col("text")).alias("score")).collect()}
    assert all((found[i] >= 0.3) == good for i, _, good in made_documents()[300:])
    assert found[1000] == found[1001] == found[None] == pytest.approx(0.75)
    assert found[1002] > 0.9


@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([(1, 1), (2, 1), (3, None)], 1.0)])
def test_nothing_to_tell_apart(spark, labels, share):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id bigint, text string")
    model = quality.fit_quality(docs, spark.createDataFrame(labels, "doc_id bigint, quality int"))
    assert [r[0] for r in docs.select(model.score(F.col("text"))).collect()] == [share, share]
