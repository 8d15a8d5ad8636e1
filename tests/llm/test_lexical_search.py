"""Ranked search against scores summed term by term, on made-up texts."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pedalgrid.llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = [
    (1, "red bikes and blue bikes, RED wheels"), (2, "a blue wheel"), (3, None), (4, ""), (5, "... --"),
    (6, "red bikes and blue bikes, RED wheels"), (7, "straße nach Süden 2024"), (8, "ordinary words " * 3000 + "wheels"),
    (None, "a blue wheel"), (9, "red"), (9, "blue"), (10, "and " * 50),
] + [(100 + i, f"common filler text number {i} with wheels") for i in range(40)]
ITEMS = [(1, "red wheels red"), (2, "Straße SÜDEN"), (3, None), (4, "?!"), (None, "a blue wheel"), (5, "absent"), (1, "red wheels red"),
         (6, "common filler number 7")]


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or "")))


def expected(docs, items, k=10):
    counted = [(d, terms(t)) for d, t in docs if terms(t)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in set(items):
        scores = []
        for doc, c in counted:
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(
                q * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t, q in terms(text).items() if t in c)
            if score:
                scores.append((-score, doc is None, doc))
        rows += [(item, i + 1, doc, -s) for i, (s, _, doc) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k])]
    return Counter(rows)


def test_ranks_equal_scores_summed_term_by_term(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 3)
    docs = spark.createDataFrame([(d, t, 1) for d, t in DOCS], "doc_id bigint, text string, score int")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert Counter(map(tuple, lexical_search.search(docs, items, 5).collect())) == expected(DOCS, ITEMS, 5)


@pytest.mark.parametrize("bucket_rows", [4096, 7])
def test_pruning_keeps_every_document_that_can_reach_the_score(monkeypatch, bucket_rows):
    """Documents are skipped, but none that belongs in the list."""
    monkeypatch.setattr(lexical_search, "BUCKET_ROWS", bucket_rows)
    draw = np.random.default_rng(1)
    items = lexical_search.Items([" ".join(f"w{i}" for i in range(50))])
    at = [np.sort(draw.choice(50, draw.integers(1, 20), replace=False)).astype(np.int32) for _ in range(300)]
    batch = pa.record_batch(
        [pa.array(range(300)), pa.array([len(a) for a in at]), *[pa.array([v.tobytes() for v in a]) for a in (
            at, [np.ones_like(a) for a in at])]], ["doc_id", "n", "at", "tf"])
    holding = np.bincount(np.concatenate(at), minlength=50)
    bucket = lexical_search.Bucket(batch, lexical_search.Impacts(300, int(holding.sum()), holding))
    terms = np.array([3, 7, 11])
    counts = np.zeros(50, dtype=np.int64)
    counts[terms] = 1
    scores = bucket.scores(np.arange(300), counts)
    needed = int(np.sort(scores)[-10])
    kept = bucket.candidates(terms, np.ones(3, dtype=np.int64), needed)
    assert set(np.flatnonzero(scores >= needed)) <= set(kept)
    assert len(kept) < 150

    items = lexical_search.Items(["w3 w7 w11"])
    # This item has a vocabulary of its own; its terms are put in the places of the vectors.
    items.terms = [(terms, np.ones(3, dtype=np.int64))]
    impacts = lexical_search.Impacts(300, int(holding.sum()), holding)
    found, = lexical_search._search(items, impacts, 10, np.zeros(1, dtype=np.int64), False)(iter([batch]))
    order = np.lexsort((np.arange(300), -scores))[:10]
    assert found.column("doc_id").to_pylist() == order.tolist()
    assert found.column("score").to_pylist() == scores[order].tolist()


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
