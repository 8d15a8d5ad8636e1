"""Exact quantiles, value counts and repeated rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from pedalgrid.operators import stats


def values_frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v double")


def test_pandas_interpolation_rule(spark):
    got = stats.exact_quantiles(values_frame(spark, [1.0, 2.0, 4.0, 10.0]), "v", [0.25, 0.5, 0.75])
    assert got == {0.25: 1.75, 0.5: 3.0, 0.75: 5.5}


def test_nulls_and_nans_ignored(spark):
    got = stats.exact_quantiles(values_frame(spark, [None, float("nan"), 3.0, 1.0]), "v", [0.5])
    assert got[0.5] == 2.0


def test_no_values(spark):
    assert stats.exact_quantiles(values_frame(spark, [None]), "v", [0.5]) == {0.5: None}


@pytest.mark.parametrize("seed", [1, 2])
def test_quantiles_with_ties_and_a_long_tail(spark, monkeypatch, seed):
    rng = random.Random(seed)
    values = [60.0] * 30000 + [rng.lognormvariate(6, 1.5) for _ in range(20000)] + [-1e12, 1e12]
    collected = []
    collect = type(spark.range(0)).collect
    monkeypatch.setattr(type(spark.range(0)), "collect", lambda df: collected.append(collect(df)) or collected[-1])
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = stats.exact_quantiles(values_frame(spark, values), "v", probs)
    want = np.quantile(np.array(values), probs)
    for p, w in zip(probs, want):
        assert math.isclose(got[p], w, rel_tol=1e-12), (p, got[p], w)
    assert max(map(len, collected)) <= stats.BINS + 1


def test_value_counts_and_duplicates(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), (None, 2)], "k string, n int")
    counts = {(r.column_name, r.value): r["count"] for r in stats.value_counts(df, ["k"]).collect()}
    assert counts[("k", "a")] == 2 and counts[("k", "b")] == 1
    dups = stats.duplicate_rows(df, ["k", "n"]).collect()
    assert [(r.k, r.n, r.group_size) for r in dups] == [("a", 1, 2), ("a", 1, 2)]
