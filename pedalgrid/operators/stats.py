"""Statistics: exact quantiles at scale, summaries, correlations, value counts.

Exact quantiles fold the column to one count per value and narrow the range
around each rank by counts per bin, so neither ties nor size send rows to the
driver or gather a column in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalgrid.session import materialize

# Bins into which a range of values is cut at a time; as many rows reach the driver.
BINS = 1000


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> dict[float, float | None]:
    """Quantiles with linear interpolation between closest ranks (pandas rule).

    ``[1, 2, 4, 10]`` gives 1.75, 3.0 and 5.5 for 0.25, 0.5 and 0.75.
    NULL and NaN values are ignored; no values give None.
    """
    v = F.col(column).cast("double")
    vals = df.select(v.alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    folded = materialize(vals.groupBy("_v").agg(F.count(F.lit(1)).alias("_n")), "value_counts")
    n, low, high = folded.agg(F.sum("_n"), F.min("_v"), F.max("_v")).first()
    if not n:
        return {p: None for p in probs}
    places = {p: (n - 1) * p for p in probs}
    ranks = {min(math.floor(h) + i, n - 1) for h in places.values() for i in (0, 1)}
    at = _values_at(folded, low, high, ranks)
    found = {}
    for p, h in places.items():
        below = math.floor(h)
        a, b = at[below], at[min(below + 1, n - 1)]
        found[p] = a if a == b else a + (h - below) * (b - a)
    return found


def _values_at(folded: DataFrame, low: float, high: float, ranks: set[int]) -> dict[int, float]:
    """The value at each rank, by narrowing the range around it until one value is left."""
    found, waiting = {}, [(low, high, 0, ranks)]
    while waiting:
        low, high, before, wanted = waiting.pop()
        if low == high:
            found |= dict.fromkeys(wanted, low)
            continue
        v = F.col("_v")
        place = F.floor((v - low) / F.lit(high - low) * BINS)
        counted = folded.filter(v.between(low, high)).groupBy(
            F.when(v == low, 0).when(v == high, BINS).otherwise(F.least(place, F.lit(BINS - 1))).alias("bin")
        ).agg(F.sum("_n").alias("n"), F.min("_v").alias("low"), F.max("_v").alias("high"))
        for r in sorted(counted.collect(), key=lambda r: r["low"]):
            inside = {k for k in wanted if before <= k < before + r["n"]}
            if inside:
                waiting.append((r["low"], r["high"], before, inside))
            before += r["n"]
    return found


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: count, mean, sample deviation, min, quartiles, max.

    Moments come from one aggregation over all columns; quartiles from
    :func:`exact_quantiles`. The result is one small row per column.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    moments = df.agg(*aggs).first().asDict()
    rows = []
    for c in columns:
        q = exact_quantiles(df, c, [0.25, 0.5, 0.75])
        std = moments[f"{c}__std"]
        if std is not None and math.isnan(std):
            std = None
        rows.append((
            c, int(moments[f"{c}__count"]), moments[f"{c}__mean"], std, moments[f"{c}__min"],
            q[0.25], q[0.5], q[0.75], moments[f"{c}__max"],
        ))
    schema = (
        "column_name string, count bigint, mean double, std double, min double, "
        "q25 double, q50 double, q75 double, max double"
    )
    return df.sparkSession.createDataFrame(rows, schema)


def pearson(x: str, y: str):
    """Pearson correlation over rows where both are non-NULL; NULL when undefined."""
    return F.try_divide(
        F.regr_sxy(F.col(y), F.col(x)),
        F.sqrt(F.regr_sxx(F.col(y), F.col(x)) * F.regr_syy(F.col(y), F.col(x))),
    )


def correlations(df: DataFrame, targets: Sequence[str], others: Sequence[str]) -> DataFrame:
    """(target, other, corr) for every pair, from one aggregation."""
    pairs = [(t, o) for t in targets for o in others]
    wide = df.agg(*[pearson(t, o).alias(f"c{i}") for i, (t, o) in enumerate(pairs)])
    stack = ", ".join(f"'{t}', '{o}', c{i}" for i, (t, o) in enumerate(pairs))
    return wide.selectExpr(f"stack({len(pairs)}, {stack}) AS (target, other, corr)").withColumn(
        "corr", F.when(~F.isnan("corr"), F.col("corr"))
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, count) of every non-NULL value, compared as text.

    The columns are unpivoted to text and counted in one aggregation with
    map-side partial counts.
    """
    stack = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, value)")
    return (
        long.filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def duplicate_rows(df: DataFrame, keys: Sequence[str], count_col: str = "group_size") -> DataFrame:
    """Every row whose non-NULL key occurs more than once, with the group size.

    Counting is a partial aggregation, and the join back lets AQE split a hot
    key across tasks instead of sorting one giant window partition.
    """
    present = df
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    groups = (
        present.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)
    )
    return present.join(groups, list(keys), "inner")
