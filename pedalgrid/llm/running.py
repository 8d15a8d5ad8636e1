"""Running totals over a long order without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    rows: DataFrame, keys: Sequence[str], chunk: Column, order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """``rows`` with ``<value>_upto``: the sum of a value over this and all earlier rows.

    The order within ``keys`` is (``chunk``, ``order``); neither may be NULL.
    Each chunk is summed in a task of its own, so a hot key is spread over its
    chunks; only one total per key and chunk is summed in a single order.
    """
    parts = rows.withColumn("_chunk", chunk)
    totals = parts.groupBy(*keys, "_chunk").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        *keys, "_chunk", *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values]
    )
    inside = (
        Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = parts.withColumns({f"{v}_upto": F.sum(v).over(inside) for v in values})
    joined = summed.join(before, [*keys, "_chunk"])
    return joined.withColumns({f"{v}_upto": F.col(f"{v}_upto") + F.col(f"_{v}") for v in values}).drop(
        "_chunk", *[f"_{v}" for v in values]
    )
