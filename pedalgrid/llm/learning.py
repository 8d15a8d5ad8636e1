"""Bounded, repeatable samples of labelled rows for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 1 << 30


def held_out(doc_id: str = "doc_id", folds: int = 3, fold: int = 1) -> Column:
    """True for the documents of one of ``folds`` equal parts, from which no model learns."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(rows: DataFrame, label: str, per_class: int, key: str = "doc_id", seed: int = 29) -> DataFrame:
    """About ``per_class`` rows of every label, or all where there are fewer.

    A row is in the sample when a hash of its key lies below its label's
    limit, so the sample is the same in every run and no label is sorted.
    """
    counts = {r[0]: r[1] for r in rows.filter(F.col(label).isNotNull()).groupBy(label).count().collect()}
    draw = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(_BITS))
    wanted = F.lit(False)
    for value, n in counts.items():
        wanted = wanted | ((F.col(label) == F.lit(value)) & (draw < min(_BITS, per_class * _BITS // n)))
    return rows.filter(wanted)
