"""Exact duplicates by sorting the content.

Splitters from a small sample cut the order of the texts into buckets. Each
bucket is sorted on its own, which puts equal texts side by side, and every
text is compared in full with its neighbour.

The order goes by the first characters, then a digest, then the identifier.
As the identifier takes part, a text that a third of the table repeats is cut
into several buckets too. At most one group can cross each cut, so the groups
to be joined again are no more than the buckets, and they are broadcast.

NULL counts as an empty text. Of rows that agree in text and identifier, one
stays. A row without an identifier stays only where no equal text has one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.session import materialize

HEAD_CHARS = 32
SAMPLED_PER_BUCKET = 24
BUCKETS_PER_PARTITION = 3


def _bucket(key: Column, splitters: list[str]) -> Column:
    """How many splitters ``key`` has reached; two short searches instead of a long one."""
    if not splitters:
        return F.lit(0)
    width = math.isqrt(len(splitters) - 1) + 1
    blocks = [splitters[i:i + width] for i in range(0, len(splitters), width)]
    reached = lambda cuts: F.size(F.filter(cuts, lambda s: s <= key))
    block = reached(F.lit([b[0] for b in blocks[1:]])) if len(blocks) > 1 else F.lit(0)
    return block * width + reached(F.element_at(F.lit(blocks), block + 1))


def _splitters(keyed: DataFrame, rows: int, buckets: int) -> list[str]:
    """Sorted keys of a bounded sample, one for each cut."""
    wanted = SAMPLED_PER_BUCKET * buckets
    sample = keyed.sample(min(1.0, wanted / max(rows, 1)), seed=7).select("_key")
    keys = sorted(r["_key"] for r in sample.collect())
    return sorted({keys[i * len(keys) // buckets] for i in range(1, buckets)}) if keys else []


def exact_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep: str = "smallest",
    normalise: Column | None = None,
) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per row of ``docs``.

    ``keep`` says whether the ``smallest`` or the ``largest`` identifier of
    equal texts stays. ``normalise`` is compared in place of the text.
    """
    spark = docs.sparkSession
    rank = F.col("_id") if keep == "smallest" else F.bitwise_not(F.col("_id"))
    content = F.col(text) if normalise is None else normalise
    keyed = (
        docs.select(F.col(doc_id).cast("bigint").alias("_id"), F.coalesce(content, F.lit("")).alias("_text"))
        .withColumn("_sha", F.sha2("_text", 256))
        .withColumn("_rank", rank)
        .withColumn("_key", F.concat(
            F.rpad(F.left("_text", F.lit(HEAD_CHARS)), HEAD_CHARS, "\0"), "_sha",
            F.coalesce(F.lpad(F.hex("_rank"), 16, "0"), F.lit("")),
        ))
    )
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = keyed.withColumn("_bucket", _bucket(F.col("_key"), _splitters(keyed, docs.count(), buckets)))

    by_content = Window.partitionBy("_bucket").orderBy("_key")
    same = F.col("_text").eqNullSafe(F.lag("_text").over(by_content))
    compared = placed.withColumn("_same", same).withColumn(
        "_again", F.col("_same") & F.col("_rank").eqNullSafe(F.lag("_rank").over(by_content))
    ).drop("_text")
    upto = by_content.rowsBetween(Window.unboundedPreceding, 0)
    runs = compared.withColumn("_run", F.sum((~F.col("_same")).cast("int")).over(upto)).drop("_key")
    run = Window.partitionBy("_bucket", "_run")
    sized = materialize(
        runs.withColumns({"_best": F.min("_rank").over(run), "_n": F.count(F.lit(1)).over(run)}),
        "sorted_texts",
    )

    row = F.struct("_run", "_sha", "_best", "_n")
    ends = sized.groupBy("_bucket").agg(F.array_distinct(F.array(
        F.min_by(row, "_run"), F.max_by(row, "_run"))).alias("_ends"))
    crossing = (
        ends.select(F.inline("_ends")).groupBy("_sha")
        .agg(F.count(F.lit(1)).alias("_parts"), F.min("_best").alias("_all_best"), F.sum("_n").alias("_all_n"))
        .filter(F.col("_parts") > 1).drop("_parts")
    )
    best = F.when(F.col("_all_n").isNull(), F.col("_best")).otherwise(F.col("_all_best"))
    keep_id = best if keep == "smallest" else F.bitwise_not(best)
    return sized.join(F.broadcast(crossing), "_sha", "left").select(
        F.col("_id").alias("doc_id"),
        keep_id.alias("keep_id"),
        F.coalesce("_all_n", "_n").alias("group_size"),
        (F.col("_rank").eqNullSafe(best) & ~F.col("_again")).alias("kept"),
        F.col("_sha").alias("text_sha256"),
    )
