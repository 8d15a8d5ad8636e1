"""Mix sources to target weights by a low-discrepancy schedule.

The mix is a row of slots of about equal length. Slot ``k`` gets the point
``k * golden ratio`` modulo 1 and, through the cumulative targets, a source;
such points cover every share evenly at any length, so each stretch of the mix
already has the target shares. The ``r``-th slot of a source takes the
``r``-th block of its shuffled documents, laid end to end and repeated up to
``max_repeats`` times. Blocks of one source are equally long and together
give its target exactly.

Sources weigh ``weights`` in turn, in code point order with NULL last. A
source that would need more than ``max_repeats`` times its words stops there,
and the others share the excess by weight. Empty and NULL texts have no words
and take no part. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.llm.running import running_totals
from pedalgrid.session import materialize

BLOCK_WORDS = 512
ROWS_PER_CHUNK = 50_000
# Points are multiples of 1 / 2**31; the step is 2**31 over the golden ratio, made odd.
_PERIOD = 1 << 31
_STEP = 1_327_217_885
_CELLS = 1024


def count_words(text: Column) -> Column:
    """Runs of anything but the six ASCII white-space characters; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """(source, number, source_size, target): one row per source.

    Taken in the order in which they would reach their limit, each source sees
    the level that the rest would share if all before it had stopped. The
    largest such level is the final one.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    numbered = by_source.withColumn("number", F.row_number().over(in_order)).withColumn(
        "_weight", F.element_at(F.lit(list(weights)), (F.col("number") - 1) % len(weights) + 1).cast("double")
    ).withColumn("_limit", F.col("source_size") * F.lit(max_repeats))
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("_limit") / F.col("_weight"), "number").rowsBetween(
        Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    level = (F.sum("source_size").over(everything) - before("_limit")) / (
        F.sum("_weight").over(everything) - before("_weight"))
    return numbered.withColumn("_level", level).select(
        "source", "number", "source_size",
        F.least(F.col("_limit").cast("double"), F.col("_weight") * F.max("_level").over(everything)).alias("target"),
    )


def _slots(targets: DataFrame, total: int, block_words: int) -> DataFrame:
    """(number, rank, slot): the source of every slot and its rank within the source."""
    upto = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    shares = targets.filter(F.col("target") > 0).withColumn("_to", F.sum("target").over(upto) / total).withColumn(
        "_from", F.col("_to") - F.col("target") / total)
    last = F.when(F.col("_to") > 1 - 1e-9, 1.0).otherwise(F.col("_to"))
    cells = shares.select("number", "_from", last.alias("_to")).withColumn("_cell", F.explode(F.sequence(
        F.floor(F.col("_from") * _CELLS), F.least(F.floor(F.col("_to") * _CELLS), F.lit(_CELLS - 1)))))
    point = F.pmod(F.pmod(F.col("slot"), F.lit(_PERIOD)) * _STEP, F.lit(_PERIOD)) / _PERIOD
    points = targets.sparkSession.range(total // block_words + 1).select(F.col("id").alias("slot")).withColumn(
        "_point", point).withColumn("_cell", F.floor(F.col("_point") * _CELLS))
    given = points.join(cells, "_cell").filter(
        (F.col("_point") >= F.col("_from")) & (F.col("_point") < F.col("_to"))
    ).select("number", "slot", F.lit(1).cast("bigint").alias("rank"))
    ranked = running_totals(given, ["number"], F.floor(F.col("slot") / ROWS_PER_CHUNK), ["slot"], ["rank"])
    # Every source opens with one slot, so that none is left out.
    opening = shares.select("number", F.lit(0).cast("bigint").alias("rank"), (-F.col("number")).cast("bigint").alias("slot"))
    return opening.unionByName(ranked.select("number", F.col("rank_upto").alias("rank"), "slot"))


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3, seed: int = 17,
    block_words: int = BLOCK_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """(documents, schedule) of the mix of ``docs`` (doc_id, text, source).

    ``documents`` has one row per row of ``docs``: doc_id, size, source_size,
    target (its source's) and taken, the words the mix takes of it, repeats
    counted. ``schedule`` has one row per stretch of a document in the mix:
    slot, doc_id, first_word, words.
    """
    sizes = materialize(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "sizes")
    rows = sizes.count()
    targets = materialize(source_targets(sizes, weights, max_repeats), "targets")
    total = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]

    shuffled = sizes.join(
        targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
    ).select("doc_id", "number", "size", "source_size", "target",
             F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_PERIOD)).alias("_order"))
    chunk = F.floor(F.col("_order") * (rows // ROWS_PER_CHUNK + 1) / _PERIOD)
    laid = materialize(running_totals(
        shuffled.withColumn("_doc", F.coalesce("doc_id", F.lit(-1))), ["number"], chunk,
        ["_order", "_doc", "size"], ["size"],
    ).withColumn("begin", F.col("size_upto") - F.col("size")).drop("_order", "_doc", "size_upto"), "laid_out")

    slots = materialize(_slots(targets, total, block_words), "slots")
    blocks = slots.groupBy("number").agg(F.count(F.lit(1)).alias("blocks"))
    words = F.round("target").cast("bigint")
    per_word = F.col("blocks") / F.col("_words")
    stretches = (
        laid.filter(F.col("size") > 0).join(blocks, "number").withColumn("_words", words)
        .withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .withColumn("_from", F.col("begin") + F.col("_pass") * F.col("source_size"))
        .withColumn("_to", F.least(F.col("_from") + F.col("size"), F.col("_words")))
        .filter(F.col("_from") < F.col("_to"))
        .withColumn("rank", F.explode(F.sequence(
            F.greatest(F.floor(F.col("_from") * per_word) - 1, F.lit(0)),
            F.least(F.floor(F.col("_to") * per_word) + 1, F.col("blocks") - 1))))
        .withColumn("_start", F.greatest("_from", F.round(F.col("rank") / per_word).cast("bigint")))
        .withColumn("_end", F.least("_to", F.round((F.col("rank") + 1) / per_word).cast("bigint")))
        .filter(F.col("_start") < F.col("_end"))
    )
    schedule = stretches.join(slots, ["number", "rank"]).select(
        "slot", "doc_id", "number", "begin", (F.col("_start") - F.col("_from")).alias("first_word"),
        (F.col("_end") - F.col("_start")).alias("words"),
    )
    taken = schedule.groupBy("number", "begin").agg(F.sum("words").alias("_taken"))
    documents = laid.join(taken, ["number", "begin"], "left").select(
        "doc_id", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.coalesce("_taken", F.lit(0))).otherwise(0).cast("bigint").alias("taken"),
    )
    return documents, schedule.drop("number", "begin")
