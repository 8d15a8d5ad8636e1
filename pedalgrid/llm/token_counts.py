"""Token totals for every context limit from one exact length histogram.

Documents are counted by encoded length. There are few distinct lengths:
``k`` of them need at least ``k * (k - 1) / 2`` tokens, so the histogram grows
at most with the square root of the corpus. Sums from the long end then answer
totals, quantiles and truncated totals for any limit without another pass.

A NULL or empty text has length 0. An empty table gives an empty histogram.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.llm.running import running_totals

# Lengths summed in one task.
LENGTHS_PER_CHUNK = 4096


def length_histogram(length: Column, docs: DataFrame) -> DataFrame:
    """(n_tokens, documents) for every length that occurs."""
    lengths = docs.select(F.coalesce(length, F.lit(0)).cast("bigint").alias("n_tokens"))
    return lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row per distinct length, taken as a context limit.

    ``longer`` documents exceed the limit; ``truncated_tokens`` is the total
    when every document is cut to it; ``share`` is the part of the documents
    that fit. Between two listed lengths the total grows by ``longer`` a token.
    """
    longest_first = running_totals(
        histogram.withColumn("tokens", F.col("n_tokens") * F.col("documents")),
        [], F.floor(-F.col("n_tokens") / LENGTHS_PER_CHUNK), [F.desc("n_tokens")], ["documents", "tokens"],
    )
    total = histogram.agg(
        F.sum("documents").alias("all_documents"),
        F.sum(F.col("n_tokens") * F.col("documents")).alias("all_tokens"),
    ).first()
    longer = F.col("documents_upto") - F.col("documents")
    longer_tokens = F.col("tokens_upto") - F.col("tokens")
    return longest_first.select(
        F.col("n_tokens").alias("context_limit"),
        "documents",
        "tokens",
        longer.alias("longer"),
        (F.lit(total["all_tokens"]) - longer_tokens + longer * F.col("n_tokens")).alias("truncated_tokens"),
        (longer_tokens - longer * F.col("n_tokens")).alias("cut_tokens"),
        (1 - longer / F.lit(total["all_documents"])).alias("share"),
    )


def truncated_total(limits: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut to ``limit`` tokens."""
    below = limits.filter(F.col("context_limit") <= limit).agg(
        F.max_by(F.struct("truncated_tokens", "longer", "context_limit"), "context_limit").alias("at")
    ).first()["at"]
    if below is None:
        return limit * (limits.agg(F.sum("documents")).first()[0] or 0)
    return below["truncated_tokens"] + below["longer"] * (limit - below["context_limit"])


def length_quantile(limits: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents don't exceed."""
    return limits.filter(F.col("share") >= share - 1e-12).agg(F.min("context_limit")).first()[0]
