"""Corpus jobs over a folder of landed tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.llm import (
    bpe,
    exact_dedup,
    language_id,
    lexical_search,
    line_dedup,
    mixing,
    neighbours,
    ngram_join,
    quality,
    secret_scan,
    spelling,
    token_counts,
    toxicity,
)
from pedalgrid.llm.learning import held_out
from pedalgrid.session import materialize
from pedalgrid.sources.tables import table_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the bytes they decode to."""
    made = documents(spark, root).select("doc_id", bpe.round_trip(F.col("text"), bpe.default_ranks()).alias("made"))
    return made.select(
        "doc_id",
        F.size("made.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("made.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("made.decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with the same text; the largest doc_id stays."""
    return exact_dedup.exact_duplicates(documents(spark, root), keep="largest")


def context_limits(spark: SparkSession, root: str) -> DataFrame:
    """Token totals and truncated totals for every context limit."""
    counted = bpe.count_tokens(F.col("text"), bpe.default_ranks())
    histogram = token_counts.length_histogram(counted, documents(spark, root))
    return token_counts.context_limits(materialize(histogram, "lengths"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of the sources by weight takes of each document."""
    return mixing.mix_sources(documents(spark, root))[0]


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from the documents that aren't held out."""
    docs = documents(spark, root)
    model = language_id.fit_language_model(docs.filter(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document, learned from labels that aren't held out."""
    docs = documents(spark, root)
    labels = spark.read.parquet(table_path(root, "labels")).filter(~held_out())
    score = toxicity.fit_toxicity(docs, labels).score(F.col("text"))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of the secrets in each document."""
    found = secret_scan.find_secrets(documents(spark, root).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM.kind)
    return found.select(
        "doc_id",
        *[count(s.kind).alias(f"n_{s.kind}") for s in secret_scan.SHAPES],
        F.sha2(secret_scan.span_list(known), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    found = ngram_join.similar_documents(documents(spark, root), words=3, percent=90)
    return found.withColumnRenamed("n_ngrams", "n_shingles")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that occur before, exactly or nearly."""
    return line_dedup.drop_repeated_lines(documents(spark, root).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", "text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, learned from labels that aren't held out."""
    docs, apart = documents(spark, root), held_out(folds=5, fold=0)
    labels = spark.read.parquet(table_path(root, "labels")).filter(~apart)
    score = quality.fit_quality(docs, labels).score(F.col("text"))
    return docs.select("doc_id", apart.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every common word with the commoner word it is a variant of."""
    words = spelling.count_words(documents(spark, root))
    return spelling.with_roots(spelling.near_words(words)).select("word", "form", "root", "n", "n_near", "form_n")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return lexical_search.search(documents(spark, root), spark.read.parquet(table_path(root, "benchmark")))
