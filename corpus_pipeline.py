"""Prepare a corpus for training: five stages from raw documents to token ids.

Every stage reads what the one before has kept, and its result is written as
Parquet in the shared work folder before the next one starts, so a lost
executor never sends the work back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.llm import bpe, language_id, line_dedup, mixing, ngram_join
from pedalgrid.llm.learning import held_out
from pedalgrid.session import materialize
from pedalgrid.sources.tables import table_path

# row_id tells rows apart; a doc_id can be missing or occur more than once.
COLUMNS = ["row_id", "doc_id", "text", "lang", "source", "n_chars"]
# Texts go to Python in batches of about this size, however long they are.
BATCH_BYTES = 2 << 20


def bound_batches(spark: SparkSession) -> None:
    """Limit the bytes of a batch for Python workers; the setting stays on the session, since stages run later."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language, numbered; texts without a letter go, and a missing ``lang`` is filled in."""
    bound_batches(spark)
    model = language_id.fit_language_model(docs.filter(~held_out()))
    found = docs.withColumn("_found", model.predict(F.col("text")))
    # Without a labelled text to learn from, every text with a letter may be in a language.
    known = F.col("_found.lang") != language_id.UNKNOWN if model.languages else language_id.has_letter(F.col("text"))
    return found.filter(known).withColumns({
        "lang": F.coalesce("lang", "_found.lang"), "row_id": F.monotonically_increasing_id()}).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occur before; one of which no text is left goes."""
    bound_batches(spark)
    left = line_dedup.drop_repeated_lines(docs.withColumns({"_named": F.col("doc_id"), "doc_id": F.col("row_id")})).filter(
        F.length(F.trim("text")) > 0)
    return left.withColumns({
        "doc_id": F.col("_named"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}).select(*COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; one without an id comes last."""
    bound_batches(spark)
    found = ngram_join.similar_documents(docs.select(F.col("row_id").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row_id"), "component_id").join(docs.select("row_id", "doc_id"), "row_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    first = found.groupBy("component_id").agg(F.min(order).alias("first")).select("first.row_id")
    return docs.join(first, "row_id", "left_semi").select(*COLUMNS)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, to the nearest whole copy."""
    mixed = mixing.mix_sources(docs.select(F.col("row_id").alias("doc_id"), "text", "source"))[0].filter("taken > 0")
    copies = mixed.select(F.col("doc_id").alias("row_id"), F.round(F.col("taken") / F.col("size")).cast("int").alias("_copies"))
    wanted = docs.join(copies.filter("_copies > 0"), "row_id")
    return wanted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    bound_batches(spark)
    encoded = docs.withColumn("_made", bpe.round_trip(F.col("text"), bpe.default_ranks()))
    same = F.col("_made.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select(
        "doc_id", "lang", "source", F.size("_made.ids").cast("bigint").alias("n_tokens"),
        F.col("_made.ids").alias("token_ids"), same.alias("decodes"))


STAGES = [
    ("known languages", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("source mix", mix_by_weight),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
