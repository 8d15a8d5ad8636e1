"""Warehouse-style writers over path-based Parquet tables.

Tables are folders of Parquet files. Writers only use Spark's own save
modes on the table they are asked to write; nothing else is removed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pedalgrid.operators.quality import ContractViolation, enforce
from pedalgrid.session import materialize


# Fields keep their outer spaces, quotes and line breaks; a quote is doubled.
CSV_OPTIONS = {
    "header": True, "nullValue": "\\N", "escape": '"', "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds data; what a stopped first write leaves behind is no table."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and any(not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], report: DataFrame | None = None) -> None:
    """Overwrite a partitioned table, refusing to write when ``report`` fails."""
    if report is not None:
        enforce(report)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; all other partitions stay.

    Rerunning after a stop rewrites the same partitions again, so a resumed
    refresh neither duplicates nor loses an archive.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Recreate a typed table with ``df``'s columns, then append its rows.

    Running twice leaves the same rows: the create step replaces the table.
    """
    df.limit(0).write.mode("overwrite").parquet(path)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass
class AppendResult:
    appended: int
    rejected: DataFrame
    refused: bool


def unique_append(batch: DataFrame, path: str, keys: Sequence[str]) -> AppendResult:
    """Append rows whose key is not yet stored; refuse a batch that repeats a key.

    ``rejected`` holds the keys that keep rows out: those already in the table,
    or those repeated in a refused batch. The batch is computed once.
    """
    spark = batch.sparkSession
    batch = materialize(batch, "append_batch")
    repeats = batch.groupBy(*keys).count().filter("count > 1").select(*keys)
    if not repeats.isEmpty():
        return AppendResult(0, repeats, True)
    if not table_exists(spark, path):
        # Nothing is stored yet, so every row is new.
        batch.write.mode("overwrite").parquet(path)
        return AppendResult(batch.count(), batch.select(*keys).limit(0), False)
    target = spark.read.schema(batch.schema).parquet(path).select(*keys)
    # Which rows are new is settled before the table changes.
    marked = materialize(batch.join(target.withColumn("_stored", F.lit(True)), list(keys), "left"), "append_marked")
    fresh = marked.filter("_stored IS NULL").select(*batch.columns)
    fresh.write.mode("append").parquet(path)
    return AppendResult(fresh.count(), marked.filter("_stored").select(*keys), False)


def retype_columns(spark: SparkSession, path: str, schema: StructType, columns: Sequence[str]) -> DataFrame:
    """Change stored double columns to bigint, in place, or fail and keep the table.

    A value that is not integral or lies outside the bigint range fails the
    change before anything is written.
    """
    df = spark.read.schema(schema).parquet(path)
    lo, hi = -9.2e18, 9.2e18
    bad = F.lit(False)
    for c in columns:
        x = F.col(c)
        bad = bad | (x.isNotNull() & (F.isnan(x) | (x != F.floor(x)) | (x < lo) | (x > hi)))
    n_bad = df.filter(bad).count()
    if n_bad:
        raise ContractViolation(f"{n_bad} rows hold values that are not whole numbers in range")
    retyped = materialize(df.withColumns({c: F.col(c).cast("bigint") for c in columns}), "retype")
    retyped.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def export_csv_chunks(df: DataFrame, path: str, rows_per_file: int, columns: Sequence[str] | None = None) -> None:
    """Gzip CSV files with a header each, at most ``rows_per_file`` rows per file.

    NULL is written as ``\\N`` and timestamps as ``yyyy-MM-dd HH:mm:ss``.
    """
    out = df.select(*(columns or df.columns))
    (out.write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .options(**CSV_OPTIONS)
        .option("quoteAll", True)
        .option("compression", "gzip")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path))


def read_csv_chunks(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exported files back by position with the typed schema.

    Each row also carries ``_file`` and ``_corrupt``; a row with a wrong field
    count or an uncastable value has ``_corrupt`` set.
    """
    with_corrupt = StructType(list(schema.fields) + [StructField("_corrupt", StringType(), True)])
    raw = (spark.read.schema(with_corrupt)
           .options(**CSV_OPTIONS)
           .option("multiLine", True)
           .option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_corrupt")
           .option("enforceSchema", True)
           .csv(path))
    return raw.withColumn("_file", F.col("_metadata.file_path"))


@dataclass
class LoadResult:
    loaded: int
    bad_files: list[str]


def bulk_load(files: DataFrame, schema: StructType, target: str, keys: Sequence[str],
              strict: bool = False) -> LoadResult:
    """Insert rows of well-formed files whose key is not yet in ``target``.

    A file holding any malformed row inserts nothing; with ``strict`` the
    load fails instead.
    """
    spark = files.sparkSession
    cols = [f.name for f in schema.fields]
    checked = materialize(files, "load_checked")
    bad = [r["_file"] for r in checked.filter(F.col("_corrupt").isNotNull()).select("_file").distinct().collect()]
    if bad and strict:
        raise ContractViolation(f"malformed rows in {len(bad)} files: {bad[:3]}")
    good = checked.filter(~F.col("_file").isin(*bad)) if bad else checked
    if not table_exists(spark, target):
        good = good.select(*cols)
        good.write.mode("overwrite").parquet(target)
        return LoadResult(good.count(), bad)
    stored = spark.read.schema(schema).parquet(target).select(*keys)
    fresh = materialize(good.select(*cols).join(stored, list(keys), "left_anti"), "load_fresh")
    fresh.write.mode("append").parquet(target)
    return LoadResult(fresh.count(), bad)
