"""CSV tables with a header whose types are found in the text itself."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OPTIONS = {"header": True, "escape": '"', "nullValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
WHOLE = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def write_csv(df: DataFrame, path: str, compression: str = "none", rows_per_file: int = 1_000_000) -> None:
    """``df`` as CSV files with a header each; NULL, NaN and empty texts are empty fields."""
    numbers = {n: F.nanvl(F.col(f"`{n}`"), F.lit(None)).alias(n) for n, t in df.dtypes if t in ("double", "float")}
    df.select(*[numbers.get(n, F.col(f"`{n}`")) for n in df.columns]).write.options(**OPTIONS).option(
        "maxRecordsPerFile", rows_per_file).csv(path, compression=compression)


def read_inferred_csv(spark: SparkSession, path: str, dates: Sequence[str] = ("date",)) -> DataFrame:
    """The rows of plain or compressed CSV files below ``path``, typed by their text.

    Names are the header's in lower case. Columns named in ``dates`` are dates.
    Of the others, a column is bigint if every value present is a whole number
    within its range, double if all are numbers and one has a decimal point,
    else string. Empty fields are no values. One aggregation over the text finds all types.
    """
    text = spark.read.options(**OPTIONS).option("multiLine", True).option("inferSchema", False).csv(path)
    text = text.toDF(*[c.lower() for c in text.columns])
    names = [c for c in text.columns if c not in dates]
    if not text.columns:
        return text

    def present(name: str) -> Column:
        return F.nullif(F.col(f"`{name}`"), F.lit(""))

    def kind(name: str) -> Column:
        c = present(name)
        all_of = lambda test: F.coalesce(F.bool_and(F.when(c.isNotNull(), test)), F.lit(True))
        return F.when(all_of(c.rlike(WHOLE) & c.try_cast("bigint").isNotNull()), "bigint").when(
            all_of(c.rlike(NUMBER)) & F.bool_or(c.contains(".")), "double").otherwise("string").alias(name)

    found = text.agg(F.lit(True).alias("_"), *[kind(n) for n in names]).first()
    kinds = {**{n: found[i + 1] for i, n in enumerate(names)}, **dict.fromkeys(dates, "date")}
    return text.select(*[
        F.col(f"`{n}`") if kinds[n] == "string" else present(n).cast(kinds[n]).alias(n) for n in text.columns])
