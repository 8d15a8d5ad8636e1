"""Table writers for cleaned trips and published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pedalgrid.operators.clean import CLEAN_COLUMNS, CleanTrips
from pedalgrid.schemas import CLEAN_TRIPS


def write_clean_trips(result: CleanTrips, out_dir: str) -> dict[str, str]:
    """Write clean and quarantined lines in one pass over the trips.

    The output is partitioned by ``status`` and ``archive_name``; the
    ``status=clean`` folder is the clean trips table partitioned by archive
    and ``status=quarantine`` holds rejected lines with their ``reason``.
    """
    lines = result.lines.select(
        *CLEAN_COLUMNS,
        "line_no",
        F.col("_start_text").alias("start_time_text"),
        F.col("_end_text").alias("end_time_text"),
        "reason",
        F.when(F.col("reason").isNull(), "clean").otherwise("quarantine").alias("status"),
    )
    lines.write.mode("overwrite").partitionBy("status", "archive_name").parquet(out_dir)
    return {"clean": f"{out_dir}/status=clean", "quarantine": f"{out_dir}/status=quarantine"}


def read_clean_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean lines below ``out_dir``; none if no line was clean."""
    schema = StructType([*CLEAN_TRIPS.fields, StructField("status", StringType())])
    return spark.read.schema(schema).parquet(out_dir).filter("status = 'clean'").select(*CLEAN_COLUMNS)
