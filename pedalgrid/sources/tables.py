"""Typed reads of landed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalgrid.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table ``<root>/<name>.parquet`` with its explicit schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Landing:
    """The landed tables below one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
