"""Load delivered trip files into a trips table and account for every record.

Below the target folder, ``trips`` holds the clean trips and ``quarantine`` the
unreadable and invalid records with their position and reason. Both are
partitioned by ``file_id``, and a load replaces the partitions of its own files:
loading a file again, or once more after a stop, adds nothing. A file that comes
again with no trip left keeps the trips of its last version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.functions.text import present_name
from pedalgrid.operators.clean import quarantine_reason
from pedalgrid.session import materialize
from pedalgrid.sinks.warehouse import overwrite_partitions
from pedalgrid.sources.archives import TRIP_COLUMNS
from pedalgrid.sources.trip_files import file_pieces, file_records, typed_records

FILE = ["file_id", "member_name"]
NEEDED = ["trip_id", "trip_duration", "start_time", "end_time", "user_type"]
FATES = ["unreadable", "no_station", "repeated", "invalid", "loaded"]


def judged_records(records: DataFrame) -> DataFrame:
    """Typed ``records`` with their ``fate``, one of ``FATES``, and the ``reason`` of unreadable and invalid ones."""
    readable = F.col("reason").isNull()
    placed = F.col("start_station_id").isNotNull() & present_name("start_station_name")
    # Records that are out already stand alone, so that they don't gather under one empty key.
    alone = F.when(~(readable & placed), F.col("record_no"))
    copies = Window.partitionBy(*FILE, "trip_id", "start_time", alone).orderBy("record_no")
    gaps = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in NEEDED])
    invalid = F.when(gaps != "", F.concat(F.lit("missing: "), gaps)).otherwise(quarantine_reason())
    fate = (F.when(~readable, "unreadable").when(~placed, "no_station").when(F.col("_copy") > 1, "repeated")
            .when(invalid.isNotNull(), "invalid").otherwise("loaded"))
    return records.withColumn("_copy", F.row_number().over(copies)).withColumn("fate", fate).withColumn(
        "reason", F.when(F.col("fate") == "invalid", invalid).otherwise(F.col("reason"))).drop("_copy")


def load_trip_files(files: DataFrame, folder: str) -> DataFrame:
    """Load ``files`` (file_id, file_name, content) below ``folder``; returns the number of records by fate.

    There is one row per plain file and archive member with a header, even if no record follows.
    """
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = materialize(file_pieces(files), "file_pieces")
    judged = materialize(judged_records(typed_records(file_records(pieces.repartition(tasks)))), "judged_records")
    for name, rows in (
        ("trips", judged.filter("fate = 'loaded'").select(*FILE, "record_no", *[c for c, _ in TRIP_COLUMNS])),
        ("quarantine", judged.filter("fate IN ('unreadable', 'invalid')").select(*FILE, "record_no", "reason", "fields")),
    ):
        # Rows of a file come together, in parts of bounded size, so no task writes a bit of every file.
        overwrite_partitions(rows.hint("rebalance", "file_id"), f"{folder}/{name}", ["file_id"])
    listed = pieces.select(*FILE).distinct().withColumn("fate", F.lit(None).cast("string"))
    return judged.select(*FILE, "fate").unionByName(listed).groupBy(*FILE).agg(
        F.count("fate").alias("num_records"), *[F.count_if(F.col("fate") == f).alias(f"num_{f}") for f in FATES])
