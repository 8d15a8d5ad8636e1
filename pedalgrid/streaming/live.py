"""Live ridership from a stream of landed trip lines (Structured Streaming).

Trip lines arrive as files; each micro-batch goes through ``foreachBatch``:

1. drop lines missing the start station (as batch cleaning does);
2. keep the first line per trip key. Keys of earlier batches go through the same
   shuffle and sort, and sort first, so a line that repeats one is dropped. Only
   keys of the batch's own files, in its range of trip ids, are read again;
3. write the new first lines once, to a table partitioned by batch;
4. apply the row rules (parseable times, user type, year);
5. write each live aggregate's partial sums for this batch.

Every write replaces exactly the partitions of its ``batch_id``, and the
lookup of keys only trusts earlier batches. A batch replayed after a
stop or a lost executor therefore rewrites its own output instead of adding
to it, and the checkpointed file offsets make sure no file is skipped. The
final aggregate is the sum of the partials, so lateness never drops a line.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pedalgrid.functions.timefns import parse_wall_clock
from pedalgrid.operators.clean import SORTED_TRIP_KEY, TRIP_KEY, drop_missing, keep_first, quarantine_reason
from pedalgrid.schemas import CLEAN_TRIPS, TRIP_RECORDS
from pedalgrid.session import deal

LINES = StructType([*TRIP_RECORDS.fields, StructField("batch_id", LongType())])
Partial = Callable[[DataFrame], DataFrame]


def trip_line_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                     files_per_batch: int = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """Streaming read of landed trip-line Parquet files in ``folder``.

    With ``bytes_per_batch`` a micro-batch takes files up to
    that size, however many they are, and ``files_per_batch`` doesn't count.
    """
    limit = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    return (spark.readStream.schema(TRIP_RECORDS)
            .option(*limit)
            .option("pathGlobFilter", pattern)
            .parquet(folder))


@dataclass
class LiveAggregate:
    """A live output: per-batch partial rows, their keys and additive measures."""

    name: str
    partial: Partial
    keys: list[str]
    measures: list[str]


class FirstLineBatches:
    """``foreachBatch`` handler keeping each trip key's first line across batches."""

    def __init__(self, out_dir: str, aggregates: list[LiveAggregate]):
        self.out_dir = out_dir.rstrip("/")
        self.aggregates = aggregates

    @property
    def lines_path(self) -> str:
        return f"{self.out_dir}/first_lines"

    def partial_path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = spark.read.schema(LINES)
        lines = drop_missing(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        files = lines.groupBy("archive_name", "member_name").agg(
            F.count(F.lit(1)).alias("lines"), F.min("trip_id").alias("first"), F.max("trip_id").alias("last")).collect()
        rows = sum(f["lines"] for f in files)
        if batch_id:
            wanted = F.lit(False)
            for f in files:
                ids = F.col("trip_id").between(f["first"], f["last"]) | F.col("trip_id").isNull()
                wanted = wanted | (F.col("archive_name").eqNullSafe(f["archive_name"])
                                   & F.col("member_name").eqNullSafe(f["member_name"]) & ids)
            seen = stored.parquet(self.lines_path).filter((F.col("batch_id") < batch_id) & wanted).select(*TRIP_KEY, "batch_id")
            rows += seen.count()
            lines = lines.unionByName(seen, allowMissingColumns=True)
        # Every use of a batch reads its files anew, so the lines are written first and read back for the rest.
        first = keep_first(deal(lines, SORTED_TRIP_KEY, rows), SORTED_TRIP_KEY, ["batch_id", "line_no"])
        self._write(first.filter(F.col("batch_id") == batch_id), self.lines_path, ["batch_id"])
        typed = stored.parquet(self.lines_path).filter(F.col("batch_id") == batch_id).drop("batch_id").withColumns({
            "start_time": parse_wall_clock("start_time"),
            "end_time": parse_wall_clock("end_time"),
        }).withColumn("reason", quarantine_reason())
        clean = typed.filter(F.col("reason").isNull()).drop("reason", "line_no")
        for agg in self.aggregates:
            part = agg.partial(clean).withColumn("batch_id", F.lit(batch_id))
            self._write(part, self.partial_path(agg.name), ["batch_id"])

    @staticmethod
    def _write(df: DataFrame, path: str, partition_by: list[str]) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(*partition_by).parquet(path))

    def result(self, spark: SparkSession, agg: LiveAggregate) -> DataFrame:
        """The aggregate so far: partial sums folded over all committed batches."""
        schema = agg.partial(spark.createDataFrame([], CLEAN_TRIPS)).schema
        parts = spark.read.schema(schema).parquet(self.partial_path(agg.name))
        return parts.groupBy(*agg.keys).agg(
            *[F.sum(m).cast("bigint").alias(m) for m in agg.measures]
        )


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every file available now, then stop; progress lives in ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
