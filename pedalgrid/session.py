"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables (stations, areas, polygon edges, weather sites) are
# broadcast only when a count proves them below this many rows; above it the
# join falls back to a shuffle join, which AQE may still re-plan.
BROADCAST_MAX_ROWS = 2_000_000
# Rows that one task sorts or joins at once.
TASK_ROWS = 500_000


def work_dir(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and intermediate tables.

    This is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pedalgrid-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a shared folder is needed for "
            "intermediate tables on a cluster"
        )
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the work folder for one run of a job."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table in the work folder and read it back.

    This cuts lineage like a reliable checkpoint, and the files live in the
    shared folder, so a lost executor does not send later jobs back to the
    raw input. Unlike an eager checkpoint of an uncached plan, which runs the
    plan once to count and again to write, the plan runs once; later reads
    prune columns, and the optimizer plans joins with real file sizes.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def deal(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df`` partitioned by ``keys``, with about ``TASK_ROWS`` of its ``rows`` in each partition at most.

    The number of partitions is fixed, as Spark would join small ones by their
    compressed size, and the rows take many times that in a task's memory.
    """
    return df.repartition(max(rows // TASK_ROWS + 1, df.sparkSession.sparkContext.defaultParallelism), *keys)


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when a count proves ``df`` at most ``max_rows`` rows."""
    return df.count() <= max_rows


def hint_broadcast(df: DataFrame, small: bool) -> DataFrame:
    """``broadcast(df)`` when ``small`` was proven, else ``df`` unchanged."""
    return F.broadcast(df) if small else df


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``broadcast(df)`` when a count proves it small, else ``df``.

    The count is one cheap job over a dimension-sized input; callers persist
    the input first when it is expensive to recompute.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df

