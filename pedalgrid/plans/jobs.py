"""End-to-end jobs that write tables: first load, refresh, publish, export, load.

Each job writes below a fresh folder of the shared work directory (or a
folder the caller names) and returns what it wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.operators import facts as fa
from pedalgrid.operators import marts as mt
from pedalgrid.operators import refresh as rf
from pedalgrid.operators import ridership as rc
from pedalgrid.operators.clean import CLEAN_COLUMNS, TRIP_KEY
from pedalgrid.operators.quality import ContractViolation, enforce
from pedalgrid.plans.context import Context
from pedalgrid.schemas import CLEAN_TRIPS
from pedalgrid.session import run_dir
from pedalgrid.sinks import warehouse as wh
from pedalgrid.sinks.reports import write_report
from pedalgrid.sources.manifest import DEFAULT_YEARS, listing, resource_manifest

STORED_COLUMNS = [
    *rc.CUBE_KEYS, "num_trips", "trip_duration", "num_stations", "num_docks",
    "downloaded_file", "last_modified_timestamp",
]


# Ridership cube: first load and incremental refresh ---------------------------

def first_load(ctx: Context, path: str, listed: DataFrame, archives: Sequence[str] | None = None) -> DataFrame:
    """Contract-checked write of the cube partitioned by archive.

    ``listed`` supplies each archive's published time; ``archives`` limits
    the trips read (all when None). The write is refused, leaving no table,
    when any row breaks the cube contract.
    """
    trips = ctx.trips
    if archives is not None:
        trips = trips.filter(F.col("archive_name").isin(*archives))
    cube = rc.ridership_cube(rc.join_stations(
        trips.select("start_station_name", "start_time", "user_type", "trip_duration",
                     "archive_name", "member_name"),
        ctx.dimension,
        columns=["station_id", "capacity", *rc.FLAG_COLUMNS, "neigh_colleges_univs", "area_name"],
    ))
    stamped = ctx.keep(rf.stamp_archives(cube, listed).select(*STORED_COLUMNS))
    wh.write_partitioned(stamped, path, ["zip_file"], report=rf.cube_contract_report(stamped))
    return ctx.spark.read.parquet(path)


def cube_first_load(spark: SparkSession, root: str) -> DataFrame:
    """First write of the cube, stamped with the latest listing's times."""
    ctx = Context(spark, root)
    path = run_dir(spark, "cube") + "/cube"
    stored = first_load(ctx, path, listing(ctx.t.archive_manifest))
    return stored.select(*rc.CUBE_KEYS, "num_trips", "downloaded_file", "last_modified_timestamp")


def _stored_from_earlier_listing(ctx: Context) -> tuple[str, DataFrame]:
    path = run_dir(ctx.spark, "cube") + "/cube"
    first_load(ctx, path, listing(ctx.t.archive_manifest, latest=False))
    return path, ctx.spark.read.parquet(path)


def refresh_status(spark: SparkSession, root: str) -> DataFrame:
    """Status of each archive of the latest listing against a cube stored earlier."""
    ctx = Context(spark, root)
    _, stored = _stored_from_earlier_listing(ctx)
    return rf.refresh_status(resource_manifest(ctx.t.archive_manifest), stored)


def refresh(ctx: Context, path: str | None, years: Sequence[int] = DEFAULT_YEARS,
            write: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rebuild the stored cube at ``path`` for new or republished archives only.

    Returns (status, refreshed rows, audit); ``write=False`` computes the
    rows without replacing partitions. The status is collected before
    anything is written, because the write replaces partitions it reads.
    A second run with the same inputs finds nothing outdated. New rows that
    fail the audit replace nothing.
    """
    spark = ctx.spark
    listed = resource_manifest(ctx.t.archive_manifest, years)
    stored = spark.read.parquet(path) if path and wh.table_exists(spark, path) else None
    status = ctx.keep(rf.refresh_status(listed, stored))
    outdated = [r["trips_file_name"] for r in status.filter("parquet_file_outdated").collect()]
    if not outdated:
        empty = spark.createDataFrame([], stored.schema) if stored is not None else None
        new_rows = empty if empty is not None else spark.createDataFrame(
            [], "zip_file string, csv_file string, user_type string, downloaded_file boolean, "
                "last_modified_timestamp timestamp_ntz")
        return status, new_rows, rf.refresh_audit(new_rows, status)
    trips = ctx.trips.filter(F.col("archive_name").isin(*outdated))
    cube = rc.ridership_cube(rc.join_stations(
        trips.select("start_station_name", "start_time", "user_type", "trip_duration",
                     "archive_name", "member_name"),
        ctx.dimension,
        columns=["station_id", "capacity", *rc.FLAG_COLUMNS, "neigh_colleges_univs", "area_name"],
    ))
    new_rows = ctx.keep(rf.stamp_archives(cube, listed).select(*STORED_COLUMNS))
    enforce(rf.cube_contract_report(new_rows))
    audit = ctx.keep(rf.refresh_audit(new_rows, status))
    if not audit.filter("NOT ok").isEmpty():
        write_report(audit, "failed_refreshes")
        raise ContractViolation("the refreshed rows fail their audit; nothing was replaced (report failed_refreshes)")
    if path and write:
        wh.overwrite_partitions(new_rows, path, ["zip_file"])
    return status, new_rows, audit


def ridership_cube_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stored cube after refreshing the archives the latest listing changed."""
    ctx = Context(spark, root)
    path, _ = _stored_from_earlier_listing(ctx)
    refresh(ctx, path)
    return spark.read.parquet(path).select(*STORED_COLUMNS)


def refresh_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of a refresh's new rows against the archive status."""
    ctx = Context(spark, root)
    path, _ = _stored_from_earlier_listing(ctx)
    _, _, audit = refresh(ctx, path)
    return audit


REPLACE_COLUMNS = [*rc.CUBE_KEYS, "num_trips"]


def _stored_and_new(ctx: Context) -> tuple[str, DataFrame, DataFrame]:
    path, stored = _stored_from_earlier_listing(ctx)
    stored = ctx.keep(stored)
    _, new_rows, _ = refresh(ctx, path, write=False)
    return path, stored, new_rows


def replace_by_archive(spark: SparkSession, root: str) -> DataFrame:
    """Stored cube with every archive of the new rows replaced whole."""
    ctx = Context(spark, root)
    path, _, new_rows = _stored_and_new(ctx)
    wh.overwrite_partitions(new_rows, path, ["zip_file"])
    return spark.read.parquet(path).select(*REPLACE_COLUMNS)


def unrefreshed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored cube rows of archives absent from the new rows."""
    ctx = Context(spark, root)
    _, stored, new_rows = _stored_and_new(ctx)
    return rf.unrefreshed_rows(stored, new_rows).select(*REPLACE_COLUMNS)


# Station and fact tables --------------------------------------------------------

def station_table_publish(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stations table with the station dimension and read it back."""
    ctx = Context(spark, root)
    table = wh.publish_table(ctx.dimension, run_dir(spark, "stations") + "/stations")
    return table.select("station_id", "name", "area_name", "capacity", "phone")


APPEND_KEYS = list(fa.FACT_KEYS)


def _archive_batches(ctx: Context) -> list[tuple[str, DataFrame]]:
    trips = ctx.keep(ctx.trips.select(
        "archive_name", "start_station_name", "start_time", "end_station_id", "end_station_name", "end_time", "user_type"))
    archives = [r["archive_name"] for r in trips.select("archive_name").distinct().orderBy("archive_name").collect()]
    complete = fa.with_complete_end(trips)
    return [
        (a, fa.station_hour_stats(fa.trip_ends(complete.filter(F.col("archive_name") == a))))
        for a in archives
    ]


def fact_unique_append(spark: SparkSession, root: str) -> DataFrame:
    """Facts table after appending every archive's batch twice: each key once.

    Report ``rejected_fact_keys`` lists the keys that kept rows out, with their
    archive and whether they had its whole batch refused.
    """
    ctx = Context(spark, root)
    path = run_dir(spark, "facts") + "/station_hour"
    batches = [(archive, ctx.keep(batch)) for archive, batch in _archive_batches(ctx)]
    for _ in range(2):
        for archive, batch in batches:
            result = wh.unique_append(batch, path, APPEND_KEYS)
            write_report(result.rejected.select(
                "*", F.lit(archive).alias("archive_name"), F.lit(result.refused).alias("refused")), "rejected_fact_keys")
    return spark.read.parquet(path).select(*APPEND_KEYS, "num_trips")


RETYPED = ["num_trips", "duration_min", "duration_max", "hour"]


def fact_table_retype(spark: SparkSession, root: str) -> DataFrame:
    """Store facts with four float columns, then change them to bigint in place."""
    ctx = Context(spark, root)
    path = run_dir(spark, "facts") + "/station_hour_float"
    floats = ctx.facts.withColumns({c: F.col(c).cast("double") for c in RETYPED})
    floats.write.mode("overwrite").parquet(path)
    table = wh.retype_columns(spark, path, floats.schema, RETYPED)
    return table.select(*fa.FACT_KEYS, "num_trips", "duration_min", "duration_max")


FACT_TABLE_KEYS = [*fa.FACT_KEYS, "station_id", "area_name"]


def build_station_facts(ctx: Context, out: str) -> dict[str, tuple[DataFrame, str]]:
    """Publish area profile, station dimension and station-hour facts.

    Dimension tables are replaced; facts are appended without repeating a
    key, so a rerun after a stop ends with the same tables.
    """
    published = {
        "area_profile": (ctx.area_profile, f"{out}/area_profile"),
        "stations": (ctx.dimension, f"{out}/stations"),
    }
    for frame, path in published.values():
        wh.publish_table(frame, path)
    wh.unique_append(ctx.facts, f"{out}/station_hour", FACT_TABLE_KEYS)
    published["station_hour"] = (ctx.facts, f"{out}/station_hour")
    return published


def reconcile(spark: SparkSession, tables: dict[str, tuple[DataFrame, str]],
              expected: dict[str, int] | None = None) -> DataFrame:
    """Per table: source and target row and column counts and column order."""
    expected = expected or {}
    rows = []
    for name, (source, path) in tables.items():
        target = spark.read.parquet(path)
        s_rows, t_rows = source.count(), target.count()
        same = source.columns == target.columns
        exp = expected.get(name)
        ok = s_rows == t_rows and len(source.columns) == len(target.columns) and same and (
            exp is None or t_rows == exp)
        rows.append((name, s_rows, t_rows, len(source.columns), len(target.columns), same, exp, ok))
    schema = ("table_name string, source_rows bigint, target_rows bigint, source_columns bigint, "
              "target_columns bigint, same_order boolean, expected_rows bigint, ok boolean")
    return spark.createDataFrame(rows, schema)


def station_facts_build(spark: SparkSession, root: str) -> DataFrame:
    """Publish the area, station and station-hour tables; return the facts."""
    ctx = Context(spark, root)
    out = run_dir(spark, "warehouse")
    tables = build_station_facts(ctx, out)
    enforce_rows = reconcile(spark, tables, {"area_profile": 140})
    if enforce_rows.filter(~F.col("ok")).count():
        raise AssertionError("published tables do not reconcile with their sources")
    return spark.read.parquet(tables["station_hour"][1])


EXPORT_ROWS_PER_FILE = 380_000


def trip_fact_export(spark: SparkSession, root: str, rows_per_file: int = EXPORT_ROWS_PER_FILE) -> DataFrame:
    """Export clean trips as gzip CSV chunks and read every file back."""
    ctx = Context(spark, root)
    path = run_dir(spark, "export") + "/trips"
    wh.export_csv_chunks(ctx.trips, path, rows_per_file, CLEAN_COLUMNS)
    return wh.read_csv_chunks(spark, path, CLEAN_TRIPS).drop("_corrupt", "_file")


LOADED_COLUMNS = ["trip_id", "trip_duration", "start_time", "start_station_name", "user_type",
                  "archive_name", "member_name"]


def load_trips(ctx: Context, out: str) -> tuple[DataFrame, str, wh.LoadResult]:
    export = f"{out}/export"
    target = f"{out}/trips_table"
    trips = ctx.keep_trips()
    wh.export_csv_chunks(trips, export, EXPORT_ROWS_PER_FILE, CLEAN_COLUMNS)
    files = wh.read_csv_chunks(ctx.spark, export, CLEAN_TRIPS)
    result = wh.bulk_load(files, CLEAN_TRIPS, target, TRIP_KEY)
    return trips, target, result


def trip_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Load exported trip files into an empty typed table; reconcile with the clean trips."""
    ctx = Context(spark, root)
    source, target, result = load_trips(ctx, run_dir(spark, "load"))
    if result.bad_files:
        raise AssertionError(f"malformed export files: {result.bad_files[:3]}")
    table = spark.read.parquet(target)
    if table.count() != source.count():
        raise AssertionError("loaded rows do not reconcile with the clean trips")
    return table.select(*LOADED_COLUMNS)


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile every table the facts build and the trip load publish."""
    ctx = Context(spark, root)
    out = run_dir(spark, "warehouse")
    # The load keeps the clean trips, and the facts are built from them.
    source, target, _ = load_trips(ctx, out)
    tables = build_station_facts(ctx, out)
    tables["trips"] = (source, target)
    return reconcile(spark, tables, {"area_profile": 140})


def ridership_marts_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the scorecard, daily, hourly, weekday and weather marts.

    Returns one row per published mart with its location and row count.
    """
    from pedalgrid.plans.reports import _daily_weather

    ctx = Context(spark, root)
    out = run_dir(spark, "marts")
    marts = {
        "scorecard": ctx.scorecard,
        "daily": ctx.daily_by_user,
        "hourly": ctx.hourly,
        "weekday": mt.weekday_profile(ctx.daily_by_user),
        "weather": _daily_weather(ctx).select("area_name", "user_type", "date", "num_trips", "tavg"),
    }
    rows = []
    for name, frame in marts.items():
        path = f"{out}/{name}"
        frame.write.mode("overwrite").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "mart string, path string, rows bigint")

