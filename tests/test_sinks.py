"""Table writers: unique append, CSV export round trip, retype, bulk load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pedalgrid.operators.quality import ContractViolation
from pedalgrid.plans.context import Context
from pedalgrid.plans.jobs import load_trips
from pedalgrid.sinks import warehouse as wh

ROWS = [(1, "a", 1.0), (2, "b", None), (3, None, 3.0)]
SCHEMA = "k long, s string, x double"


def test_unique_append_skips_stored_keys_and_refuses_repeats(spark, tmp_path):
    path = str(tmp_path / "facts")
    first = wh.unique_append(spark.createDataFrame(ROWS, SCHEMA), path, ["k"])
    assert first.appended == 3 and not first.refused
    again = wh.unique_append(spark.createDataFrame(ROWS + [(4, "d", 4.0)], SCHEMA), path, ["k"])
    assert again.appended == 1
    assert sorted(r.k for r in again.rejected.collect()) == [1, 2, 3]
    repeated = wh.unique_append(spark.createDataFrame([(5, "e", 1.0), (5, "f", 2.0)], SCHEMA), path, ["k"])
    assert repeated.refused and repeated.appended == 0
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4]


def test_csv_export_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS * 5, SCHEMA).withColumn(
        "t", F.to_timestamp_ntz(F.lit("2021-03-04 05:06:07"))
    )
    path = str(tmp_path / "export")
    wh.export_csv_chunks(df, path, rows_per_file=4)
    back = wh.read_csv_chunks(spark, path, df.schema)
    assert back.filter(F.col("_corrupt").isNotNull()).select("k", "_corrupt").collect() == []
    got = back.drop("_corrupt", "_file")
    assert got.exceptAll(df).count() == 0 and df.exceptAll(got).count() == 0
    assert back.select("_file").distinct().count() >= 4


def test_retype_refuses_fractions_and_keeps_table(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "a", 2.0), (2, "b", None)], SCHEMA).write.parquet(path)
    schema = spark.read.parquet(path).schema
    out = wh.retype_columns(spark, path, schema, ["x"])
    assert dict(out.dtypes)["x"] == "bigint"
    assert sorted((r.k, r.x) for r in out.collect()) == [(1, 2), (2, None)]

    path2 = str(tmp_path / "t2")
    spark.createDataFrame([(1, "a", 2.5)], SCHEMA).write.parquet(path2)
    with pytest.raises(ContractViolation):
        wh.retype_columns(spark, path2, spark.read.parquet(path2).schema, ["x"])
    assert spark.read.parquet(path2).first().x == 2.5


def test_bulk_load_skips_files_with_bad_rows(spark, tmp_path):
    good, bad = tmp_path / "in" / "good.csv", tmp_path / "in" / "bad.csv"
    good.parent.mkdir()
    good.write_text("k,s,x\n1,a,1.0\n2,\\N,2.0\n")
    bad.write_text("k,s,x\n3,c,not-a-number\n4,d,4.0\n")
    schema = spark.createDataFrame([], SCHEMA).schema
    files = wh.read_csv_chunks(spark, str(tmp_path / "in"), schema)
    target = str(tmp_path / "target")
    result = wh.bulk_load(files, schema, target, ["k"])
    assert len(result.bad_files) == 1 and result.bad_files[0].endswith("bad.csv")
    assert result.loaded == 2
    assert wh.bulk_load(files, schema, target, ["k"]).loaded == 0
    with pytest.raises(ContractViolation):
        wh.bulk_load(files, schema, target, ["k"], strict=True)


def test_trips_are_cleaned_once_for_a_load(spark, small, tmp_path):
    source, target, result = load_trips(Context(spark, small), str(tmp_path))
    assert not any("trip_records" in f for f in source.inputFiles())
    stored = spark.read.parquet(target)
    assert result.loaded == stored.count() == source.count() and source.exceptAll(stored).count() == 0


def test_tables_built_after_the_load_use_its_clean_trips(spark, data_dir, tmp_path):
    ctx = Context(spark, f"{data_dir}/sf0.001")
    trips, _, _ = load_trips(ctx, str(tmp_path / "load"))
    assert "Window" not in ctx.trips._jdf.queryExecution().optimizedPlan().toString()
    assert ctx.trips.count() == trips.count() > 0
