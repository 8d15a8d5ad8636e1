"""Text survives export and load, and odd records are read as they are."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pedalgrid.functions.geo import point_literal_lat, point_literal_lon
from pedalgrid.operators.areas import census_profile_transpose
from pedalgrid.plans import streams
from pedalgrid.sinks import warehouse as wh
from pedalgrid.sources.tables import read_table


def test_names_survive_export_and_load(spark, tmp_path):
    schema = StructType([StructField("id", LongType()), StructField("name", StringType())])
    names = ["Kellet / Pellow ", "  two", 'the "old" yard', "back\\slash", "one\nline more", "a,b", "é – ü", None]
    rows = spark.createDataFrame(list(enumerate(names)), schema)
    wh.export_csv_chunks(rows, str(tmp_path / "csv"), 3)
    files = wh.read_csv_chunks(spark, str(tmp_path / "csv"), schema)
    loaded = wh.bulk_load(files, schema, str(tmp_path / "table"), ["id"])
    assert loaded.bad_files == [] and loaded.loaded == len(names)
    got = spark.read.parquet(str(tmp_path / "table")).orderBy("id").collect()
    assert [r["name"] for r in got] == names


def test_half_written_folder_is_no_table(spark, tmp_path):
    (tmp_path / "cube" / "_temporary").mkdir(parents=True)
    assert not wh.table_exists(spark, str(tmp_path / "cube"))
    spark.range(1).write.mode("overwrite").parquet(str(tmp_path / "cube"))
    assert wh.table_exists(spark, str(tmp_path / "cube"))


def test_live_departures_read_a_folder_of_part_files(spark, small, tmp_path):
    lines = read_table(spark, small, "trip_records")
    lines.repartition(3, "member_name").write.parquet(str(tmp_path / "trip_records.parquet"))
    one_file = streams.live_station_hour_departures(spark, small)
    parts = streams.live_station_hour_departures(spark, str(tmp_path))
    total = lambda df: df.agg(F.sum("num_trips")).first()[0]
    assert total(parts) == total(one_file) > 0


def test_census_header_without_figures_stays(spark):
    rows = [("Hill", "Neighbourhood Number", "7"), ("Dale", "Something Else", "1")]
    census = spark.createDataFrame(rows, "column_name string, characteristic string, value string")
    assert census_profile_transpose(census).count() == 2


def test_point_with_a_third_number(spark):
    text = F.lit("{'type': 'Point', 'coordinates': (-79.5, 43.6, 80.0)}")
    assert tuple(spark.range(1).select(point_literal_lon(text), point_literal_lat(text)).first()) == (-79.5, 43.6)
