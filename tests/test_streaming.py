"""Live cube from a stream of trip files equals the batch cube."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pedalgrid.operators.ridership import CUBE_KEYS
from pedalgrid.plans import core, streams
from pedalgrid.plans.context import Context
from pedalgrid.plans.streams import LIVE_CUBE_MEASURES, live_cube_aggregate
from pedalgrid.sources.tables import read_table
from pedalgrid.streaming.live import FirstLineBatches, run_available, trip_line_stream


def test_stream_of_monthly_files_matches_batch(spark, small, tmp_path):
    lines = read_table(spark, small, "trip_records")
    # One Parquet file per monthly trip file, each its own micro-batch.
    folder = str(tmp_path / "landing")
    lines.repartition("member_name").write.parquet(folder)

    agg = live_cube_aggregate(Context(spark, small).dimension)
    handler = FirstLineBatches(str(tmp_path / "tables"), [agg])
    run_available(trip_line_stream(spark, folder), handler, str(tmp_path / "checkpoint"))
    # A second run over the same files finds nothing new and changes nothing.
    run_available(trip_line_stream(spark, folder), handler, str(tmp_path / "checkpoint"))

    live = handler.result(spark, agg)
    batch = core.ridership_cube(spark, small).select(
        *CUBE_KEYS, *[F.col(m).cast("bigint").alias(m) for m in LIVE_CUBE_MEASURES]
    )
    assert live.count() == batch.count()
    assert live.exceptAll(batch.select(*live.columns)).count() == 0
    assert batch.select(*live.columns).exceptAll(live).count() == 0


def test_small_files_share_a_batch(spark, small, tmp_path):
    lines = read_table(spark, small, "trip_records")
    lines.repartition(6).write.parquet(str(tmp_path / "trip_records.parquet"))
    batches = []
    run_available(streams._trip_lines(spark, str(tmp_path)), lambda batch, i: batches.append(batch.count()), str(tmp_path / "checkpoint"))
    assert batches == [lines.count()]


def test_a_batch_keeps_no_lines_in_memory(spark, small, tmp_path, monkeypatch):
    lines = read_table(spark, small, "trip_records")
    monkeypatch.setattr(type(lines), "persist", lambda self, *level: pytest.fail("lines are kept in memory"))
    handler = FirstLineBatches(str(tmp_path), [streams.hour_departures_aggregate()])
    # The same batch again replaces its own rows, and a later copy of it adds none.
    for batch_id in (0, 0, 1):
        handler(lines, batch_id)
    found = handler.result(spark, handler.aggregates[0])
    assert found.agg(F.sum("num_trips")).first()[0] == core.trip_clean(spark, small).count()


def test_a_line_without_trip_id_counts_once(spark, small, tmp_path):
    # One made-up trip whose id is missing; its line comes in two batches.
    line = read_table(spark, small, "trip_records").filter("user_type = 'Casual Member'").limit(1)
    line = line.withColumns({
        "trip_id": F.lit(None).cast("bigint"), "start_station_id": F.lit(7).cast("bigint"), "start_station_name": F.lit("Quay"),
        "start_time": F.lit("03/01/2022 10:00"), "end_time": F.lit("03/01/2022 10:20")})
    handler = FirstLineBatches(str(tmp_path), [streams.hour_departures_aggregate()])
    for batch_id in (0, 1):
        handler(line, batch_id)
    assert [r["num_trips"] for r in handler.result(spark, handler.aggregates[0]).collect()] == [1]
