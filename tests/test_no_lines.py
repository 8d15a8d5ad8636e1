"""Jobs over a trip table without lines give empty results."""

from __future__ import annotations

import os

import pytest

from pedalgrid.plans import core, streams


@pytest.fixture(scope="module")
def without_lines(spark, data_dir, tmp_path_factory):
    """The smallest tables, with an empty trip table beside links to the others."""
    folder, source = tmp_path_factory.mktemp("landing"), os.path.join(data_dir, "sf0.001")
    for name in os.listdir(source):
        if name != "trip_records.parquet":
            os.symlink(os.path.join(source, name), folder / name)
    spark.read.parquet(f"{source}/trip_records.parquet").limit(0).write.parquet(f"{folder}/trip_records.parquet")
    return str(folder)


@pytest.mark.parametrize("query", [core.trip_clean, streams.live_ridership_cube, streams.live_station_hour_departures])
def test_no_lines(spark, without_lines, query):
    assert query(spark, without_lines).count() == 0
