"""Deliveries, station repair, fleet size, bike positions and service gaps, against plain loops over made-up rows."""

from __future__ import annotations

import csv
import io
import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from pedalgrid.operators.fleet import fleet_in_use
from pedalgrid.operators.service_gaps import area_service_gaps
from pedalgrid.operators.station_repair import repair_stations
from pedalgrid.schemas import TRIP_RECORDS
from pedalgrid.sinks.deliveries import load_trip_files
from pedalgrid.streaming.bikes import BikeArrivals
from pedalgrid.streaming.live import run_available, trip_line_stream


def test_fleet_equals_a_count_of_every_minute(spark):
    draw, first = random.Random(3), datetime(2021, 3, 1)
    trips = []
    for _ in range(60):
        start = first + timedelta(minutes=draw.randrange(3 * 1440))
        trips.append((start, start + timedelta(minutes=draw.choice([-5, 0, 1, 30, 400]))))
    trips += [(first + timedelta(days=5, minutes=1439), first + timedelta(days=8)), trips[0]]
    level = Counter()
    for start, end in trips:
        while start < end:
            level[start] += 1
            start += timedelta(minutes=1)
    days = defaultdict(dict)
    for minute, n in level.items():
        days[minute.date()][minute] = n
    expected = []
    for day, minutes in sorted(days.items()):
        peak = max(minutes.values())
        expected.append((day, peak, min(m for m, n in minutes.items() if n == peak), sum(minutes.values())))
    columns = "start_time timestamp_ntz, end_time timestamp_ntz"
    assert sorted(map(tuple, fleet_in_use(spark.createDataFrame(trips, columns)).collect())) == expected
    assert fleet_in_use(spark.createDataFrame([], columns)).count() == 0


def repaired_end(own_id, own_name, pairs, listed):
    if own_name == "NULL":
        own_name = None
    if own_id is None:
        own_id = min(((-n, i) for (i, name), n in pairs.items() if name == own_name), default=(0, None))[1]
    usual = min(((-n, name) for (i, name), n in pairs.items() if i == own_id), default=(0, None))[1]
    return own_id, listed.get(own_id) or own_name or usual


def test_station_repair_equals_a_search_over_all_pairs(spark):
    draw = random.Random(4)
    lines = [(n, draw.choice([None, 1, 2, 3, 4]), draw.choice([None, "NULL", "a", "b", "B", " a"]),
              draw.choice([None, 1, 2, 5]), draw.choice([None, "NULL", "a", "c", "é"])) for n in range(80)]
    listed = {1: "new a", 9: "nine"}
    pairs = Counter((i, name) for line in lines for i, name in (line[1:3], line[3:5])
                    if i is not None and name not in (None, "NULL"))
    columns = ("line_no bigint, start_station_id bigint, start_station_name string, "
               "end_station_id bigint, end_station_name string")
    stations = spark.createDataFrame([*listed.items(), (2, None)], "station_id bigint, name string")
    found = repair_stations(spark.createDataFrame(lines, columns), stations).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == [
        (n, *repaired_end(a, b, pairs, listed), *repaired_end(c, d, pairs, listed)) for n, a, b, c, d in lines]


def trip_line(trip, bike, start, end, station):
    return (trip, 60, 1, start, "a", station, end, "b", bike, "odd type", "x.zip", "x.csv", 1)


def test_bike_positions_ignore_order_and_repeats(spark, tmp_path):
    early, late = "01/02/2021 10:00", "01/02/2021 11:00"
    lines = [
        trip_line(1, 7, early, late, 5), trip_line(2, 7, early, late, 9), trip_line(2, 7, early, late, 8),
        trip_line(2, 7, early, late, None), trip_line(3, 7, early, early, 1), trip_line(3, 7, early, "noon", 2),
        trip_line(4, 8, early, late, None), trip_line(3, 8, early, late, 6), trip_line(5, None, early, late, 6),
        trip_line(None, 9, None, early, 3),
    ]
    expected = [(7, 8, datetime(2021, 1, 2, 11), 3), (8, None, datetime(2021, 1, 2, 11), 2), (9, 3, datetime(2021, 1, 2, 10), 1)]
    for turn, order in enumerate((lines, lines[::-1])):
        landed, out = str(tmp_path / f"landed{turn}"), str(tmp_path / f"out{turn}")
        arrivals = BikeArrivals(out)
        for part in (order[:4], order[4:], order[:2]):  # the stream stops and starts again between them
            spark.createDataFrame(part, TRIP_RECORDS).coalesce(1).write.mode("append").parquet(landed)
            run_available(trip_line_stream(spark, landed), arrivals, f"{out}/checkpoint")
        # A batch that runs again replaces what it wrote.
        arrivals(spark.createDataFrame(order[:4], TRIP_RECORDS), 0)
        assert sorted(map(tuple, arrivals.positions(spark).collect())) == expected


HEADER = ["Trip Id", "Trip Duration", "Start Station Id", "Start Time", "Start Station Name",
          "End Station Id", "End Time", "End Station Name", "Bike Id", "User Type"]


def record(trip="1", minutes="60", station="5", start="01/02/2021 10:00", name="a", user="Casual Member"):
    return [trip, minutes, station, start, name, "6", "01/02/2021 11:00", "b", "7", user]


def delivered(*records) -> bytearray:
    out = io.StringIO()
    csv.writer(out).writerows([HEADER, *records])
    return bytearray(out.getvalue().encode("cp1252"))


def test_a_delivery_accounts_for_every_record_and_loads_once(spark, tmp_path):
    files = spark.createDataFrame([
        (1, "a.csv", delivered(
            record(), record(), record(station=""), record(name="NULL"), record(trip="x"), record()[:4],
            record(trip="2", user="Visitor"), record(trip="3", minutes=""), record(trip="4", start="01/02/2019 10:00"),
            record(trip="", start=""), record(trip="", start=""))),
        (2, "b.csv", delivered(record())),
        (3, "only_header.csv", delivered()),
        (4, "empty.csv", bytearray()),
    ], "file_id bigint, file_name string, content binary")
    folder = str(tmp_path / "deliveries")
    for _ in range(2):
        found = sorted(map(tuple, load_trip_files(files, folder).collect()))
        assert found == [(1, "a.csv", 11, 2, 2, 2, 4, 1), (2, "b.csv", 1, 0, 0, 0, 0, 1), (3, "only_header.csv", 0, 0, 0, 0, 0, 0)]
        trips = spark.read.parquet(f"{folder}/trips").select("file_id", "record_no", "trip_id").collect()
        assert sorted(map(tuple, trips)) == [(1, 1, 1), (2, 1, 1)]
        reasons = {r["record_no"]: r["reason"] for r in spark.read.parquet(f"{folder}/quarantine").collect()}
        assert reasons == {
            5: "trip_id is no whole number", 6: "4 fields instead of 10", 7: "user_type", 8: "missing: trip_duration",
            9: "start_year", 10: "missing: trip_id, start_time"}


def test_service_gaps_of_areas_with_and_without_stations(spark):
    def square(x):
        return json.dumps({"type": "Polygon", "coordinates": [[[x, 0], [x + 1, 0], [x + 1, 1], [x, 1], [x, 0]]]})

    areas = spark.createDataFrame([(1, "one", square(0)), (2, "two", square(1)), (3, None, square(5))],
                                  "area_id bigint, area_name string, geometry string")
    # One degree is about 111 km; 0.003 degrees are within a walk of 400 m, 0.004 are not.
    stations = spark.createDataFrame([(1, 0.999, 0.5, 10), (2, 0.5, 0.5, None), (3, 9.0, 9.0, 7), (4, None, None, 7)],
                                     "station_id bigint, lon double, lat double, capacity bigint")
    stops = spark.createDataFrame([(1.001, 0.5), (1.001, 0.5), (1.5, 0.5), (0.5, 0.503), (0.5, 0.504), (5.5, 0.5), (None, None)],
                                  "lon double, lat double")
    people = spark.createDataFrame([("one", 2000.0), ("two", 0.0)], "area_name string, population double")
    departures = spark.createDataFrame([("one", 30)], "area_name string, departures bigint")
    found = area_service_gaps(areas, people, stations, stops, departures).orderBy("area_id").collect()
    assert list(map(tuple, found)) == [
        (1, "one", 2000.0, 10, 30, 5.0, 15.0, 2, 1), (2, "two", 0.0, 0, 0, None, None, 3, 1), (3, None, None, 0, 0, None, None, 1, 1)]
