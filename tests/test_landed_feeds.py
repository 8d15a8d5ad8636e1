"""Paged records, feed copies and inferred CSV, against hand-made values and brute force."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

from pedalgrid.operators import station_history as sh
from pedalgrid.sources import inferred_csv
from pedalgrid.sources.records import record_feed_scan


def test_the_last_version_of_a_record_counts_whole(spark):
    def page(*records, success=True):
        return json.dumps({"success": success, "result": {"records": list(records)}})

    pages = [
        (1, page({"_id": 1, "Street Address": " Café ", "Rack Type": "Ring", "Spaces": 12, "Installed On": "2020-02-03T00:00:00"},
                 {"_id": 2, "Street Address": "old", "Spaces": "7"})),
        (3, page({"_id": 2, "Spaces": "8", "Rack Type": None})),
        (2, page({"_id": 2, "Street Address": "between"}, {"_id": 3, "Spaces": "many"}, {"Spaces": 1})),
        (4, page({"_id": 1, "Street Address": "refused"}, success=False)),
        (5, json.dumps({"success": False})), (6, page()), (7, "no json"), (8, None),
    ]
    found = record_feed_scan(spark.createDataFrame(pages, "page_id bigint, body string")).collect()
    assert sorted(map(tuple, found)) == [
        (1, " Café ", "Ring", 12, date(2020, 2, 3)), (2, None, None, 8, None), (3, None, None, None, None)]


def made_snapshots():
    draw, times = random.Random(5), [datetime(2021, 1, 4, 6) + timedelta(weeks=w) for w in range(12) if w != 5]
    rows = []
    for station in range(8):
        capacity, methods = 10, ["KEY"]
        for t in times:
            if draw.random() < 0.2:
                capacity = draw.choice([10, 12, None])
            if draw.random() < 0.2:
                methods = draw.choice([["KEY"], ["KEY", "PHONE"], ["PHONE", "KEY"], [], ["key"]])
            if draw.random() < 0.85:
                rows.append((t, str(station), draw.choice("xy"), capacity, methods))
    return times, rows


def expected_history(times, rows):
    listed = {(s, t): (c, m) for t, s, _, c, m in rows}
    versions = []
    for station in sorted({r[1] for r in rows}):
        last = None
        for i, t in enumerate(times):
            now = listed.get((station, t))
            if now is not None and now == last:
                versions[-1][5] += 1
            elif now is not None:
                versions.append([int(station), t, None, *now, 1])
            if now is not None:
                versions[-1][2] = times[i + 1] if i + 1 < len(times) else None
            last = now
    return sorted(tuple(map(str, v)) for v in versions)


SNAPSHOTS = "snapshot_at timestamp_ntz, station_id string, name string, capacity bigint, rental_methods array<string>"


def test_versions_equal_a_walk_over_the_copies(spark):
    times, rows = made_snapshots()
    found = sh.station_feed_history(spark.createDataFrame(rows, SNAPSHOTS)).select(
        "station_id", "valid_from", "valid_to", "capacity", "rental_methods", "num_snapshots").collect()
    assert sorted(tuple(map(str, r)) for r in found) == expected_history(times, rows)
    assert sum(r.num_snapshots for r in found) == len(rows)
    assert sh.station_feed_history(spark.createDataFrame([], SNAPSHOTS)).count() == 0


def test_departures_of_each_version(spark):
    times, rows = made_snapshots()
    history = sh.station_feed_history(spark.createDataFrame(rows, SNAPSHOTS))
    draw = random.Random(6)
    trips = [(draw.randint(0, 9), datetime(2020, 12, 30) + timedelta(minutes=draw.randint(0, 150_000))) for _ in range(1500)]
    trips += [(1, t) for t in times]
    found = sh.ridership_by_version(spark.createDataFrame(trips, "start_station_id bigint, start_time timestamp_ntz"), history)
    versions = history.collect()
    counts, unmatched = defaultdict(list), defaultdict(int)
    for station, at in trips:
        own = [v for v in versions if v.station_id == station and v.valid_from <= at and (v.valid_to is None or at < v.valid_to)]
        assert len(own) <= 1
        if own:
            counts[station, own[0].valid_from].append(at.date())
        else:
            unmatched[station] += 1
    rows = found.versions.collect()
    assert len(rows) == len(versions)
    for r in rows:
        dates = counts[r.station_id, r.valid_from]
        assert (r.departures, r.active_days) == (len(dates), len(set(dates)))
        docks = (r.capacity or 0) * r.active_days
        assert r.departures_per_dock_day == (len(dates) / docks if docks else None)
    assert {r.station_id: r.departures for r in found.unmatched.collect()} == dict(unmatched)


def test_types_are_inferred_alike_from_plain_and_gzip_files(spark, tmp_path):
    rows = [(' "Süd", Ost ', date(2021, 2, 3), 4, 1.5, "7", 1e-5, "1"), ("", date(2021, 2, 4), None, float("nan"), "x", 2.0, None),
            ("a\nb", None, -9, None, None, -3.25, "22")]
    made = spark.createDataFrame(rows, "Name string, Date date, Trips bigint, Tavg double, Mixed string, Small double, Digits string")
    for form in ("none", "gzip"):
        path = f"{tmp_path}/{form}"
        inferred_csv.write_csv(made, path, form, rows_per_file=2)
        found = inferred_csv.read_inferred_csv(spark, path)
        assert found.dtypes == [("name", "string"), ("date", "date"), ("trips", "bigint"), ("tavg", "double"), ("mixed", "string"),
                                ("small", "double"), ("digits", "bigint")]
        assert sorted(map(tuple, found.collect()), key=str) == sorted([
            (' "Süd", Ost ', date(2021, 2, 3), 4, 1.5, "7", 1e-5, 1), (None, date(2021, 2, 4), None, None, "x", 2.0, None),
            ("a\nb", None, -9, None, None, -3.25, 22)], key=str)
