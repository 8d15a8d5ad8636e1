"""Balances, moved bikes and the forecast against plain loops over made-up trips."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from pedalgrid import session
from pedalgrid.operators import forecast, rebalancing
from pedalgrid.operators.ridership import area_flow_top_pairs

TRIPS = ("trip_id bigint, bike_id bigint, start_station_id bigint, start_time timestamp_ntz, "
         "end_station_id bigint, end_time timestamp_ntz")


def made_trips():
    draw, trips = random.Random(11), []
    for i in range(1200):
        start = datetime(2021, 1, 30) + timedelta(minutes=draw.randint(0, 4 * 1440))
        trips.append((i, draw.choice([None, *range(9)]), draw.randint(1, 4), start, draw.choice([None, 1, 2, 3, 4, 5]),
                      start + timedelta(minutes=draw.randint(-3, 90))))
    return trips


def test_balance_leaves_the_range_of_the_docks(spark):
    trips, docks = made_trips(), {1: 3, 2: 0, 3: 500, 5: 2}
    feed = spark.createDataFrame([(str(s), c) for s, c in docks.items()] + [("x", 3)], "station_id string, capacity bigint")
    changes = defaultdict(Counter)
    for _, _, a, start, b, end in trips:
        changes[a, start.date()][start] -= 1
        changes[b, end.date()][end] += 1
    expected = set()
    for (station, day), minutes in changes.items():
        if station not in docks:
            continue
        balance, seen = 0, []
        for minute in sorted(minutes):
            balance += minutes[minute]
            seen.append((balance, minute))
        breach = [m for b, m in seen if abs(b) > docks[station]]
        if breach:
            levels = [b for b, _ in seen]
            expected.add((station, day, docks[station], max(0, *levels), max(0, *[-b for b in levels]), breach[0], balance))
    found = rebalancing.station_rebalancing_need(spark.createDataFrame(trips, TRIPS), feed)
    assert set(map(tuple, found.collect())) == expected and len(expected) > 5


def test_bikes_that_start_elsewhere_were_moved(spark):
    trips = made_trips()
    taken, brought = Counter(), Counter()
    for bike in range(9):
        own = sorted((t for t in trips if t[1] == bike), key=lambda t: (t[3], t[0]))
        for a, b in zip(own, own[1:]):
            if a[4] is not None and a[4] != b[2] and b[3] >= a[5]:
                taken[a[4], b[3].year, b[3].month] += 1
                brought[b[2], b[3].year, b[3].month] += 1
    found = rebalancing.bike_relocations(spark.createDataFrame(trips, TRIPS)).collect()
    assert {tuple(r) for r in found} == {(*k, taken[k], brought[k]) for k in taken | brought}
    assert len(found) == len(taken | brought)


def made_rides(spark, days=500):
    """Rides with a weekly and a yearly rhythm, and an area without any in the last four weeks."""
    draw, rows = random.Random(2), []
    for d in range(days):
        at = datetime(2021, 1, 1) + timedelta(days=d)
        for area, mean in (("a", 20), ("b", 6), ("closed", 3 * (d < days - 60))):
            n = mean * (1 + 0.5 * (at.weekday() < 5)) * (1.5 if 100 < d % 365 < 250 else 0.8)
            rows += [(area, at + timedelta(hours=8))] * max(0, round(draw.gauss(n, n**0.5)))
    return spark.createDataFrame([*rows, ("new", datetime(2021, 1, 1) + timedelta(days=days - 1))], "area_name string, start_time timestamp_ntz")


def test_forecast_beats_a_repeated_week_and_sees_nothing_of_the_horizon(spark):
    rides = made_rides(spark)
    found = {(r.area_name, r.date): r for r in forecast.daily_ridership_forecast(rides).collect()}
    counts = Counter((r.area_name, r.start_time.date()) for r in rides.collect())
    last = max(d for _, d in counts)
    assert {k for k in found} == {(a, last - timedelta(days=i)) for a in ("a", "b", "closed") for i in range(28)}
    assert all(r.trips == counts[k] and 0 <= r.forecast < 1000 for k, r in found.items())

    def repeated(area, day):
        while day > last - timedelta(days=28):
            day -= timedelta(days=7)
        return counts[area, day]

    error = lambda guess: sum((guess(*k) - r.trips) ** 2 for k, r in found.items())
    assert error(lambda *k: found[k].forecast) < 0.8 * error(repeated)

    horizon = F.col("start_time") >= F.lit(last - timedelta(days=27))
    changed = rides.filter(~horizon | (F.col("start_time").cast("date") == F.lit(last)) | (F.rand(1) < 0.3))
    again = {(r.area_name, r.date): r.forecast for r in forecast.daily_ridership_forecast(changed).collect()}
    assert again == {k: r.forecast for k, r in found.items()}


def test_busiest_pairs_of_each_month(spark):
    draw = random.Random(3)
    flows = [(a, b, 2021, m, u, draw.randint(1, 4)) for a in "xyz" for b in "xyz" for m in (1, 2) for u in ("Annual", "Casual")]
    flows.append(("x", "y", 2021, 3, "Annual", 1))
    totals = Counter()
    for a, b, year, month, _, n in flows:
        totals[year, month, a, b] += n
    expected = set()
    for month in (1, 2, 3):
        ranked = sorted(((-n, a, b) for (_, m, a, b), n in totals.items() if m == month))
        expected |= {(2021, month, i + 1, a, b, -n) for i, (n, a, b) in enumerate(ranked[:4])}
    table = spark.createDataFrame(
        flows, "origin_area string, destination_area string, year bigint, month bigint, user_type string, num_trips bigint")
    assert {tuple(r) for r in area_flow_top_pairs(table, 4).collect()} == expected


def test_no_trips(spark):
    none = spark.createDataFrame([], TRIPS)
    assert rebalancing.bike_relocations(none).count() == 0
    assert forecast.daily_ridership_forecast(spark.createDataFrame([], "area_name string, start_time timestamp_ntz")).count() == 0


def test_bikes_are_dealt_by_the_number_of_trips(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    moves = rebalancing.bike_relocations(spark.createDataFrame([], TRIPS), rows=300)
    assert re.search(r"hashpartitioning\(bike_id#\d+L?, 31\)", moves._jdf.queryExecution().executedPlan().toString())
