"""Station-hour statistics against plain Python, with one shuffle."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pedalgrid.operators.facts import station_hour_stats


def test_station_hour_stats_match_plain_python_and_shuffle_once(spark):
    chance = random.Random(3)
    hours = [dt.datetime(1969, 12, 31, 23), dt.datetime(2021, 2, 28, 0), dt.datetime(2021, 2, 28, 1)]
    rows = [(chance.choice("AB"), "start", chance.choice(hours) + dt.timedelta(minutes=chance.randrange(60)), "Member",
             chance.randrange(50)) for _ in range(301)]
    ends = spark.createDataFrame(rows, "station_name string, station_type string, ts timestamp_ntz, user_type string, duration_s bigint")
    groups = {}
    for name, _, ts, _, seconds in rows:
        groups.setdefault((name, ts.year, ts.month, ts.day, ts.hour), []).append(seconds)
    stats = station_hour_stats(ends)
    got = {(r.station_name, r.year, r.month, r.day, r.hour):
           (r.num_trips, r.duration_min, r.duration_max, r.duration_median, r.duration_mean) for r in stats.collect()}
    assert got == {k: (len(v), min(v), max(v), statistics.median(v), sum(v) / len(v)) for k, v in groups.items()}
    plan = station_hour_stats(ends)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
