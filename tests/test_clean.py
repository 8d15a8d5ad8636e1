"""Trip cleaning on hand-built lines, including the awkward ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from pedalgrid import session
from pedalgrid.operators.clean import clean_trips
from pedalgrid.schemas import TRIP_RECORDS

A21, M01, M02 = "bike-trips-2021.zip", "ridership-2021-01.csv", "ridership-2021-02.csv"


def line(trip_id, sid, start, name, user="Annual Member", member=M01, line_no=1, end="01/05/2021 10:20"):
    return (trip_id, 600, sid, start, name, 7001, end, "End St", 42, user, A21, member, line_no)


def raw(spark, rows):
    return spark.createDataFrame(rows, TRIP_RECORDS)


def test_drop_dedupe_quarantine(spark):
    rows = [
        line(1, 7000, "01/05/2021 10:10", "A St", line_no=1),
        # a later copy of trip 1 in the same file goes
        line(1, 7000, "01/05/2021 10:10", "A St", line_no=9),
        # copy in another file is another line (per-file scope)
        line(1, 7000, "01/05/2021 10:10", "A St", member=M02, line_no=1),
        # reused trip number with another start time stays
        line(1, 7000, "01/06/2021 08:00", "A St", line_no=2),
        # missing start id, text NULL and NULL names go before de-duplication
        line(2, None, "01/05/2021 11:00", "B St", line_no=3),
        line(3, 7002, "01/05/2021 11:00", "NULL", line_no=4),
        line(4, 7002, "01/05/2021 11:00", None, line_no=5),
        # odd rider type and unparsable time are quarantined
        line(5, 7003, "01/05/2021 12:00", "C St", user="Annual Membr", line_no=6),
        line(6, 7003, "2021-01-05 12:00", "C St", line_no=7),
        # start before the wanted years
        line(7, 7003, "12/31/2020 23:50", "C St", line_no=8),
    ]
    result = clean_trips(raw(spark, rows))
    clean = sorted((r.trip_id, r.member_name, r.start_time) for r in result.clean.collect())
    assert clean == [
        (1, M01, datetime(2021, 1, 5, 10, 10)),
        (1, M01, datetime(2021, 1, 6, 8, 0)),
        (1, M02, datetime(2021, 1, 5, 10, 10)),
    ]
    reasons = {r.trip_id: r.reason for r in result.quarantine.collect()}
    assert reasons == {5: "user_type", 6: "unparsable_time", 7: "start_year"}


def test_earlier_copy_without_id_loses_to_later_copy(spark):
    # The first copy lacks its start id, so it is dropped before keep-first
    # and the later complete copy survives.
    rows = [
        line(10, None, "03/01/2021 09:00", "D St", line_no=1),
        line(10, 7004, "03/01/2021 09:00", "D St", line_no=5),
    ]
    kept = clean_trips(raw(spark, rows)).clean.collect()
    assert [(r.trip_id, r.start_station_id) for r in kept] == [(10, 7004)]


def test_global_scope_removes_copies_across_files(spark):
    rows = [
        line(20, 7000, "01/31/2021 23:50", "A St", member=M01, line_no=7),
        line(20, 7000, "01/31/2021 23:50", "A St", member=M02, line_no=1),
    ]
    per_file = clean_trips(raw(spark, rows)).clean.count()
    kept = clean_trips(raw(spark, rows), global_scope=True).clean.collect()
    assert per_file == 2
    assert [(r.trip_id, r.member_name) for r in kept] == [(20, M01)]


def test_empty_input(spark):
    result = clean_trips(raw(spark, []))
    assert result.clean.count() == 0 and result.quarantine.count() == 0


def test_partitions_grow_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    rows = [line(i, 7000, "01/05/2021 10:10", "A St", line_no=n) for n, i in enumerate([*range(400), *range(50)])]
    kept = clean_trips(raw(spark, rows)).clean
    tasks = kept.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(t["count"] for t in tasks) == 400 and max(t["count"] for t in tasks) < 40


def test_few_lines_are_spread_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    rows = [line(i, 7000, "01/05/2021 10:10", "A St", line_no=i) for i in range(400)]
    tasks = clean_trips(raw(spark, rows)).clean.groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == 400 and max(t["count"] for t in tasks) < 140
