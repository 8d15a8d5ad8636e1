"""Trip files with quoted line breaks, odd headers and bad records, all made up for the tests."""

from __future__ import annotations

import csv
import io
import random
import zipfile
from datetime import datetime

import pytest
from pedalgrid.sources import trip_files

HEADER = ["Trip Id", "Trip  Duration", "Start Station Id", "Start Time", "Start Station Name",
          "End Station Id", "End Time", "End Station Name", "Bike Id", "User Type"]
GOOD = ["7", "60", "", "01/02/2021 03:04", ' A "b"\r\nc, d\\ ', "NULL", "01/02/2021 03:05", "Café – Ost", "", "Casual Member"]
BAD = [
    (GOOD[:6], "6 fields instead of 10"),
    ([*GOOD, "x"], "11 fields instead of 10"),
    (["7.5", *GOOD[1:]], "trip_id is no whole number"),
    (["9" * 30, *GOOD[1:]], "trip_id is no whole number"),
    ([*GOOD[:3], "13/45/2021 10:00", *GOOD[4:6], "noon", *GOOD[7:]], "start_time is no time; end_time is no time"),
]


def text(rows, end="\r\n", header=HEADER) -> bytes:
    out = io.StringIO()
    csv.writer(out, lineterminator=end).writerows([header, *rows])
    return out.getvalue().encode("cp1252")


def files(spark, contents):
    return spark.createDataFrame([(i, n, bytearray(c)) for i, (n, c) in enumerate(contents)], "file_id bigint, file_name string, content binary")


def zipped(members) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return out.getvalue()


def test_plain_and_zipped_files_give_the_same_records(spark):
    plain = b"\xef\xbb\xbf" + text([GOOD, BAD[0][0], GOOD]) + b"\r\n\r\n"
    # Another column order, capitals and line ends.
    turned = text([GOOD[::-1], BAD[0][0], GOOD[::-1]], "\n", [h.upper() for h in HEADER[::-1]])
    made = files(spark, [
        ("a.csv", plain), ("b.ZIP", zipped([("x/m.CSV", plain), ("y/m.csv", turned), ("readme.txt", b"no,trips")])),
        ("empty.csv", b""), ("header.csv", text([]))])
    found = {}
    for r in trip_files.read_trip_files(made).collect():
        found.setdefault((r.file_id, r.member_name), {})[r.record_no] = r
    assert set(found) == {(0, "a.csv"), (1, "x/m.CSV"), (1, "y/m.csv")}
    for records in found.values():
        assert sorted(records) == [1, 2, 3]
        assert records[2].reason == "6 fields instead of 10" and records[2].fields == GOOD[:6]
        for r in (records[1], records[3]):
            assert r.reason is None
            assert (r.trip_id, r.trip_duration, r.start_station_id, r.end_station_id, r.bike_id) == (7, 60, None, None, None)
            assert (r.start_time, r.end_time) == (datetime(2021, 1, 2, 3, 4), datetime(2021, 1, 2, 3, 5))
            assert r.start_station_name == GOOD[4] and r.end_station_name == "Café – Ost" and r.user_type == "Casual Member"


def test_every_bad_record_says_why(spark):
    content = text([row for row, _ in BAD] + [GOOD]) + b'8,"open'
    found = trip_files.read_trip_files(files(spark, [("a.csv", content)])).orderBy("record_no").collect()
    assert [r.reason for r in found] == [reason for _, reason in BAD] + [None, "quotes don't fit"]


@pytest.mark.parametrize("size", [1, 7, 64, 10_000])
def test_pieces_end_where_records_do(monkeypatch, size):
    monkeypatch.setattr(trip_files, "PIECE_BYTES", size)
    draw = random.Random(size)
    rows = [[draw.choice(["a", "", 'q"\n"', "x\r\ny", ",,", "é"]) for _ in range(4)] for _ in range(200)]
    content = text(rows, draw.choice(["\n", "\r\n"]), ["a", "b", "c", "d"])
    pieces = list(trip_files.whole_records(io.BytesIO(content)))
    assert b"".join(pieces) == content
    records = [trip_files.fields_of(r, "cp1252") for piece in pieces for r in trip_files.split_records(piece)]
    assert records[1:] == rows
