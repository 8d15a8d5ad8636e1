"""ZIP archive scan and header check on hand-made archives."""

from __future__ import annotations

import io
import time
import zipfile

import pyarrow as pa

from pedalgrid.plans.archives import archive_scan, trip_header_consistency
from pedalgrid.sources import archives

HEADER = "Trip Id,Trip  Duration,Start Station Id,Start Time,Start Station Name,End Station Id,End Time,End Station Name,Bike Id,User Type"
# Same columns in another order, as a later file might publish them.
REORDERED = "User Type,Trip Id,Trip Duration,Start Station Id,Start Time,Start Station Name,End Station Id,End Time,End Station Name,Bike Id"


def write_zip(path, members):
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)


def test_members_rows_and_headers(spark, tmp_path):
    # Made-up trip files: a byte-order mark, cp1252 text, a quoted comma,
    # the text NULL, an empty field and CRLF line ends.
    jan = (b"\xef\xbb\xbf" + (HEADER + "\r\n"
           "1,600,7000,01/01/2021 00:05,\"Bay St, North\",7001,01/01/2021 00:15,NULL,11,Annual Member\r\n"
           "2,60,,01/01/2021 00:07,Caf\xe9 Row,7002,01/01/2021 00:08,End,,Casual Member\r\n"
           ).encode("latin-1"))
    feb = (REORDERED + "\n" "Annual Member,3,300,7003,02/01/2021 09:00,A St,7004,02/01/2021 09:05,B St,12\n").encode("cp1252")
    odd = ("Trip Id,Bike Id\n" "4,13\n").encode("cp1252")
    write_zip(tmp_path / "bike-trips-2021.zip", {
        "ridership-2021-01.csv": jan, "ridership-2021-02.csv": feb, "readme.txt": b"not a trip file",
    })
    (tmp_path / "2022").mkdir()
    write_zip(tmp_path / "2022" / "bike-trips-2022.zip", {"ridership-2022-01.csv": odd})

    rows = {(r.member_name, r.line_no): r for r in archive_scan(spark, str(tmp_path)).collect()}
    assert set(rows) == {("ridership-2021-01.csv", 1), ("ridership-2021-01.csv", 2),
                         ("ridership-2021-02.csv", 1), ("ridership-2022-01.csv", 1)}
    first = rows[("ridership-2021-01.csv", 1)]
    assert (first.trip_id, first.start_station_name, first.end_station_name) == (1, "Bay St, North", "NULL")
    assert first.archive_name == "bike-trips-2021.zip"
    second = rows[("ridership-2021-01.csv", 2)]
    assert second.start_station_id is None and second.bike_id is None
    assert second.start_station_name == "Café Row"
    moved = rows[("ridership-2021-02.csv", 1)]
    assert (moved.trip_id, moved.trip_duration, moved.user_type, moved.bike_id) == (3, 300, "Annual Member", 12)
    short = rows[("ridership-2022-01.csv", 1)]
    assert (short.trip_id, short.bike_id, short.start_time) == (4, 13, None)

    same = {r.member_name: r.same_as_first for r in trip_header_consistency(spark, str(tmp_path)).collect()}
    assert same == {"ridership-2021-01.csv": True, "ridership-2021-02.csv": False,
                    "ridership-2022-01.csv": False}


def test_members_with_the_same_name_in_two_folders(spark, tmp_path):
    write_zip(tmp_path / "trips.zip", {"a/trips.csv": b"Trip Id\n1\n", "b/trips.csv": b"Trip Id\n2\n"})
    rows = archive_scan(spark, str(tmp_path)).collect()
    assert sorted((r.member_name, r.trip_id) for r in rows) == [("trips.csv", 1), ("trips.csv", 2)]


def test_a_large_member_is_not_read_far_ahead(tmp_path, monkeypatch):
    class Counted(io.FileIO):
        taken = 0

        def read(self, size=-1):
            data = super().read(size)
            Counted.taken += len(data)
            return data

    # 64 MB of made-up lines, stored as they are, so that bytes read are bytes of lines.
    path = tmp_path / "trips.zip"
    with zipfile.ZipFile(path, "w") as z, z.open("trips.csv", "w") as f:
        f.write(b"Trip Id,User Type\n")
        for _ in range(64):
            f.write(b"1234567,Member\n" * (1 << 16))
    monkeypatch.setattr(archives, "_open", lambda uri: Counted(path))
    member = {"archive_path": [str(path)], "archive_name": ["trips.zip"], "member_path": ["trips.csv"], "member_name": ["trips.csv"]}
    rows = archives._member_rows("cp1252")(iter([pa.RecordBatch.from_pydict(member)]))
    first = next(rows).num_rows
    time.sleep(1)
    assert Counted.taken < 40 << 20
    assert first + sum(batch.num_rows for batch in rows) == 64 << 16
