"""Trip files, plain CSV or ZIP archives of CSV members, as typed records.

1. ``file_pieces`` reads each file once and cuts it into pieces of a few
   megabytes. A line feed ends a record when the quotes before it are even in
   number, so a quoted field keeps its line breaks and no record is torn. Every
   piece knows the number of its first record.
2. The pieces are spread over all tasks, which split the records into fields
   (``file_records``). Even one very large file is read in parallel.
3. ``typed_records`` finds columns by header name and types them with built-in
   functions. A record that doesn't fit keeps its fields and says why.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.functions.timefns import parse_wall_clock
from pedalgrid.sources.archives import TRIP_COLUMNS, TRIP_FILE_ENCODING

PIECE_BYTES = 4 << 20
PIECES = "file_id bigint, member_name string, header array<string>, first_record bigint, body binary"
RECORDS = "file_id bigint, member_name string, header array<string>, record_no bigint, fields array<string>"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def record_ends(raw: np.ndarray) -> np.ndarray:
    """Where records end in bytes that begin with one: after line feeds outside quotes."""
    outside = np.cumsum(raw == ord('"'), dtype=np.int64) % 2 == 0
    return np.flatnonzero((raw == ord("\n")) & outside) + 1


def split_records(data: bytes) -> list[bytes]:
    """The records of ``data`` without their line ends; blank lines are no records."""
    cuts = [0, *record_ends(np.frombuffer(data, np.uint8)).tolist(), len(data)]
    lines = (data[a:b].removesuffix(b"\n").removesuffix(b"\r") for a, b in zip(cuts[:-1], cuts[1:]))
    return [line for line in lines if line]


def whole_records(stream: BinaryIO) -> Iterator[bytes]:
    """``stream`` in blocks that end where a record does."""
    held = stream.read(len(BYTE_ORDER_MARK))
    if held == BYTE_ORDER_MARK:
        held = b""
    while block := stream.read(max(PIECE_BYTES, len(held))):
        held += block
        ends = record_ends(np.frombuffer(held, np.uint8))
        if len(ends):
            yield held[:ends[-1]]
            held = held[ends[-1]:]
    if held:
        yield held


def fields_of(record: bytes, encoding: str) -> list[str] | None:
    """The fields of one record, or None if its quotes don't fit."""
    try:
        return next(csv.reader([record.decode(encoding, errors="replace")], strict=True))
    except csv.Error:
        return None


def _members(name: str, content: bytes) -> Iterator[tuple[str, BinaryIO]]:
    """(name, stream) of a plain file, or of each CSV member of a ZIP archive."""
    if not name.lower().endswith(".zip"):
        yield name, io.BytesIO(content)
        return
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for info in archive.infolist():
            if not info.is_dir() and info.filename.lower().endswith(".csv"):
                with archive.open(info) as stream:
                    yield info.filename, stream


def file_pieces(files: DataFrame, encoding: str = TRIP_FILE_ENCODING) -> DataFrame:
    """Pieces of every CSV in ``files`` (file_id, file_name, content); a lone header gives one empty piece."""
    schema = pa.schema([("file_id", pa.int64()), ("member_name", pa.string()), ("header", pa.list_(pa.string())),
                        ("first_record", pa.int64()), ("body", pa.binary())])

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, name, content in zip(*(batch.column(c) for c in ("file_id", "file_name", "content"))):
                for member, stream in _members(name.as_py(), content.as_py() or b""):
                    header, number = None, 1
                    for block in whole_records(stream):
                        records = split_records(block)
                        if header is None and records:
                            header = fields_of(records[0], encoding) or []
                            records = records[1:]
                        elif not records:
                            continue
                        # Records are joined anew, so tasks needn't look for blank lines again.
                        yield pa.RecordBatch.from_pylist([{
                            "file_id": file_id.as_py(), "member_name": member, "header": header, "first_record": number,
                            "body": b"\n".join(records)}], schema)
                        number += len(records)
    # A row holds a whole file, so files are dealt to tasks before they are unpacked.
    return files.select("file_id", "file_name", "content").mapInArrow(mapped, PIECES)


def file_records(pieces: DataFrame, encoding: str = TRIP_FILE_ENCODING) -> DataFrame:
    """Every record after the headers with its text fields; NULL fields if its quotes don't fit."""
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for piece in batch.to_pylist():
                records = split_records(piece["body"])
                n = len(records)
                yield pa.RecordBatch.from_arrays([
                    pa.array([piece["file_id"]] * n, pa.int64()), pa.array([piece["member_name"]] * n, pa.string()),
                    pa.array([piece["header"]] * n, pa.list_(pa.string())),
                    pa.array(range(piece["first_record"], piece["first_record"] + n), pa.int64()),
                    pa.array([fields_of(r, encoding) for r in records], pa.list_(pa.string())),
                ], ["file_id", "member_name", "header", "record_no", "fields"])
    return pieces.mapInArrow(mapped, RECORDS)


def _header_key(name: Column) -> Column:
    """A column name by its ASCII letters and digits."""
    return F.lower(F.regexp_replace(name, "[^A-Za-z0-9]", ""))


def typed_records(records: DataFrame) -> DataFrame:
    """Trip columns of every record, with its ``fields`` and a ``reason`` where it is unreadable.

    An empty field and the text NULL are NULL. A record is unreadable when its
    quotes don't fit, when it has more or fewer fields than the header, or when
    a value isn't a whole number or time where it must be.
    """
    names = F.transform("header", _header_key)
    columns, faults = {}, []
    for name, kind in TRIP_COLUMNS:
        at = F.array_position(names, F.lit(name.replace("_", "")))
        text = F.when(at > 0, F.try_element_at("fields", F.nullif(at, F.lit(0)).cast("int")))
        text = F.when(~text.isin("", "NULL"), text)
        if kind == "bigint":
            value = F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), text.try_cast("bigint"))
            faults.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"{name} is no whole number")))
        elif name.endswith("_time"):
            value = parse_wall_clock(text)
            faults.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"{name} is no time")))
        else:
            value = text
        columns[name] = value.alias(name)
    expected = F.size("header")
    count = F.when(F.size("fields") != expected, F.concat(F.size("fields"), F.lit(" fields instead of "), expected))
    reason = F.when(F.col("fields").isNull(), F.lit("quotes don't fit")).otherwise(
        F.coalesce(count, F.nullif(F.concat_ws("; ", *faults), F.lit(""))))
    return records.select("file_id", "member_name", "record_no", *columns.values(), "fields", reason.alias("reason"))


def read_trip_files(files: DataFrame, encoding: str = TRIP_FILE_ENCODING, tasks: int | None = None) -> DataFrame:
    """Typed records of all ``files``; ``tasks`` (default: the shuffle partitions) share the pieces."""
    tasks = tasks or int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return typed_records(file_records(file_pieces(files, encoding).repartition(tasks), encoding))
