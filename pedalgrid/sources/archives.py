"""Trip files read straight out of ZIP archives.

A ZIP archive is not splittable, so the unit of work is one CSV member:

1. ``archive_members`` lists members from each archive's central directory
   (a few kilobytes at the end of the file; the content is not read);
2. the member rows are spread one per task, and each task streams its
   member through Arrow's CSV reader in bounded record batches, so a
   multi-gigabyte member never sits in memory whole;
3. fields are mapped to trip columns by the file's own cleaned header, with
   JVM-side expressions, so files whose columns come in another order still
   land in the right columns.

Paths may be local folders or any URI pyarrow's file systems open
(``file:``, ``hdfs:``, ``s3:``).
"""

from __future__ import annotations

import csv
import io
import posixpath
import zipfile
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions.text import normalize_header

MEMBER_SCHEMA = "archive_path string, archive_name string, member_path string, member_name string, member_bytes bigint"
RAW_SCHEMA = (
    "archive_name string, member_name string, header array<string>, "
    "line_no bigint, fields array<string>"
)
HEADER_SCHEMA = "archive_name string, member_name string, raw_header string, header array<string>"

# Text encoding of the published trip files (Windows Western European).
TRIP_FILE_ENCODING = "cp1252"
# CSV bytes per Arrow batch handed back to Spark by a member task. Arrow reads up to 32
# such blocks ahead of a slower consumer, so their size bounds the memory of a task.
BATCH_BYTES = 1 << 20

# Cleaned header name -> trip column, with the type it is cast to.
TRIP_COLUMNS = [
    ("trip_id", "bigint"),
    ("trip_duration", "bigint"),
    ("start_station_id", "bigint"),
    ("start_time", "string"),
    ("start_station_name", "string"),
    ("end_station_id", "bigint"),
    ("end_time", "string"),
    ("end_station_name", "string"),
    ("bike_id", "bigint"),
    ("user_type", "string"),
]


def _open(uri: str):
    """Open a Spark file URI for random access (ZIP readers seek to the end)."""
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem().open_input_file(unquote(urlparse(uri).path))
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = {"archive_path": [], "archive_name": [], "member_path": [], "member_name": [], "member_bytes": []}
        for uri in batch.column("path").to_pylist():
            with _open(uri) as f, zipfile.ZipFile(f) as z:
                for info in z.infolist():
                    if info.is_dir() or not info.filename.lower().endswith(".csv"):
                        continue
                    rows["archive_path"].append(uri)
                    rows["archive_name"].append(posixpath.basename(uri))
                    rows["member_path"].append(info.filename)
                    rows["member_name"].append(posixpath.basename(info.filename))
                    rows["member_bytes"].append(info.file_size)
        yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
            ("archive_path", pa.string()), ("archive_name", pa.string()),
            ("member_path", pa.string()), ("member_name", pa.string()), ("member_bytes", pa.int64()),
        ]))


def archive_members(spark: SparkSession, path: str) -> DataFrame:
    """One row per CSV member of every ``*.zip`` below ``path``.

    ``member_path`` tells members apart that share a name in different folders.

    Only the file path column of the ``binaryFile`` source is used, so Spark
    never loads archive contents into rows.
    """
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", "*.zip")
             .option("recursiveFileLookup", "true")
             .load(path)
             .select("path"))
    return files.mapInArrow(_list_members, MEMBER_SCHEMA)


def _split_header(line: bytes, encoding: str) -> tuple[str, list[str]]:
    text = line.decode(encoding, errors="replace").rstrip("\r\n")
    names = next(csv.reader([text]))
    return text, [normalize_header(n) for n in names]


def _raw_batch(archive: str, member: str, header: list[str], first_line: int, table) -> pa.RecordBatch:
    n, k = table.num_rows, table.num_columns
    cols = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in table.columns]
    if k:
        import numpy as np

        stacked = pa.concat_arrays(cols)
        order = (np.arange(k)[None, :] * n + np.arange(n)[:, None]).ravel()
        flat = stacked.take(pa.array(order))
        fields = pa.ListArray.from_arrays(pa.array(np.arange(0, n * k + 1, k, dtype=np.int32)), flat)
    else:
        fields = pa.array([[]] * n, type=pa.list_(pa.string()))
    return pa.RecordBatch.from_arrays(
        [
            pa.repeat(pa.scalar(archive, pa.string()), n),
            pa.repeat(pa.scalar(member, pa.string()), n),
            pa.repeat(pa.scalar(header, pa.list_(pa.string())), n),
            pa.array(range(first_line, first_line + n), pa.int64()),
            fields,
        ],
        names=["archive_name", "member_name", "header", "line_no", "fields"],
    )


def _member_rows(encoding: str):
    from pyarrow import csv as pcsv

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, archive, entry, member in zip(*(batch.column(c).to_pylist()
                                              for c in ("archive_path", "archive_name", "member_path", "member_name"))):
                with _open(uri) as f, zipfile.ZipFile(f) as z, z.open(entry) as raw:
                    stream = io.BufferedReader(raw, buffer_size=1 << 20)
                    _, header = _split_header(stream.readline(), encoding)
                    names = [f"c{i}" for i in range(len(header))]
                    reader = pcsv.open_csv(
                        stream,
                        read_options=pcsv.ReadOptions(column_names=names, encoding=encoding,
                                                      block_size=BATCH_BYTES, use_threads=False),
                        parse_options=pcsv.ParseOptions(newlines_in_values=True),
                        convert_options=pcsv.ConvertOptions(
                            column_types={c: pa.string() for c in names},
                            null_values=[""], strings_can_be_null=True,
                            quoted_strings_can_be_null=False,
                        ),
                    )
                    line = 1
                    for rb in reader:
                        if rb.num_rows:
                            yield _raw_batch(archive, member, header, line, rb)
                            line += rb.num_rows
    return run


def archive_rows(spark: SparkSession, path: str, encoding: str = TRIP_FILE_ENCODING) -> DataFrame:
    """Every data line of every CSV member as text fields.

    Columns: archive and member name, the member's cleaned header,
    ``line_no`` (1 for the first line after the header) and ``fields``.
    Empty unquoted fields are NULL; every other text, ``NULL`` included, is
    kept as written.
    """
    members = archive_members(spark, path).persist()
    n = max(1, members.count())
    # One member per task: the round-robin shuffle of n small rows is cheap.
    spread = members.repartition(n)
    out = spread.mapInArrow(_member_rows(encoding), RAW_SCHEMA)
    return out


def _headers(encoding: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"archive_name": [], "member_name": [], "raw_header": [], "header": []}
            for uri, archive, entry, member in zip(*(batch.column(c).to_pylist()
                                              for c in ("archive_path", "archive_name", "member_path", "member_name"))):
                with _open(uri) as f, zipfile.ZipFile(f) as z, z.open(entry) as raw:
                    text, header = _split_header(raw.readline(), encoding)
                rows["archive_name"].append(archive)
                rows["member_name"].append(member)
                rows["raw_header"].append(text)
                rows["header"].append(header)
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
                ("archive_name", pa.string()), ("member_name", pa.string()),
                ("raw_header", pa.string()), ("header", pa.list_(pa.string())),
            ]))
    return run


def archive_headers(spark: SparkSession, path: str, encoding: str = TRIP_FILE_ENCODING) -> DataFrame:
    """The first line of every CSV member, raw and cleaned; nothing else is read."""
    return archive_members(spark, path).mapInArrow(_headers(encoding), HEADER_SCHEMA)


def trip_lines(rows: DataFrame) -> DataFrame:
    """Raw archive rows to the landed trip-line shape, columns found by header name.

    A column the file's header lacks is NULL; a number that does not parse is
    NULL too (``try_cast``), so a dirty field never fails the scan.
    """
    cols = []
    for name, dtype in TRIP_COLUMNS:
        pos = F.array_position("header", F.lit(name))
        value = F.when(pos > 0, F.try_element_at("fields", pos.cast("int")))
        cols.append((value.try_cast(dtype) if dtype != "string" else value).alias(name))
    return rows.select(*cols, "archive_name", "member_name", "line_no")
