"""Delimited files read straight out of zip archives, without unpacking to disk.

Archives are listed by executors (only each archive's central directory is read), the
matching members are collected as a small list, and each member then becomes its own
task: the task opens the archive, streams the member through Arrow's incremental CSV
reader and yields typed batches. No task holds a whole archive or member in memory.

A deflated member can only be unpacked from its beginning. For a large one, the task that
unpacks it cuts the text into blocks of whole records, and other tasks parse these.
"""

from __future__ import annotations

import fnmatch
import io
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrivals_engine.session import ship_package
from arrivals_engine.sources.filesystem import resolve

#: Members above this unpacked size are parsed by several tasks.
LARGE_MEMBER = 256 * 1024 * 1024
BLOCKS = "archive string, member string, number long, header binary, text binary"

_ARROW_TYPES = {
    T.LongType: pa.int64(),
    T.IntegerType: pa.int32(),
    T.DoubleType: pa.float64(),
    T.StringType: pa.string(),
    T.BooleanType: pa.bool_(),
    T.DateType: pa.date32(),
}


def arrow_schema(schema: T.StructType) -> pa.Schema:
    return pa.schema([pa.field(f.name, _ARROW_TYPES[type(f.dataType)]) for f in schema.fields])


def _members(batches: Iterator[pd.DataFrame], pattern: str) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for archive in batch["archive"]:
            filesystem, inner = resolve(archive)
            with filesystem.open_input_file(inner) as handle, zipfile.ZipFile(handle) as zf:
                for info in zf.infolist():
                    if not info.is_dir() and fnmatch.fnmatchcase(info.filename, pattern):
                        rows.append((archive, info.filename, info.file_size))
        yield pd.DataFrame(rows, columns=["archive", "member", "size"])


def list_members(spark: SparkSession, archives: list[str], pattern: str) -> list[tuple[str, str, int]]:
    """``(archive, member, size)`` of every member matching ``pattern``."""
    ship_package(spark)
    frame = spark.createDataFrame([(a,) for a in archives], "archive string").repartition(
        max(1, len(archives))
    )
    listed = frame.mapInPandas(
        lambda it: _members(it, pattern), "archive string, member string, size long"
    )
    return sorted((r.archive, r.member, r.size) for r in listed.collect())


def _parsed(stream: BinaryIO, target: pa.Schema, block_size: int) -> Iterator[pa.RecordBatch]:
    """Typed batches of CSV text that begins with its header."""
    reader = pacsv.open_csv(
        stream,
        read_options=pacsv.ReadOptions(block_size=block_size),
        parse_options=pacsv.ParseOptions(newlines_in_values=True),
        convert_options=pacsv.ConvertOptions(
            column_types={f.name: f.type for f in target},
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    )
    for chunk in reader:
        names = chunk.schema.names
        columns = [
            chunk.column(names.index(f.name)).cast(f.type)
            if f.name in names
            else pa.nulls(chunk.num_rows, f.type)
            for f in target
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=target)


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str, BinaryIO]]:
    """Every listed member, opened for reading."""
    for batch in batches:
        for archive, member in zip(*(batch.column(c).to_pylist() for c in ("archive", "member")), strict=True):
            filesystem, inner = resolve(archive)
            with filesystem.open_input_file(inner) as handle, zipfile.ZipFile(handle) as zf:
                with zf.open(member) as stream:
                    yield archive, member, stream


def whole_records(stream: BinaryIO, block_size: int) -> Iterator[bytes]:
    """CSV text in blocks that end with a record; line breaks inside quotes end none."""
    waiting = b""
    while data := stream.read(block_size):
        waiting += data
        text = np.frombuffer(waiting, np.uint8)
        quoted = np.cumsum(text == ord('"')) % 2
        ends = np.flatnonzero((text == ord("\n")) & (quoted == 0))
        if ends.size:
            yield waiting[: ends[-1] + 1]
            waiting = waiting[ends[-1] + 1 :]
    if waiting:
        yield waiting


def _first_record(text: bytes) -> bytes:
    end = text.find(b"\n") + 1
    while end and text.count(b'"', 0, end) % 2:
        end = text.find(b"\n", end) + 1
    return text[:end] if end else text


def _blocks(batches: Iterator[pa.RecordBatch], block_size: int) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in BLOCKS.split(", ")]
    for archive, member, stream in _streams(batches):
        header = b""
        for number, text in enumerate(whole_records(stream, block_size)):
            if not number:
                header = _first_record(text)
                text = text[len(header) :]
            values = [archive, member, number, header, text]
            types = [pa.string(), pa.string(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, types, strict=True)], names=names
            )


def read_zipped_csv(
    spark: SparkSession,
    archives: list[str],
    member_pattern: str,
    schema: T.StructType,
    block_size: int = 4 << 20,
    large_member: int = LARGE_MEMBER,
) -> DataFrame:
    """CSV members (with header, empty field = null) of zip archives as one table.

    Columns are matched by header name and typed by ``schema``; members not matching
    ``member_pattern`` contribute nothing. Values may hold line breaks in quotes. Members
    of more than ``large_member`` unpacked bytes are parsed by several tasks.
    """
    members = list_members(spark, archives, member_pattern)
    target = arrow_schema(schema)

    def listing(chosen: list[tuple[str, str, int]]) -> DataFrame:
        rows = [(archive, member, task) for task, (archive, member, _) in enumerate(chosen)]
        listed = spark.createDataFrame(rows, "archive string, member string, task int")
        return listed.repartitionById(len(rows), F.col("task"))

    def parse_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, stream in _streams(batches):
            yield from _parsed(stream, target, block_size)

    def parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for header, text in zip(batch.column("header"), batch.column("text"), strict=True):
                if text.as_py():
                    yield from _parsed(io.BytesIO(header.as_py() + text.as_py()), target, block_size)

    rows = spark.createDataFrame([], schema)
    small = [m for m in members if m[2] <= large_member]
    large = [m for m in members if m[2] > large_member]
    if small:
        rows = listing(small).mapInArrow(parse_members, schema)
    if large:
        blocks = listing(large).mapInArrow(lambda batches: _blocks(batches, block_size), BLOCKS)
        partitions = max(len(large), sum(size for _, _, size in large) // large_member)
        dealt = blocks.repartition(partitions, "archive", "member", "number")
        parsed = dealt.mapInArrow(parse_blocks, schema)
        rows = rows.union(parsed) if small else parsed
    return rows
