"""Removes text that an earlier document already holds, found by sorting suffixes.

A full suffix array would move every position of the corpus several times. A difference
cover sorts only some of them: of every 21 positions the five in ``COVER``, chosen so that
two equal passages, wherever they lie, have a sorted position at the same place within any
21 bytes.

1. Sort the sampled triples: three words of ten bytes from each sampled position. A triple
   that stands alone belongs to no repeated passage, and text without any other is set
   aside. What remains is dealt out anew in order of doc_id.
2. Recurse on names: each triple now counts as one letter, its name, and triples of names
   are sorted. One that an earlier document holds too is 72 bytes of repeated text.
3. Merge the remaining suffixes: all positions whose 50 bytes lie in no such triple are
   sorted by these bytes.
4. Compare neighbours: of equal prefixes, all but those of the earliest document repeat it.

Texts stay in files of the shared folder. Only names travel, as sorted runs for each range
of names, and answers of one bit each. A name's range is worked on in one task; it grows
with the text, not with a name's frequency, as a file sends each name once.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine.llm.tables import read_table, saved
from arrivals_engine.session import new_work_folder, ship_package
from arrivals_engine.sources.filesystem import resolve

MATCH_BYTES = 50
PERIOD = 21
#: Every distance below the period lies between two of these positions.
COVER = (0, 1, 4, 14, 16)
#: What a sampled position is sure to share with its partner in a passage of 50 bytes.
TRIPLE_BYTES = MATCH_BYTES - PERIOD + 1
NAMES_BYTES = TRIPLE_BYTES + 2 * PERIOD
#: Text in one file, unless one document is longer.
FILE_BYTES = 1 << 22
#: Text whose names make up one range.
RANGE_BYTES = 1 << 23
FILES = "number long, path string, bytes long"


class TextFile:
    """Byte strings of a file, end to end, with the columns beside them."""

    def __init__(self, path: str) -> None:
        filesystem, inner = resolve(path)
        with filesystem.open_input_file(inner) as source:
            self.rows = pa.ipc.open_file(source).read_all().combine_chunks()
        texts = self.rows["text"].combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks)
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        content = texts.buffers()[2]
        self.data = np.frombuffer(content, np.uint8)[ends[0] : ends[-1]] if content else np.zeros(0, np.uint8)
        self.ends = (ends - ends[0]).astype(np.int64)
        self.row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(self.ends))
        # eight bytes from every position as one number
        words = np.zeros(len(self.data) + MATCH_BYTES, np.uint64)
        words[: len(self.data)] = self.data
        for step in (1, 2, 4):
            words[:-step] |= words[step:] << np.uint64(8 * step)
        self.words = words

    def inside(self, at: np.ndarray, length: int) -> np.ndarray:
        """Which of the positions have ``length`` bytes left in their row."""
        return at + length <= self.ends[1:][self.row[at]]

    def names(self, at: np.ndarray, length: int) -> np.ndarray:
        """A 64-bit name for the bytes from each position; ``length`` is eight at least."""
        found = np.full(len(at), length, np.uint64)
        for step in [*range(0, length - 8, 8), length - 8]:
            found = _mixed(found, self.words[at + step])
        return found

    def sampled(self) -> np.ndarray:
        starts = np.arange(0, len(self.data), PERIOD)[:, None] + np.array(COVER)
        return starts.ravel()[: np.searchsorted(starts.ravel(), len(self.data))]


def _mixed(names: np.ndarray, letters: np.ndarray) -> np.ndarray:
    names = (names ^ letters) * np.uint64(0x9E3779B97F4A7C15)
    names ^= names >> np.uint64(32)
    names *= np.uint64(0xD6E8FEB86659FD93)
    names ^= names >> np.uint64(29)
    return names


def _write_files(folder: str, document: list[str]) -> Callable:
    """Writes rows to files in their order; rows equal in ``document`` share a file."""

    def write_file(rows: pa.Table, number: int) -> pa.RecordBatch:
        filesystem, inner = resolve(folder)
        filesystem.create_dir(inner, recursive=True)
        name = f"{uuid.uuid4().hex}.arrow"
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with (
            filesystem.open_output_stream(posixpath.join(inner, name)) as sink,
            pa.ipc.new_file(sink, rows.schema, options=options) as writer,
        ):
            writer.write_table(rows.combine_chunks())
        size = int(pa.compute.sum(pa.compute.binary_length(rows["text"])).as_py())
        values = [[number], [f"{folder}/{name}"], [size]]
        return pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["number", "path", "bytes"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([waiting, rows]) if waiting else rows
            if not len(rows):
                continue
            ids = [rows[c].to_numpy() for c in document]
            new = np.any([np.concatenate(([True], c[1:] != c[:-1])) for c in ids], axis=0)
            before = np.cumsum(pa.compute.binary_length(rows["text"]).to_numpy())
            firsts = np.flatnonzero(new)
            parts = np.concatenate(([0], before))[firsts] // FILE_BYTES
            cuts = firsts[np.concatenate(([True], parts[1:] != parts[:-1]))]
            for a, b in pairwise(cuts.tolist()):
                yield write_file(rows.slice(a, b - a), number)
                number += 1
            waiting = rows.slice(int(cuts[-1]))
        if waiting:
            yield write_file(waiting, number)

    return write


def _in_files(rows: DataFrame, name: str, document: list[str]) -> DataFrame:
    folder = new_work_folder(rows.sparkSession, name)
    return saved(rows.mapInArrow(_write_files(folder, document), FILES), f"{name}-list")


def _triples(file: TextFile) -> tuple[np.ndarray, np.ndarray]:
    """Sampled positions with a whole triple, and 48 bits of its name to tell it apart."""
    at = file.sampled()
    at = at[file.inside(at, TRIPLE_BYTES)]
    return at, file.names(at, TRIPLE_BYTES) >> np.uint64(16) << np.uint64(16)


def _name_triples(file: TextFile) -> tuple[np.ndarray, np.ndarray]:
    """Sampled positions with three whole triples a period apart, and the names' name."""
    at = file.sampled()
    names = file.names(at, TRIPLE_BYTES)
    whole = np.flatnonzero(file.inside(at, NAMES_BYTES))
    found = names[whole]
    for step in (len(COVER), 2 * len(COVER)):
        found = _mixed(found, names[whole + step])
    return at[whole], found


def _other_suffixes(file: TextFile, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose bytes lie in none of the repeated name triples, and their names."""
    covered = _covered(len(file.data), repeated, NAMES_BYTES - MATCH_BYTES + 1)
    at = np.flatnonzero(~covered)
    at = at[file.inside(at, MATCH_BYTES)]
    return at, file.names(at, MATCH_BYTES)


def _covered(size: int, at: np.ndarray, length: int) -> np.ndarray:
    """Which of ``size`` positions lie within ``length`` from one of ``at``."""
    depth = np.zeros(size + length + 1, np.int32)
    depth[at] += 1
    depth[at + length] -= 1
    return np.cumsum(depth)[:size] > 0


def _held(names: np.ndarray, owner: np.ndarray | None, answers: list[bytes], ranges: int) -> np.ndarray:
    """Which names occur elsewhere, by the answers and by the file's own positions.

    With an ``owner`` for every name, in ascending order, only what an earlier one holds
    counts.
    """
    order = np.argsort(names, kind="stable" if owner is not None else None)
    new = np.concatenate(([True], np.diff(names[order]) != 0))[: len(names)]
    first = order[new]
    of = np.empty(len(names), np.int64)
    of[order] = np.cumsum(new) - 1
    distinct = names[first]
    sizes = [b - a for a, b in pairwise(_range_cuts(distinct, ranges)) if b > a]
    bits = [
        np.unpackbits(np.frombuffer(a, np.uint8), count=k) for a, k in zip(answers, sizes, strict=True)
    ]
    elsewhere = np.concatenate([*bits, np.zeros(0, np.uint8)]).astype(bool)
    if owner is None:
        return (elsewhere | (np.bincount(of, minlength=len(first)) > 1))[of]
    return elsewhere[of] | (owner > owner[first][of])


def _range_cuts(distinct: np.ndarray, ranges: int) -> list[int]:
    bounds = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)
    return [0, *np.searchsorted(distinct, bounds).tolist(), len(distinct)]


def _runs(names_of: Callable, ranges: int) -> Callable:
    """The distinct names of every file, sorted and cut by range.

    Names are stored as differences, byte by byte, whose high bytes are zero and compress.
    """

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                names = np.unique(names_of(row))
                found = [
                    (k, row.number, np.diff(names[a:b], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes())
                    for k, (a, b) in enumerate(pairwise(_range_cuts(names, ranges)))
                    if b > a
                ]
                yield pd.DataFrame(found, columns=["range", "number", "names"])

    return runs


def _compare(earlier: bool) -> Callable:
    """One range: which names of each file another file holds, or an earlier one."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        runs = [
            np.cumsum(np.ascontiguousarray(np.frombuffer(n, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)
            for n in rows["names"]
        ]
        names = np.concatenate(runs)
        order = np.argsort(names, kind="stable")
        names = names[order]
        same = names[1:] == names[:-1]
        held = np.zeros(len(names), bool)
        held[order[1:]] = same
        if not earlier:
            held[order[:-1]] |= same
        ends = np.cumsum(list(map(len, runs))).tolist()
        bits = [np.packbits(held[a:b]).tobytes() for a, b in pairwise([0, *ends])]
        return pd.DataFrame({"range": rows["range"], "number": rows["number"], "bits": bits})

    return compare


def _asked(files: DataFrame, names_of: Callable, ranges: int, earlier: bool, answer: str) -> DataFrame:
    """The files with a further column: for each range, one bit for every distinct name."""
    answers = (
        files.mapInPandas(_runs(names_of, ranges), "range int, number long, names binary")
        .groupBy("range")
        .applyInPandas(_compare(earlier), "range int, number long, bits binary")
        .groupBy("number")
        .agg(F.array_sort(F.collect_list(F.struct("range", "bits"))).alias("bits"))
        .select("number", F.col("bits.bits").alias(answer))
    )
    joined = files.join(answers, "number", "left")
    return saved(joined.withColumn(answer, F.coalesce(answer, F.array().cast("array<binary>"))), answer)


def _spread(files: DataFrame) -> DataFrame:
    """Few files to a task: each is small in its row but large in its work."""
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "number")


def _remaining(ranges: int) -> Callable:
    """Text around triples that occur elsewhere: every repeated passage lies within."""
    reach = MATCH_BYTES - TRIPLE_BYTES

    def remaining(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for found in batch.itertuples(index=False):
                file = TextFile(found.path)
                at, names = _triples(file)
                at = at[_held(names, None, list(found.triples), ranges)]
                row = file.row[at]
                begin = np.maximum(at - reach, file.ends[row])
                end = np.minimum(at + MATCH_BYTES, file.ends[row + 1])
                new = np.flatnonzero(np.concatenate(([True], begin[1:] >= end[:-1]))[: len(at)])
                begin, end = begin[new], end[np.append(new[1:] - 1, len(at) - 1)[: len(new)]]
                row, long = row[new], end - begin >= MATCH_BYTES
                rows = zip(row[long].tolist(), begin[long].tolist(), end[long].tolist(), strict=True)
                ids = file.rows["doc_id"].to_pylist()
                yield pd.DataFrame(
                    [(ids[r], found.number, r, a, file.data[a:b].tobytes()) for r, a, b in rows],
                    columns=["doc_id", "home", "row", "start", "text"],
                ).astype({"doc_id": "Int64"})

    return remaining


def _document_of(file: TextFile) -> np.ndarray:
    """The document that each row of a file belongs to, numbered in order."""
    home, row = (file.rows[c].to_numpy() for c in ("home", "row"))
    return np.cumsum(np.concatenate(([0], (home[1:] != home[:-1]) | (row[1:] != row[:-1]))))


def _repeated_names(file: TextFile, answers: list[bytes], ranges: int) -> np.ndarray:
    at, names = _name_triples(file)
    return at[_held(names, _document_of(file)[file.row[at]], answers, ranges)]


def _spans(ranges: int) -> Callable:
    """Runs of bytes that an earlier document holds, by their place in the first files."""

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for found in batch.itertuples(index=False):
                file = TextFile(found.path)
                long = _repeated_names(file, list(found.name_triples), ranges)
                at, names = _other_suffixes(file, long)
                at = at[_held(names, _document_of(file)[file.row[at]], list(found.suffixes), ranges)]
                gone = _covered(len(file.data), long, NAMES_BYTES) | _covered(len(file.data), at, MATCH_BYTES)
                # a run ends with its row, though the next row may go on
                first = gone & np.concatenate(([True], ~gone[:-1] | (file.row[1:] != file.row[:-1])))[: len(gone)]
                last = gone & np.concatenate((~gone[1:] | (file.row[1:] != file.row[:-1]), [True]))[: len(gone)]
                first, last = np.flatnonzero(first), np.flatnonzero(last)
                row = file.row[first]
                shift = file.rows["start"].to_numpy()[row] - file.ends[row]
                yield pd.DataFrame(
                    {"home": file.rows["home"].to_numpy()[row], "start": first + shift, "end": last + 1 + shift}
                )

    return spans


def _without_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for found in batch.itertuples(index=False):
            file = TextFile(found.path)
            gone = np.zeros(len(file.data), bool)
            for a, b in zip(found.starts, found.ends, strict=True):
                gone[a:b] = True
            first = gone & np.concatenate(([True], ~gone[:-1] | (file.row[1:] != file.row[:-1])))[: len(gone)]
            removed, spans = (np.concatenate(([0], np.cumsum(x)))[file.ends] for x in (gone, first))
            kept = np.split(file.data[~gone], (file.ends - removed)[1:-1])
            yield pd.DataFrame(
                {
                    "doc_id": pd.array(file.rows["doc_id"].to_pylist(), "Int64"),
                    "n_bytes": np.diff(file.ends),
                    "n_removed": np.diff(removed),
                    "n_spans": np.diff(spans),
                    "kept": [k.tobytes() for k in kept],
                }
            )


def without_repeated_text(documents: DataFrame) -> DataFrame:
    """Every document without the text that a document before it holds.

    ``documents`` has doc_id and text. A byte goes if it lies in 50 bytes of UTF-8 that
    also begin in a document with a smaller doc_id, as the input has them; passages never
    run over the end of a document. Returns doc_id, n_bytes, n_removed, n_spans (runs of
    removed bytes) and kept (the remaining bytes). Null texts count as empty. Rows without
    a doc_id come first; rows that share one follow each other as they are read.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    texts = _in_files(texts, "texts", ["row"])
    ranges = 1 + (texts.agg(F.sum("bytes")).first()[0] or 0) // RANGE_BYTES

    asked = _asked(_spread(texts), lambda f: _triples(TextFile(f.path))[1], ranges, False, "triples")
    remaining = _spread(asked).mapInPandas(
        _remaining(ranges), "doc_id long, home long, row int, start long, text binary"
    )
    remaining = saved(remaining, "remaining-text")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    remaining = remaining.repartitionByRange(partitions, "doc_id").sortWithinPartitions(
        "doc_id", "home", "row", "start"
    )
    remaining = _in_files(remaining, "remaining", ["home", "row"])

    asked = _asked(
        _spread(remaining), lambda f: _name_triples(TextFile(f.path))[1], ranges, True, "name_triples"
    )

    def other_suffixes(found) -> np.ndarray:
        file = TextFile(found.path)
        return _other_suffixes(file, _repeated_names(file, list(found.name_triples), ranges))[1]

    asked = _asked(_spread(asked), other_suffixes, ranges, True, "suffixes")
    spans = (
        _spread(asked)
        .mapInPandas(_spans(ranges), "home long, start long, end long")
        .groupBy(F.col("home").alias("number"))
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    found = texts.join(spans, "number", "left").select(
        "number",
        "path",
        *[F.coalesce(f"spans.{c}", F.array().cast("array<long>")).alias(f"{c}s") for c in ("start", "end")],
    )
    return _spread(found).mapInPandas(
        _without_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def document_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document earlier ones hold, and a digest of what remains of it."""
    return without_repeated_text(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
