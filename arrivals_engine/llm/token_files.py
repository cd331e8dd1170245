"""Token ids of a corpus in Arrow files, cut into sequences of equal length.

Documents are put in the order of their ids, encoded, closed with an end token and packed
one after the other. Each file holds record batches of two fixed-size lists, the ids and a
mask that is false for padding behind the last token. Equal lengths make the place of every
sequence known beforehand, so a reader maps the file into memory and takes any of them
without copying. A second file beside it says where each document begins.
"""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine.llm.bpe_pieces import PieceRule
from arrivals_engine.llm.tables import read_table
from arrivals_engine.llm.text_batches import parts
from arrivals_engine.llm.token_counts import tokenizer_path
from arrivals_engine.session import new_work_folder, ship_package
from arrivals_engine.sources.filesystem import resolve

SEQUENCE_TOKENS = 2048
BATCH_SEQUENCES = 256
END_TOKEN = 0
MEMORY_PIECES = 900_000
PART_CHARS = 1_000_000


class PieceEncoder:
    """Encodes texts with the tokenizers library, each distinct piece of text once.

    The tokenizer never merges across pieces, so the ids of a text are those of its pieces
    in a row. Ids of pieces are remembered up to a bounded number.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self.rule = PieceRule(tokenizer_file)
        self.tokenizer = self.rule.tokenizer
        small = self.tokenizer.get_vocab_size() <= 1 << 16
        self.id_type = np.dtype("<u2" if small else "<u4")
        self._ids_of: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        encoded = self.tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoded.ids, self.id_type).tobytes()
        ends = np.searchsorted(np.array(encoded.word_ids), np.arange(len(pieces)), side="right")
        start = 0
        for piece, end in zip(pieces, (ends * self.id_type.itemsize).tolist(), strict=True):
            self._ids_of[piece] = ids[start:end]
            start = end

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of every text as bytes of ``id_type``, without added special tokens."""
        split = [self.rule.split_special(text) for text in texts]
        joined, marks, cuts = self.rule.join([part for own in split for part in own[::2]])
        begins = np.flatnonzero(cuts)
        bounds = begins.tolist()
        pieces = [joined[a:b] for a, b in zip(bounds, [*bounds[1:], len(joined)], strict=True)]
        if len(self._ids_of) > MEMORY_PIECES:
            self._ids_of.clear()
        ids = list(map(self._ids_of.get, pieces))
        new = [k for k, known in enumerate(ids) if known is None]
        if new:
            self._learn(list({pieces[k] for k in new}))
            for k in new:
                ids[k] = self._ids_of[pieces[k]]
        encoded, start = [], 0
        ends = iter(np.searchsorted(begins, marks).tolist())
        for own in split:
            found = []
            for k, part in enumerate(own):
                if k % 2:
                    found.append(np.array(self.rule.special[part], self.id_type).tobytes())
                else:
                    end = next(ends)
                    found += ids[start:end]
                    start = end + 1
            encoded.append(b"".join(found))
        return encoded


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_file)


class _SequenceFile:
    """Packs ids into sequences and writes them batch by batch."""

    def __init__(self, sink: pa.NativeFile, id_type: np.dtype, length: int) -> None:
        self.length, self.id_type, self.waiting = length, id_type, bytearray()
        self.schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
                # Full sequences share one mask. It has a byte for each token, since Arrow packs
                # booleans into bits, which readers would have to copy.
                "mask": pa.dictionary(pa.int8(), pa.list_(pa.uint8(), length)),
            }
        )
        options = pa.ipc.IpcWriteOptions(emit_dictionary_deltas=True)
        self.writer = pa.ipc.new_file(sink, self.schema, options=options)

    def add(self, ids: bytes) -> None:
        self.waiting += ids
        batch = self.length * BATCH_SEQUENCES * self.id_type.itemsize
        while len(self.waiting) >= batch:
            self._write(np.frombuffer(bytes(self.waiting[:batch]), self.id_type))
            del self.waiting[:batch]

    def _write(self, ids: np.ndarray) -> None:
        padding = -len(ids) % self.length
        sequences = pa.FixedSizeListArray.from_arrays(pa.array(np.pad(ids, (0, padding))), self.length)
        masks, own = np.ones(self.length, np.uint8), np.zeros(len(sequences), np.int8)
        if padding:
            last = np.arange(self.length) < self.length - padding
            masks, own[-1] = np.concatenate([masks, last.view(np.uint8)]), 1
        masks = pa.FixedSizeListArray.from_arrays(pa.array(masks), self.length)
        lists = [sequences, pa.DictionaryArray.from_arrays(pa.array(own), masks)]
        self.writer.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.waiting:
            self._write(np.frombuffer(bytes(self.waiting), self.id_type))
        self.writer.close()


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_token: int = END_TOKEN,
) -> list[tuple[str, int]]:
    """Write the documents' ids below ``folder``; returns each file's name and tokens.

    Files stand in the order of doc_id, and so do the documents in each. Null texts count
    as empty: such a document is its end token. Rows that repeat a doc_id follow each
    other; rows without one come first. Each task writes under a passing name and renames
    the file when it is whole, so a task that is run again leaves one file.
    """
    ship_package(documents.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_file)
        end = np.array(end_token, encoder.id_type).tobytes()
        filesystem, inner = resolve(folder)
        filesystem.create_dir(inner, recursive=True)
        name = f"part-{TaskContext.get().partitionId():06d}"
        passing = posixpath.join(inner, f".{name}-{uuid.uuid4().hex}")
        ids, sizes = [], []
        with filesystem.open_output_stream(passing) as sink:
            file = _SequenceFile(sink, encoder.id_type, sequence_tokens)
            for batch in batches:
                ids += batch["doc_id"].astype("Int64").tolist()
                for part in parts(batch["text"], PART_CHARS):
                    for encoded in encoder.encode(part):
                        file.add(encoded + end)
                        sizes.append(len(encoded) // encoder.id_type.itemsize + 1)
            file.close()
        sizes = np.array(sizes, np.int64)
        index = pa.table(
            {
                "doc_id": pa.array([None if i is pd.NA else i for i in ids], pa.int64()),
                "start": np.cumsum(sizes) - sizes,
                "n_tokens": sizes,
            }
        )
        with (
            filesystem.open_output_stream(f"{passing}-documents") as sink,
            pa.ipc.new_file(sink, index.schema) as writer,
        ):
            writer.write_table(index)
        filesystem.move(f"{passing}-documents", posixpath.join(inner, f"{name}.documents.arrow"))
        filesystem.move(passing, posixpath.join(inner, f"{name}.arrow"))
        yield pd.DataFrame({"name": [name], "tokens": [int(sizes.sum())]})

    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    written = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(partitions, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInPandas(write, "name string, tokens long")
    )
    return sorted((row[0], row[1]) for row in written.collect())


def _open(path: str) -> pa.ipc.RecordBatchFileReader:
    """A local file is mapped into memory, any other read as far as needed."""
    filesystem, inner = resolve(path)
    if filesystem.type_name == "local":
        return pa.ipc.open_file(pa.memory_map(inner))
    return pa.ipc.open_file(filesystem.open_input_file(inner))


def read_sequence(path: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a file; views of what the file holds, without a copy."""
    batch = _open(path).get_batch(number // BATCH_SEQUENCES)
    ids, masks = batch.column(0), batch.column(1)
    row = number % BATCH_SEQUENCES
    mask = masks.dictionary[masks.indices[row].as_py()]
    return ids[row].values.to_numpy(), mask.values.to_numpy().view(bool)


def _document_ids(path: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """doc_id, start and ids of every document of a file, one batch in memory at a time."""
    index = _open(path.removesuffix(".arrow") + ".documents.arrow").read_all()
    reader = _open(path)
    batches = (reader.get_batch(k).column(0).flatten().to_numpy() for k in range(reader.num_record_batches))
    held, first = np.zeros(0, np.uint16), 0
    for doc_id, start, size in zip(*(index[c].to_pylist() for c in index.column_names), strict=True):
        if start + size > first + len(held):
            own = [held[start - first :]]
            while sum(map(len, own)) < size:
                own.append(next(batches))
            held, first = np.concatenate(own), start
        yield doc_id, start, held[start - first : start - first + size]


def read_documents(spark: SparkSession, folder: str, files: list[tuple[str, int]]) -> DataFrame:
    """Every document as the files hold it: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the tokens of all documents before it. The checksum is over the ids as
    little-endian 32-bit numbers, the end token included.
    """
    before = np.cumsum([0, *[n for _, n in files]]).tolist()
    rows = [(f"{folder}/{name}.arrow", start) for (name, _), start in zip(files, before, strict=False)]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, offset in zip(batch["path"], batch["start"], strict=True):
                found = [
                    (doc_id, offset + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for doc_id, start, ids in _document_ids(path)
                ]
                yield pd.DataFrame(found, columns=["doc_id", "start", "n_tokens", "ids_crc32"]).astype(
                    {"doc_id": "Int64"}
                )

    listed = spark.createDataFrame(rows, "path string, start long")
    return listed.repartition(max(1, len(rows))).mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def encode_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write token files to a new shared folder and read every document back from them."""
    spark = documents.sparkSession
    folder = new_work_folder(spark, "tokens")
    files = write_token_files(documents, folder, tokenizer_path(tokenizer_dir))
    return read_documents(spark, folder, files)


def document_token_files(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Place, length and checksum of every document in the corpus's token files."""
    return encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_dir)
