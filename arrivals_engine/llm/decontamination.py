"""Finding benchmark passages in training documents, and taking them out.

The benchmark's windows of ten words are few, so they go to every executor as a hash set.
A document's words are looked up in the benchmark's vocabulary first; only where ten known
words stand in a row are windows hashed, looked up and compared word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine.llm.tables import read_table
from arrivals_engine.llm.text_batches import plain_words
from arrivals_engine.session import ship_package

WINDOW_WORDS = 10
#: UTF-8 bytes of benchmark text sent to the executors at once. A larger benchmark is cut
#: into slices of items of about this size, each of which all documents are held against.
SLICE_BYTES = 32_000_000
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class BenchmarkWindows:
    """The windows of a set of benchmark items, ready for look-up."""

    def __init__(self, items: list[tuple[str | None, str | None]], window_words: int) -> None:
        self.vocabulary: dict[bytes, int] = {}
        self.items_with: dict[bytes, set[str]] = {}
        hashes: dict[int, set[int]] = {}
        for item, text in items:
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in plain_words(text)]
            ids = np.array(numbers, np.uint32)
            size = min(window_words, len(ids))
            if size:
                hashes.setdefault(size, set()).update(self._hashes(ids, size).tolist())
            for i in range(len(ids) - size + 1 if size else 0):
                self.items_with.setdefault(ids[i : i + size].tobytes(), set()).update([item] if item is not None else [])
        self.hashes = {n: np.array(sorted(h), np.uint64) for n, h in sorted(hashes.items())}

    @staticmethod
    def _hashes(ids: np.ndarray, size: int) -> np.ndarray:
        """A rolling hash of every window of ``size`` words."""
        n = len(ids) - size + 1
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total = (total + ids[k : k + n]) * _FACTOR
        return total ^ (total >> np.uint64(29))

    def find(self, text: str | None) -> tuple[int, np.ndarray, list[str]]:
        """Words of the text, places of those inside a window, and the items found."""
        words = plain_words(text)
        ids = np.fromiter(map(self.vocabulary.get, words, [0] * len(words)), np.uint32, len(words))
        hit, items = np.zeros(len(words), bool), set()
        # how many known words in a row end at each place
        places = np.arange(1, len(ids) + 1)
        run = places - np.maximum.accumulate(np.where(ids == 0, places, 0)) if len(ids) else places
        longest = int(run.max(initial=0))
        for size, known in self.hashes.items():
            if size > longest:
                continue
            starts = np.flatnonzero(run[size - 1 :] >= size)
            hashes = self._hashes(ids, size)[starts]
            near = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            for start in starts[known[near] == hashes].tolist():
                found = self.items_with.get(ids[start : start + size].tobytes())
                if found is not None:
                    items |= found
                    hit[start : start + size] = True
        return len(words), np.flatnonzero(hit), sorted(items)


def _finder(windows: Broadcast) -> Column:
    @F.pandas_udf("n_words long, hits array<int>, items array<string>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [windows.value.find(text) for text in texts]
            yield pd.DataFrame(found, columns=["n_words", "hits", "items"])

    return find


def benchmark_hits(
    benchmark: DataFrame,
    text: Column,
    window_words: int = WINDOW_WORDS,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """What of a benchmark (item_id, text) occurs in a text.

    A struct of n_words, hits (places of words inside a window, from 0) and items (ids as
    strings). An item shorter than a window is one window; null and wordless items have
    none. A null text has no words. Repeated items count once. The words of items without an
    id count as hit, but the items are not listed.
    """
    spark = benchmark.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = int(size // slice_bytes) + 1
    found = []
    for k in range(slices):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k)
        rows = own.select(F.col("item_id").cast("string"), "text").collect()
        windows = BenchmarkWindows([(r[0], r[1]) for r in rows], window_words)
        found.append(_finder(spark.sparkContext.broadcast(windows))(text))
    if slices == 1:
        return found[0]
    return F.struct(
        found[0]["n_words"].alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[f["hits"] for f in found])))).alias("hits"),
        F.array_distinct(F.flatten(F.array(*[f["items"] for f in found]))).alias("items"),
    )


def _cut(text: str, places: np.ndarray) -> str:
    """The text without the words at these places and what stands between two of them."""
    gone, kept, end = set(places.tolist()), [], 0
    for i, word in enumerate(_WORD.finditer(text)):
        if i in gone:
            kept.append(text[end : word.start()] if i - 1 not in gone else "")
            end = word.end()
    return "".join(kept) + text[end:]


def _without_words(text: Column, hits: Column) -> Column:
    @F.pandas_udf("string")
    def cut(texts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, p) for t, p in zip(texts, places, strict=True)], dtype=object)

    return cut(text, hits)


def decontaminate(documents: DataFrame, benchmark: DataFrame, remove: str = "documents") -> DataFrame:
    """Documents without benchmark text; columns unchanged.

    ``remove="documents"`` drops every document with a hit, ``"spans"`` cuts the hit words
    out and keeps the rest. Documents with null or empty text stay.
    """
    ship_package(documents.sparkSession)
    hits = benchmark_hits(benchmark, F.col("text"))["hits"]
    if remove == "documents":
        return documents.where(F.size(hits) == 0)
    if remove != "spans":
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    cut = F.when(F.size(hits) == 0, F.col("text")).otherwise(
        _without_words(F.coalesce("text", F.lit("")), hits)
    )
    return documents.withColumn("text", cut)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words and which benchmark items it repeats."""
    ship_package(spark)
    found = benchmark_hits(read_table(spark, tables_dir, "benchmark"), F.col("text"))
    items = F.concat_ws(",", F.array_sort("found.items"))
    return (
        read_table(spark, tables_dir, "documents")
        .select("doc_id", found.alias("found"))
        .select(
            "doc_id",
            "found.n_words",
            F.size("found.hits").cast("long").alias("n_hit"),
            F.size("found.items").cast("long").alias("n_items"),
            F.sha2(items, 256).alias("items_sha256"),
            (F.size("found.hits") > 0).alias("contaminated"),
        )
    )
