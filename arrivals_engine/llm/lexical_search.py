"""Ranked search: the documents that match each item of a question set best.

Most of a document's terms occur in no item and cannot change a score. What remains of a
document is its bag: the item terms it holds, how often each, and its length measure.
Documents with equal bags score alike, so each distinct bag is scored once, and only the
bags that reach an item's best are turned back into documents, in order of doc_id.

Items are searched in blocks. A block's terms and weights are sent to every task; its size
is limited by ``BLOCK_CELLS``, and each block reads the documents once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrivals_engine.llm.tables import read_table, saved
from arrivals_engine.llm.text_batches import parts, plain_words
from arrivals_engine.session import ship_package

TOP = 10
#: Terms times items of a block, which is the size of its table of weights.
BLOCK_CELLS = 1 << 22
#: Numbers worked on at once while scoring.
PART_CELLS = 1 << 21
#: Percent of a document's length measure that follows its length.
LENGTH_SHARE = 75
NO_ID = 2**63 - 1


class ItemBlock:
    """Items searched together: their ids, the terms they hold and how often."""

    def __init__(self) -> None:
        self.ids: list = []
        self.counts: list[Counter] = []
        self.terms: dict[bytes, int] = {}

    def add(self, item_id, words: list[bytes]) -> None:
        self.ids.append(item_id)
        self.counts.append(Counter(words))
        for word in self.counts[-1]:
            self.terms.setdefault(word, len(self.terms))

    def full(self) -> bool:
        return len(self.terms) * len(self.ids) >= BLOCK_CELLS

    def weights(self, term_weights: list[int]) -> np.ndarray:
        """What one unit of a term's frequency adds to each item: terms x items."""
        table = np.zeros((len(self.terms), len(self.ids)), np.int64)
        for column, counts in enumerate(self.counts):
            for word, n in counts.items():
                term = self.terms[word]
                table[term, column] = n * term_weights[term]
        return table


def item_blocks(items: DataFrame) -> Iterator[ItemBlock]:
    """Items with at least one term, read partition by partition."""
    block = ItemBlock()
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        words = plain_words(text)
        if words:
            block.add(item_id, words)
        if block.full():
            yield block
            block = ItemBlock()
    if block.ids:
        yield block


def _bags(terms: dict[bytes, int]) -> Callable:
    """Per document its number of terms, and the item terms among them with their counts."""
    other = len(terms)

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, found = [], []
            for part in parts(batch["text"]):
                words = [plain_words(text) for text in part]
                own = np.array(list(map(len, words)), np.int64)
                known = np.fromiter(
                    (t for w in words for t in map(terms.get, w, repeat(other))), np.int64, own.sum()
                )
                document = np.repeat(np.arange(len(part)), own)[known < other]
                keys, n = np.unique(document * other + known[known < other], return_counts=True)
                bag = np.stack([keys % other, n], axis=1).astype("<u4")
                cuts = np.searchsorted(keys, np.arange(len(part) + 1) * other)
                found += [bag[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                sizes.append(own)
            yield pd.DataFrame({"id": batch["id"], "n": np.concatenate([*sizes, []]).astype("int64"), "bag": found})

    return bags


def _entries(bags: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms and counts of many bags in one row each, and where each bag begins."""
    sizes = bags.map(len).to_numpy(np.int64) // 8
    pairs = np.frombuffer(b"".join(bags), "<u4").reshape(-1, 2).astype(np.int64)
    return pairs[:, 0], pairs[:, 1], np.cumsum(sizes) - sizes


def _document_counts(terms: int) -> Callable:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(terms, np.int64)
        for batch in batches:
            if len(batch):
                term, _, starts = _entries(batch["bag"])
                documents = np.repeat(batch["documents"], np.diff(starts, append=len(term)))
                np.add.at(held, term, documents)
        yield pd.DataFrame({"term": np.flatnonzero(held), "df": held[held > 0]})

    return count


def _best_bags(weights: np.ndarray, top: int) -> Callable:
    """The ``top`` best bags of every item, among equals those with the smallest doc_id."""
    items = weights.shape[1]

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.DataFrame({"item": [], "score": [], "least": [], "m": [], "bag": []})
        floor = np.ones(items, np.int64)
        for batch in batches:
            for part in _even_parts(batch, max(1, PART_CELLS // items)):
                term, tf, starts = _entries(part["bag"])
                m = np.repeat(part["m"].to_numpy(), np.diff(starts, append=len(term)))
                unit = (1_000_000_000 * tf) // (1000 * tf + 8 * m)
                scores = np.add.reduceat(unit[:, None] * weights[term], starts, axis=0)
                bag, item = np.nonzero(scores >= floor)
                new = part[["least", "m", "bag"]].iloc[bag].assign(item=item, score=scores[bag, item])
                kept = pd.concat([kept, new]) if len(kept) else new
                if len(kept) > 4 * top * items:
                    kept = _first_rows(kept, top)
                    full = kept.groupby("item")["score"].agg(["size", "min"])
                    full = full[full["size"] >= top]
                    floor[full.index.to_numpy(np.int64)] = full["min"]
        if len(kept):
            yield _first_rows(kept, top)[["item", "score", "least", "m", "bag"]]

    return best


def _even_parts(batch: pd.DataFrame, entries: int) -> Iterator[pd.DataFrame]:
    """Runs of rows whose bags have about ``entries`` entries together."""
    before = batch["bag"].map(len).cumsum() // (8 * entries)
    for _, part in batch.groupby(before.to_numpy()):
        yield part


def _first_rows(rows: pd.DataFrame, top: int) -> pd.DataFrame:
    rows = rows.sort_values(["item", "score", "least"], ascending=[True, False, True])
    return rows[rows.groupby("item").cumcount() < top]


def _first(rows: DataFrame, group: list[str], order: list[Column], top: int) -> DataFrame:
    """The first ``top`` rows of each group, numbered from 1 as rank."""
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("rank", place).where(F.col("rank") <= top)


def _search(documents: DataFrame, block: ItemBlock, id_type: str, top: int) -> DataFrame | None:
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text")
    bags = saved(texts.mapInPandas(_bags(block.terms), "id long, n long, bag binary"), "bags")
    documents_n, terms_n = bags.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not terms_n:
        return None
    length = F.expr(f"{100 - LENGTH_SHARE} + ({LENGTH_SHARE} * n * {documents_n}) div {terms_n}")
    bags = bags.where("length(bag) > 0").select("id", length.alias("m"), "bag")
    # grouping hashes the bags and then compares them whole
    distinct = saved(
        bags.groupBy("m", "bag").agg(F.min("id").alias("least"), F.count("*").alias("documents")),
        "distinct-bags",
    )
    counts = distinct.select("bag", "documents").mapInPandas(
        _document_counts(len(block.terms)), "term long, df long"
    )
    held = dict(counts.groupBy("term").agg(F.sum("df")).collect())
    weights = block.weights(
        [
            math.floor(1000 * math.log((2 * documents_n + 2) / (2 * held.get(term, 0) + 1)))
            for term in range(len(block.terms))
        ]
    )
    best = distinct.select("m", "bag", "least").mapInPandas(
        _best_bags(weights, top), "item int, score long, least long, m long, bag binary"
    )
    best = saved(_first(best, ["item"], [F.desc("score"), F.asc("least")], top).drop("rank"), "best-bags")
    members = bags.join(best.select("m", "bag").distinct(), ["m", "bag"])
    members = _first(members, ["m", "bag"], [F.asc("id")], top).drop("rank")
    ranked = _first(best.join(members, ["m", "bag"]), ["item"], [F.desc("score"), F.asc("id")], top)
    ids = spark.createDataFrame(list(enumerate(block.ids)), f"item int, item_id {id_type}")
    return ranked.join(ids, "item").select(
        "item_id", "rank", F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "score"
    )


def ranked_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents of every item: item_id, rank, doc_id, score.

    ``documents`` has doc_id and text, ``items`` item_id and text. Terms are runs of ASCII
    letters and digits and of characters beyond ASCII, A-Z in lower case. Equal scores
    stand in order of doc_id, rows without one last. Null texts have no terms; an item
    without terms, or whose terms no document holds, has no rows. Every row of either
    table counts on its own, also where ids repeat.
    """
    ship_package(documents.sparkSession)
    id_type = items.schema["item_id"].dataType.simpleString()
    found = [_search(documents, block, id_type, top) for block in item_blocks(items)]
    found = [ranks for ranks in found if ranks is not None]
    if not found:
        return documents.sparkSession.createDataFrame(
            [], f"item_id {id_type}, rank int, doc_id long, score long"
        )
    return reduce(DataFrame.union, found)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
