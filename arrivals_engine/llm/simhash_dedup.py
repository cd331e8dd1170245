"""Near-duplicate documents by SimHash, with a pivot distance table as filter.

Fingerprints that differ in at most three bits are linked. Documents with equal
fingerprints are one from the start, so copies cost nothing further. Every pair of close
fingerprints meets under a key made from blocks of bits, and no key has more of them than a
task can compare. Among those that meet, a table of distances to reference
fingerprints discards pairs: two fingerprints within three bits of each other cannot
differ by more than three in their distance to any reference. Survivors are compared bit
by bit. Of the links found under a key only a spanning forest is kept, which joins the
same fingerprints with fewer links than members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine.llm.bit_blocks import CROWD, dealt_by_keys
from arrivals_engine.llm.components import connected_components
from arrivals_engine.llm.tables import read_table, saved
from arrivals_engine.session import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 24, np.uint64, endpoint=False)
#: Shingles whose bits are counted at once.
BLOCK_SHINGLES = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64 majority bits of the hashes of a text's word shingles, as a signed number.

    A-Z count as lower case; words end at ASCII white space. A text of fewer words than a
    shingle is one shingle; null and wordless texts give zero.
    """
    words = text.encode().lower().split() if isinstance(text, str) else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)],
        "<u8",
    )
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), BLOCK_SHINGLES):
        block = hashes[k : k + BLOCK_SHINGLES].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def forest(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links between rows of equal key within ``max_bits``, without needless ones.

    Rows are sorted by key. Each step compares all rows with the row ``step`` places on. A
    key whose rows are all linked up needs no further steps.
    """
    firsts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(firsts, append=len(keys))
    pivots = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    group, links = np.arange(len(keys)), []
    left, step = np.arange(len(keys)), 1
    while True:
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        if not left.size:
            return links
        a = left[group[left] != group[left + step]]
        for p in range(pivots.shape[1]):
            a = a[np.abs(pivots[a, p] - pivots[a + step, p]) <= max_bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits]
        if a.size:
            root = {}

            def top(x: int) -> int:
                while x in root:
                    x = root[x]
                return x

            for i, x, y in zip(a.tolist(), group[a].tolist(), group[a + step].tolist(), strict=True):
                x, y = top(x), top(y)
                if x != y:
                    root[max(x, y)] = min(x, y)
                    links.append((i, i + step))
            to = np.arange(len(keys))
            for x in root:
                to[x] = top(x)
            group = to[group]
            apart = np.minimum.reduceat(group, firsts) != np.maximum.reduceat(group, firsts)
            left = left[np.repeat(apart, sizes)[left]]
        step += 1


def _links(max_bits: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows arrive sorted by key; the last key of a batch waits for the next batch."""
        waiting: list[pd.DataFrame] = []

        def found(rows: pd.DataFrame) -> pd.DataFrame:
            prints = rows["fingerprint"].to_numpy().view(np.uint64)
            pairs = np.array(forest(rows["key"].to_numpy(), prints, max_bits), np.int64).reshape(-1, 2)
            ids = rows["first_id"].to_numpy()
            return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

        for batch in batches:
            if not len(batch):
                continue
            keys = batch["key"].to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if last or (waiting and waiting[-1]["key"].iloc[-1] != keys[-1]):
                yield found(pd.concat([*waiting, batch.iloc[:last]]))
                waiting = []
            waiting.append(batch.iloc[last:])
        if waiting:
            yield found(pd.concat(waiting))

    return search


def near_duplicates(
    prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD
) -> DataFrame:
    """Groups of documents whose fingerprints link up: doc_id, fingerprint, component_id.

    ``prints`` has doc_id and fingerprint, and is read several times. component_id is the
    smallest doc_id reachable over links, the document's own included. Rows without a
    doc_id take part in no link; those with a fingerprint of other documents share their
    component, the rest have none. A key that more than ``crowd`` fingerprints share is
    replaced by finer ones.
    """
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct = saved(distinct, "fingerprints")
    dealt = dealt_by_keys(distinct.where("first_id is not null"), "fingerprint", max_bits, crowd)
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = (
        dealt.repartition(partitions, "key")
        .sortWithinPartitions("key")
        .mapInPandas(_links(max_bits), "a long, b long")
    )
    components = connected_components(links)
    return (
        prints.join(distinct, "fingerprint")
        .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    )


def document_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint of every document, kept in the shared folder."""
    ship_package(documents.sparkSession)
    prints = documents.select(
        "doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")
    )
    return saved(prints, "simhash")


def keep_one_of_each(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The document with the smallest doc_id of each group; columns unchanged.

    Different texts that share a doc_id count as documents of their own, so one row of every
    group stays. Rows without a doc_id cannot be named in a group and all stay.
    """
    prints = document_fingerprints(documents, shingle_words)
    named = prints.where("doc_id is not null")
    if not named.groupBy("doc_id").count().where("count > 1").isEmpty():
        return _one_text_of_each(documents, named, shingle_words, max_bits)
    groups = saved(near_duplicates(prints, max_bits), "simhash-groups")
    gone = groups.where("doc_id != component_id").select(F.col("doc_id").alias("gone")).distinct()
    return documents.join(gone, F.col("doc_id") == F.col("gone"), "left_anti")


def _one_text_of_each(
    documents: DataFrame, prints: DataFrame, shingle_words: int, max_bits: int
) -> DataFrame:
    """The same where a doc_id does not tell texts apart: fingerprints link up, not ids."""
    nodes = prints.select(F.col("fingerprint").alias("doc_id"), "fingerprint").distinct()
    groups = near_duplicates(nodes, max_bits).select("fingerprint", "component_id")
    first = F.min(F.struct("doc_id", "fingerprint")).alias("first")
    kept = prints.join(groups, "fingerprint").groupBy("component_id").agg(first)
    kept = saved(kept.select(F.col("first.doc_id").alias("id"), F.col("first.fingerprint").alias("print")), "kept")
    # the documents travel under one column, so none of their names can clash
    rows = documents.where("doc_id is not null").select(
        F.col("doc_id").alias("id"),
        fingerprint_column(F.col("text"), shingle_words).alias("print"),
        F.struct("*").alias("row"),
    )
    named = rows.join(kept, ["id", "print"]).dropDuplicates(["id", "print"]).select("row.*")
    return named.union(documents.where("doc_id is null"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    prints = document_fingerprints(read_table(spark, tables_dir, "documents"))
    return near_duplicates(prints).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
