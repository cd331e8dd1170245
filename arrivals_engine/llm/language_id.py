"""Language identification by prediction by partial matching.

For every language a tree of byte contexts, up to three bytes deep, predicts the next byte.
A context that has not seen the byte escapes to the next shorter one, which shares the
escape's probability among the bytes that the longer context has never seen. A text belongs
to the language under which its code is shortest.

The trees are learned once from a bounded sample and then stand still. So all escapes are
worked out beforehand, and reading a byte is one look-up for all languages together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine.llm.tables import read_table
from arrivals_engine.llm.text_batches import parts
from arrivals_engine.session import ship_package

#: About as many documents of each language are learned from, chosen by a hash of their id.
SAMPLE_DOCUMENTS = 2_000
PART_CHARS = 1_000_000
UNKNOWN = "und"
_BLANK = b"   "
_FOLD = np.array([c + 32 if 65 <= c <= 90 else c if c >= 97 or c == 39 else 32 for c in range(256)], np.uint8)
_FOLD[123:128] = 32


@dataclass
class ContextTrees:
    """Frozen statistics: code lengths in bits by context and next byte."""

    languages: list[str]
    symbol: np.ndarray  # of each folded byte
    symbols: int
    row: np.ndarray  # of each context of three symbols
    bits: np.ndarray  # [row, symbol, language]

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits that each text (rows) takes under each language (columns)."""
        raw = [t.encode() for t in texts]
        data = np.frombuffer(_BLANK + _BLANK.join(raw) + _BLANK, np.uint8)
        s = self.symbol[_FOLD[data]].astype(np.int32)
        context = (s[:-3] * self.symbols + s[1:-2]) * self.symbols + s[2:-1]
        bits = self.bits[self.row[context] * self.symbols + s[3:]]
        sizes = np.array([len(r) for r in raw])
        starts = np.cumsum(sizes + len(_BLANK)) - sizes - len(_BLANK)
        edges = np.column_stack((starts, starts + sizes)).ravel()
        sums = np.add.reduceat(bits, edges, axis=0, dtype=np.float64)[::2]
        return np.where(sizes[:, None] > 0, sums, 0.0)


def _four_byte_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each byte follows each three, summed up over a batch."""
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            for part in parts(rows["text"], PART_CHARS):
                data = _FOLD[np.frombuffer(_BLANK + _BLANK.join(t.encode() for t in part), np.uint8)]
                d = data.astype(np.int64)
                grams, n = np.unique(
                    d[:-3] << 24 | d[1:-2] << 16 | d[2:-1] << 8 | d[3:], return_counts=True
                )
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})


def learn_context_trees(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ContextTrees | None:
    """Context trees of all languages in ``labelled`` (doc_id, text, lang); None if empty.

    What reaches the driver are counts of four-byte sequences of the sample.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").count().collect()  # a row for each language
    if not sizes:
        return None
    shares = F.create_map(*[F.lit(v) for lang, n in sizes for v in (lang, sample_documents / n)])
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    counts = (
        labelled.where(chance < shares[F.col("lang")])
        .select("lang", "text")
        .mapInPandas(_four_byte_counts, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    return _freeze(counts) if len(counts) else None


def _freeze(counts: pd.DataFrame) -> ContextTrees:
    languages = sorted(counts["lang"].unique())
    grams = counts["gram"].to_numpy()
    parts_ = np.stack([grams >> 24 & 255, grams >> 16 & 255, grams >> 8 & 255, grams & 255])
    seen = np.unique(parts_)
    size = len(seen) + 1  # the last symbol stands for every byte never seen
    symbol = np.full(256, size - 1, np.int32)
    symbol[seen] = np.arange(len(seen))
    a, b, c, d = symbol[parts_]
    deepest, place = np.unique((a * size + b) * size + c, return_inverse=True)
    short, middle = np.arange(size * size), deepest % (size * size)
    bits = np.empty((size * size + len(deepest), size, len(languages)), np.float32)
    for k, lang in enumerate(languages):
        own = (counts["lang"] == lang).to_numpy()
        n = counts["n"].to_numpy()[own].astype(float)

        def tree(contexts: int, where: np.ndarray, own=own, n=n) -> np.ndarray:
            return np.bincount(where[own] * size + d[own], n, contexts * size).reshape(-1, size)

        p = np.full((1, size), 1 / size)
        p = _escape(tree(1, np.zeros_like(a)), p)
        p = _escape(tree(size, c), np.broadcast_to(p, (size, size)))
        p = _escape(tree(size * size, b * size + c), p[short % size])
        bits[: size * size, :, k] = -np.log2(p)
        bits[size * size :, :, k] = -np.log2(_escape(tree(len(deepest), place), p[middle]))
    row = np.tile(np.arange(size * size, dtype=np.int32), size)
    row[deepest] = size * size + np.arange(len(deepest))
    return ContextTrees(languages, symbol, size, row, bits.reshape(-1, len(languages)))


def _escape(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of a context from its counts and those of the next shorter one.

    An escape is as likely as the context has seen different bytes (method C).
    """
    total, kinds = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
    unseen = np.where(counts > 0, 0.0, shorter)
    left = unseen.sum(axis=1, keepdims=True)
    kinds = np.where(left > 0, kinds, 0)
    seen = counts / np.maximum(total + kinds, 1)
    share = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
    return seen + share * unseen / np.where(left > 0, left, 1.0)


def language_of(trees: ContextTrees | None, spark: SparkSession, text: Column) -> Column:
    """A struct of lang, the predicted language, and score.

    The score is the language's probability when all were equally likely before. Texts
    that are null or have no letter, and all texts if nothing was learned, are ``und``
    with score 0. Of equal code lengths the first language by name wins.
    """
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if trees is None:
        return nothing
    shared = spark.sparkContext.broadcast(trees)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(shared.value.languages, object)
        for texts in batches:
            lengths = [shared.value.code_lengths(p) for p in parts(texts, PART_CHARS)]
            bits = np.concatenate([np.zeros((0, len(names))), *lengths])
            more = bits - bits.min(axis=1, keepdims=True)
            score = 1 / np.exp2(-np.minimum(more, 1000)).sum(axis=1)
            yield pd.DataFrame({"lang": names[bits.argmin(axis=1)], "score": score})

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(nothing)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; one fifth is held out from learning."""
    ship_package(spark)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = read_table(spark, tables_dir, "documents")
    trees = learn_context_trees(documents.where(~held_out).select("doc_id", "text", "lang"))
    return documents.select(
        "doc_id", held_out.alias("held_out"), language_of(trees, spark, F.col("text")).alias("found")
    ).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
