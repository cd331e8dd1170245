"""Toxic documents, found by a chain of linear classifiers.

The chain predicts one category after another. Each later model also reads the
probabilities of the earlier ones. In training these come from models that have not seen
the document (five folds), so a later model learns how far an earlier one can be trusted on
new text.

A document is described by which words and word beginnings occur in it. Only those that
labelled documents prove to go with a category are kept, so long documents gather no noise.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine.llm.tables import read_table, saved
from arrivals_engine.session import ship_package

CATEGORIES = ("low_quality", "toxic")
#: About as many labelled documents are learned from, chosen by a hash of their id.
SAMPLE_DOCUMENTS = 20_000
FEATURES_PER_CATEGORY = 200
#: Least likelihood ratio (G squared) between a feature and a category.
LEAST_EVIDENCE = 20.0
FOLDS = 5
BEGINNINGS = (3, 4, 5)
MEMORY_WORDS = 300_000
_WORD = re.compile(r"[^\W\d_]+|[^\w\s]+")


def word_features(word: str) -> list[str]:
    """A word, and its beginnings marked with a star."""
    return [word, *[word[:n] + "*" for n in BEGINNINGS if len(word) > n]]


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall(text.lower())) if isinstance(text, str) else set()


@dataclass
class Chain:
    """Linear models over the features found, one for each category in order."""

    categories: tuple[str, ...]
    features: dict[str, int]
    weights: list[np.ndarray]
    _known: dict[str, tuple[int, ...]] = field(default_factory=dict, repr=False)

    def present(self, text: str | None) -> np.ndarray:
        """The numbers of the features that occur in a text."""
        found: set[int] = set()
        for word in words_of(text):
            own = self._known.get(word)
            if own is None:
                own = tuple(self.features[f] for f in word_features(word) if f in self.features)
                if len(self._known) >= MEMORY_WORDS:
                    self._known.clear()
                self._known[word] = own
            if own:
                found.update(own)
        return np.fromiter(found, np.int64, len(found))

    def probabilities(self, text: str | None) -> list[float]:
        own, earlier = self.present(text), []
        for w in self.weights:
            n = len(self.features)
            x = w[own].sum() + np.dot(w[n : n + len(earlier)], earlier) + w[-1]
            earlier.append(float(_sigmoid(x)))
        return earlier


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps; the last column of ``x`` is constant."""
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(25):
        p = _sigmoid(x @ w.astype(x.dtype))
        gradient = x.T @ (p - y) + ridge * w
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_chain(x: np.ndarray, labels: np.ndarray, folds: np.ndarray) -> list[np.ndarray]:
    """Weights of each category's model: features, earlier probabilities, constant."""
    constant, earlier, weights = np.ones((len(x), 1), x.dtype), np.zeros((len(x), 0), x.dtype), []
    for y in labels.T:
        inputs = np.hstack((x, earlier, constant))
        weights.append(_fit_linear(inputs, y))
        unseen = np.zeros(len(x))
        for k in np.unique(folds):
            rest = folds != k
            own = _fit_linear(inputs[rest], y[rest]) if rest.any() else weights[-1]
            unseen[~rest] = _sigmoid(inputs[~rest] @ own)
        earlier = np.column_stack((earlier, unseen.astype(x.dtype)))
    return weights


def _feature_counts(categories: Sequence[str]):
    """Documents of a partition with each feature, in all and in each category."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            by_labels: dict[tuple[int, ...], Counter] = {}
            for text, *labels in batch[["text", *categories]].itertuples(index=False):
                features = {f for word in words_of(text) for f in word_features(word)}
                by_labels.setdefault(tuple(labels), Counter()).update(features)
            for labels, counts in by_labels.items():
                n = np.fromiter(counts.values(), np.int64, len(counts))
                own = {c: n * y for c, y in zip(categories, labels, strict=True)}
                yield pd.DataFrame({"feature": list(counts), "n": n} | own)

    return count


def _evidence(n: Column, both: Column, total: int, positive: int) -> Column:
    """Likelihood ratio of a feature in n documents, ``both`` of them in the category."""

    def term(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    share = positive / total
    rest, other = F.lit(positive) - both, F.lit(total - positive) - (n - both)
    return 2 * (
        term(both, n * share)
        + term(n - both, n * (1 - share))
        + term(rest, (total - n) * share)
        + term(other, (total - n) * (1 - share))
    )


def learn_chain(
    labelled: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> Chain:
    """A chain for the 0/1 columns ``categories`` of ``labelled`` (doc_id, text, ...).

    Rows with a null text or label are left out. Without any rows the chain finds no
    document in any category.
    """
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ("text", *categories)])
    labelled = labelled.where(known).select("doc_id", "text", *[F.col(c).cast("int") for c in categories])
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    share = sample_documents / max(1, labelled.count())
    sample = saved(labelled.where(chance < share), "toxicity-sample")
    total, *positive = sample.agg(F.count("*"), *[F.sum(c) for c in categories]).first()
    if not total:
        return Chain(tuple(categories), {}, [np.array([0.0] * k + [-30.0]) for k in range(len(categories))])
    schema = "feature string, n long, " + ", ".join(f"{c} long" for c in categories)
    counts = (
        sample.mapInPandas(_feature_counts(categories), schema)
        .groupBy("feature")
        .agg(*[F.sum(c).alias(c) for c in ("n", *categories)])
        .where("n >= 3")
    )
    counts = saved(counts, "toxicity-features")
    chosen: dict[str, int] = {}
    for category, n in zip(categories, positive, strict=True):
        evidence = _evidence(F.col("n"), F.col(category), total, n)
        best = (
            counts.withColumn("evidence", evidence)
            .where(F.col("evidence") >= LEAST_EVIDENCE)
            .orderBy(F.desc("evidence"), "feature")
            .limit(FEATURES_PER_CATEGORY)
        )
        for row in best.select("feature").collect():
            chosen.setdefault(row[0], len(chosen))
    chain = Chain(tuple(categories), chosen, [])

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [chain.present(t).tolist() for t in batch["text"]]
            yield batch.drop(columns="text").assign(present=own)

    ints = ", ".join(f"{c} int" for c in categories)
    rows = sample.mapInPandas(describe, f"doc_id long, {ints}, present array<long>").toPandas()
    rows = rows.sort_values("doc_id", kind="stable", ignore_index=True)
    x = np.zeros((len(rows), len(chosen)), np.float32)
    for i, own in enumerate(rows["present"]):
        x[i, np.asarray(own, np.int64)] = 1
    labels = rows[list(categories)].to_numpy(float)
    chain.weights = fit_chain(x, labels, np.arange(len(rows)) % FOLDS)
    return chain


def toxicity_of(chain: Chain, spark: SparkSession, text: Column) -> Column:
    """A struct with the probability of each category; null texts count as empty."""
    shared = spark.sparkContext.broadcast(chain)

    @F.pandas_udf(", ".join(f"{c} double" for c in chain.categories))
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [shared.value.probabilities(t) for t in texts]
            yield pd.DataFrame(rows, columns=list(chain.categories))

    return predict(text)


def labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their judgements: low_quality and toxic, each 0 or 1."""
    judged = labels.select(
        F.col("doc_id"), (1 - F.col("quality")).alias("low_quality"), F.col("toxic")
    )
    return documents.select("doc_id", "text").join(judged, "doc_id")


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the chain does not find toxic; columns unchanged."""
    spark = documents.sparkSession
    ship_package(spark)
    chain = learn_chain(labelled_documents(documents, labels))
    return documents.where(toxicity_of(chain, spark, F.col("text"))["toxic"] < 0.5)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of low quality and toxicity of every document, and the verdict."""
    ship_package(spark)
    documents = read_table(spark, tables_dir, "documents")
    chain = learn_chain(labelled_documents(documents, read_table(spark, tables_dir, "labels")))
    return documents.select(
        "doc_id", toxicity_of(chain, spark, F.col("text")).alias("p")
    ).select(
        "doc_id",
        (F.col("p.toxic") >= 0.5).alias("toxic"),
        F.col("p.low_quality").alias("p_low_quality"),
        F.col("p.toxic").alias("p_toxic"),
    )
