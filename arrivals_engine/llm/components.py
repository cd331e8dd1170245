"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivals_engine.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach: node, component.

    ``links`` has two columns of node ids. Each round hangs the larger neighbours of every
    node onto its smallest neighbour, then the smaller ones, until only stars are left;
    rounds grow with the logarithm of the longest path. Minima are combined before the
    shuffle and joined back, so a node with very many links needs no task of its own.
    """
    a, b = links.columns
    links = saved(_turned(links.select(F.col(a).alias("node"), F.col(b).alias("to"))), "links")
    before = None
    while True:
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        larger = (
            both.join(least, "node")
            .where("to > node")
            .select(F.col("to").alias("node"), F.least("least", "node").alias("to"))
        )
        larger = _turned(larger)
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node")
        links = saved(
            _turned(
                smaller.select(F.col("to").alias("node"), F.col("least").alias("to")).union(
                    least.select("node", "least")
                )
            ),
            "links",
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("to").alias("node")).distinct()
    return links.union(roots.select("node", "node")).toDF("node", "component")


def _turned(links: DataFrame) -> DataFrame:
    """Distinct links, each from the larger to the smaller node."""
    return links.select(
        F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to")
    ).where("node != to").distinct()
