"""Approximate reports for scale, plus a repeatable sample.

Sketch-based aggregates keep a fixed-size state per group (HyperLogLog++ registers,
quantile summaries), so their memory does not grow with the rows of a group and they
merge map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrivals_engine.operators.arrivals import clean_arrivals


def approx_distinct_admissions(raw: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null admission numbers per state code (HyperLogLog++)."""
    return (
        raw.where(F.col("i94addr").isNotNull())
        .groupBy(F.col("i94addr").alias("state"))
        .agg(F.approx_count_distinct("admnum", rsd=relative_sd).alias("distinct_admissions"))
    )


def approx_birth_year_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of birth year per state code.

    ``accuracy`` bounds the rank error by 1/accuracy of each state's rows.
    """
    quantiles = F.percentile_approx("biryear", [0.5, 0.9], accuracy)
    grouped = (
        raw.where(F.col("i94addr").isNotNull())
        .groupBy(F.col("i94addr").alias("state"))
        .agg(quantiles.alias("q"))
    )
    return grouped.select(
        "state",
        F.col("q")[0].alias("median_birth_year"),
        F.col("q")[1].alias("p90_birth_year"),
    )


def heavy_hitter_ports(raw: DataFrame, share: float = 0.02) -> DataFrame:
    """Ports of entry carrying at least ``share`` of all arrival rows, with counts.

    Port codes form a small domain, so the grouped count is combined map-side into one
    row per port and task; the counts it reports are exact, which meets any error
    allowance. The threshold is applied over the aggregated ports.
    """
    counts = raw.groupBy("i94port").agg(F.count(F.lit(1)).alias("est_arrivals"))
    total = F.sum("est_arrivals").over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .where(F.col("est_arrivals") >= F.lit(share) * F.col("_total"))
        .select("i94port", "est_arrivals")
    )


def arrival_sample(raw: DataFrame, seed: int, fraction: float = 0.01) -> DataFrame:
    """Each cleaned arrival kept independently with probability ``fraction``.

    ``raw`` is a scan of files. A row is drawn by a hash of the seed, its file's name and
    its place in the file, so the same seed over the same files gives the same rows however
    Spark splits them.
    """
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return clean_arrivals(raw.where(F.pmod(draw, F.lit(1 << 40)) < F.lit(int(fraction * (1 << 40)))))
