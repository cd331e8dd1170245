"""Arrival transforms: the cleaned arrivals table and the state-month summaries.

Every summary keeps the warehouse's grouping: by state code and arrival month, with the
year ignored, so a month of 2015 and the same month of 2016 merge. The grouped
aggregates are declarative (count, count_if, avg), so Spark combines them map-side
before the shuffle and a state holding a large share of the rows costs no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivals_engine.functions.columns import col, is_female, ratio

STATE_MONTH = ("state", "arrival_month")

# Raw column -> warehouse column of the cleaned arrivals table, in table order.
CLEANED_COLUMNS = (
    ("i94yr", "arrival_year"),
    ("i94mon", "arrival_month"),
    ("arrdate", "arrival_date"),
    ("depdate", "departure_date"),
    ("i94addr", "state"),
    ("i94port", "city_of_arrival"),
    ("gender", "gender"),
    ("biryear", "age"),
)


def project_arrivals(raw: DataFrame) -> DataFrame:
    """Keep the eight warehouse columns under their warehouse names.

    ``age`` is the birth year and ``city_of_arrival`` the raw port code: the warehouse
    keeps the names it has always used.
    """
    return raw.select(*[col(src).alias(dst) for src, dst in CLEANED_COLUMNS])


def clean_arrivals(raw: DataFrame) -> DataFrame:
    """The cleaned arrivals table: projected rows with a state, nothing else removed."""
    return project_arrivals(raw.where(F.col("i94addr").isNotNull()))


def state_month_measures(cleaned: DataFrame, keys=STATE_MONTH) -> DataFrame:
    """One pass over the cleaned rows: rows, female rows and mean birth year per group.

    All five warehouse summaries derive from this one aggregate, so the input is scanned
    and shuffled once instead of once per table.
    """
    return cleaned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(is_female(F.col("gender"))).alias("f_count"),
        F.avg("age").alias("age"),
    )


def with_female_share(measures: DataFrame) -> DataFrame:
    return measures.withColumn("female_distribution", ratio(col("f_count"), col("count")))


def arrivals_per_state_month(cleaned: DataFrame) -> DataFrame:
    """Rows per state and month, stored under the name ``age``."""
    return cleaned.groupBy(*STATE_MONTH).agg(F.count(F.lit(1)).alias("age"))


def female_arrival_rows(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows whose gender is exactly ``'F'``."""
    return cleaned.where(F.col("gender") == F.lit("F"))


def female_arrivals_per_state_month(cleaned: DataFrame) -> DataFrame:
    """Female rows per state and month; groups without a female row are absent."""
    return female_arrival_rows(cleaned).groupBy(*STATE_MONTH).agg(F.count(F.lit(1)).alias("age"))


def mean_birth_year_per_state_month(cleaned: DataFrame) -> DataFrame:
    """Mean of the non-null birth years per state and month, null when there are none."""
    return cleaned.groupBy(*STATE_MONTH).agg(F.avg("age").alias("age"))


def female_counts_renamed(female_counts: DataFrame) -> DataFrame:
    """Female counts with the helper names used to join them back to the totals."""
    return female_counts.toDF("f_state", "f_arrival_month", "f_count")


def female_share_per_state_month(cleaned: DataFrame) -> DataFrame:
    """Total and female counts and the female share, for groups with a female row.

    Equal to joining the total counts to the female counts on state and month: the inner
    join drops the groups without female rows, which the ``f_count > 0`` filter does here
    without a second aggregate or a join.
    """
    measures = state_month_measures(cleaned).where(F.col("f_count") > 0)
    return with_female_share(measures).select(
        "state", "arrival_month", "count", "f_count", "female_distribution"
    )


def arrival_summary(cleaned: DataFrame) -> DataFrame:
    """The joined state-month summary: counts, female share and mean birth year."""
    measures = state_month_measures(cleaned).where(F.col("f_count") > 0)
    return with_female_share(measures).select(
        "state", "arrival_month", "count", "f_count", "female_distribution", "age"
    )


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One-row table with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate tables with the same columns, matched by name; duplicates stay."""
    if not frames:
        raise ValueError("union_all needs at least one table")
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
