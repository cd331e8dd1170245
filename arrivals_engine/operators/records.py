"""Record-level operators on raw arrivals: current versions, exact repeats, state
quarantine, null profile and per-delivery audits.

Grouping by record id or delivery file is skew-safe: every aggregate here is
declarative (max of a struct, count, min, max), so Spark reduces each group map-side
to one row per task before the shuffle, even when one id or file holds a third of
the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrivals_engine.functions.columns import (
    delivery_month,
    delivery_year,
    is_us_state,
    null_or_nan,
    sas_date,
)

# Columns that decide which version of a record is current, most significant first;
# the first three are the delivery order, the rest break ties between differing rows.
VERSION_ORDER = (
    "dtadfile",
    "depdate",
    "src_file",
    "i94addr",
    "arrdate",
    "gender",
    "biryear",
    "i94yr",
    "i94mon",
)

# Columns of the current-records table.
CURRENT_COLUMNS = (
    "cicid",
    "i94addr",
    "i94yr",
    "i94mon",
    "arrdate",
    "depdate",
    "gender",
    "biryear",
    "dtadfile",
    "src_file",
)


def version_key() -> F.Column:
    """A struct that orders versions of a record; Spark orders null below any value."""
    return F.struct(*[F.col(c) for c in VERSION_ORDER])


def latest_records(
    rows: DataFrame, also: tuple[str, ...] = (), over_versions: dict[str, F.Column] | None = None
) -> DataFrame:
    """One current version per record id: the greatest by ``VERSION_ORDER``.

    ``max`` of a struct holding the order key and the payload picks the whole winning
    row in one aggregate, with partial aggregation before the shuffle. The columns ``also``
    are returned too; where rows tie on the order key, the greatest values of these win.
    ``over_versions`` names aggregates over all versions of a record that are returned with it.
    """
    over_versions = over_versions or {}
    columns = CURRENT_COLUMNS + also
    payload = [c for c in columns if c not in VERSION_ORDER and c != "cicid"]
    best = rows.groupBy("cicid").agg(
        F.max(F.struct(version_key().alias("k"), *[F.col(c) for c in payload])).alias("best"),
        *[value.alias(name) for name, value in over_versions.items()],
    )
    return best.select(
        "cicid",
        *[
            (F.col(f"best.k.{c}") if c in VERSION_ORDER else F.col(f"best.{c}")).alias(c)
            for c in columns
            if c != "cicid"
        ],
        *over_versions,
    )


def duplicate_records(rows: DataFrame) -> DataFrame:
    """Rows delivered more than once with every column equal (nulls equal), with the
    number of copies."""
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select("cicid", "src_file", "copies")


def quarantine_reason(code: F.Column) -> F.Column:
    """Why a state code is quarantined; null for a valid US state code."""
    return F.when(code.isNull(), F.lit("missing_state")).when(
        ~is_us_state(code), F.lit("unknown_state")
    )


def split_by_state_validity(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows, and the quarantined rows with every column plus ``reason``."""
    with_reason = rows.withColumn("reason", quarantine_reason(F.col("i94addr")))
    valid = with_reason.where(F.col("reason").isNull()).drop("reason")
    quarantined = with_reason.where(F.col("reason").isNotNull())
    return valid, quarantined


def null_profile(rows: DataFrame) -> DataFrame:
    """Nulls per column (NaN counts for floating columns) and the table's row count.

    One scan computes every count in a single global aggregate; the one-row result is
    then turned into one row per column.
    """
    floating = (T.DoubleType, T.FloatType)
    counts = [
        F.count_if(null_or_nan(F.col(f"`{f.name}`"), isinstance(f.dataType, floating))).alias(
            f"n{i}"
        )
        for i, f in enumerate(rows.schema.fields)
    ]
    totals = rows.agg(F.count(F.lit(1)).alias("row_count"), *counts)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                for i, f in enumerate(rows.schema.fields)
            ]
        )
    ).alias("c")
    return totals.select(stacked, "row_count").select("c.column_name", "c.null_count", "row_count")


def departure_before_arrival(rows: DataFrame) -> DataFrame:
    """Rows whose recorded departure precedes the arrival, and by how many days."""
    return rows.where(F.col("depdate").isNotNull() & (F.col("depdate") < F.col("arrdate"))).select(
        "cicid",
        "src_file",
        "arrdate",
        "depdate",
        (F.col("arrdate") - F.col("depdate")).cast("int").alias("days_early"),
    )


def late_delivered_arrivals(rows: DataFrame) -> DataFrame:
    """Per delivery file: rows, and rows whose arrival month precedes the month the file
    covers (named in the file name)."""
    per_file = rows.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(
            (F.col("i94yr") < delivery_year(F.col("src_file")))
            | (
                (F.col("i94yr") == delivery_year(F.col("src_file")))
                & (F.col("i94mon") < delivery_month(F.col("src_file")))
            )
        ).alias("late_rows"),
    )
    return per_file.select(
        "src_file",
        delivery_year(F.col("src_file")).alias("file_year"),
        delivery_month(F.col("src_file")).alias("file_month"),
        "rows",
        "late_rows",
    )


def arrival_file_audit(rows: DataFrame) -> DataFrame:
    """Per delivery file: rows, rows with a state, distinct record ids, date range."""
    return rows.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("i94addr").alias("rows_with_state"),
        F.countDistinct("cicid").alias("distinct_cicid"),
        sas_date(F.min("arrdate")).alias("first_arrival"),
        sas_date(F.max("arrdate")).alias("last_arrival"),
    )
