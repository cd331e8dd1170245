"""Analyst reports over the raw arrivals: shares, bands, peaks, stays and trends.

Each report groups on a small key domain (state codes, ports, months), so the grouped
aggregate is combined map-side and the shuffle carries one row per key per task. Ratios
over a group total are computed on the aggregated rows, never on the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrivals_engine.functions.columns import col, is_female, is_male, ratio, sas_date


def _with_state(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("i94addr").isNotNull())


def gender_shares_per_state_month(raw: DataFrame) -> DataFrame:
    """Female, male and other-or-unknown shares per state and month, every group kept."""
    grouped = (
        _with_state(raw)
        .groupBy(F.col("i94addr").alias("state"), F.col("i94mon").alias("arrival_month"))
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.count_if(is_female(F.col("gender"))).alias("f"),
            F.count_if(is_male(F.col("gender"))).alias("m"),
        )
    )
    return grouped.select(
        "state",
        "arrival_month",
        "arrivals",
        ratio(col("f"), col("arrivals")).alias("female_share"),
        ratio(col("m"), col("arrivals")).alias("male_share"),
        ratio(col("arrivals") - col("f") - col("m"), col("arrivals")).alias("other_share"),
    )


def arrivals_per_state_year_month(raw: DataFrame) -> DataFrame:
    """Arrivals and female arrivals per state, year and month; years are not merged."""
    return (
        _with_state(raw)
        .groupBy(
            F.col("i94addr").alias("state"),
            F.col("i94yr").alias("arrival_year"),
            F.col("i94mon").alias("arrival_month"),
        )
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.count_if(is_female(F.col("gender"))).alias("female_arrivals"),
        )
    )


def age_band_distribution(raw: DataFrame) -> DataFrame:
    """Arrivals per state and ten-year age band (arrival year minus birth year).

    Rows without a birth year form their own null band. The share divides by the
    state's total, taken over the aggregated bands of that state.
    """
    age = F.col("i94yr") - F.col("biryear")
    banded = _with_state(raw).select(
        F.col("i94addr").alias("state"),
        (F.floor(age / 10) * 10).cast("int").alias("age_band"),
    )
    counts = banded.groupBy("state", "age_band").agg(F.count(F.lit(1)).alias("arrivals"))
    state_total = F.sum("arrivals").over(Window.partitionBy("state"))
    return counts.withColumn("share", ratio(col("arrivals"), state_total))


def arrivals_per_state(raw: DataFrame) -> DataFrame:
    return (
        _with_state(raw)
        .groupBy(F.col("i94addr").alias("state"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )


def top_states_by_arrivals(raw: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` state codes by arrivals, ties broken by code in byte order.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one small merge,
    so no task sorts the whole table.
    """
    ranked = arrivals_per_state(raw).orderBy(F.desc("arrivals"), F.asc("state")).limit(top)
    order = Window.orderBy(F.desc("arrivals"), F.asc("state"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "state", "arrivals"
    )


def peak_month_per_state(raw: DataFrame) -> DataFrame:
    """Per state, the arrival month or months with the most arrivals; ties all kept."""
    counts = (
        _with_state(raw)
        .groupBy(F.col("i94addr").alias("state"), F.col("i94mon").alias("arrival_month"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    peak = F.max("arrivals").over(Window.partitionBy("state"))
    return counts.withColumn("peak", peak).where(F.col("arrivals") == F.col("peak")).drop("peak")


def decoded_arrivals(raw: DataFrame) -> DataFrame:
    """Cleaned arrivals with SAS day numbers as dates, age in years and stay length."""
    return _with_state(raw).select(
        F.col("cicid"),
        F.col("i94addr").alias("state"),
        sas_date(F.col("arrdate")).alias("arrival_date"),
        sas_date(F.col("depdate")).alias("departure_date"),
        (F.col("i94yr") - F.col("biryear")).alias("age_years"),
        (F.col("depdate") - F.col("arrdate")).cast("int").alias("stay_days"),
    )


def arrivals_per_port(raw: DataFrame) -> DataFrame:
    """Arrivals per port-of-entry code and the port's share of all arrivals.

    The grand total is summed over the aggregated ports (a few hundred codes), not over
    the raw rows, so the single-partition window sees one row per port.
    """
    counts = raw.groupBy("i94port").agg(F.count(F.lit(1)).alias("arrivals"))
    total = F.sum("arrivals").over(Window.partitionBy())
    return counts.withColumn("share", ratio(col("arrivals"), total))


def stay_length_by_state(raw: DataFrame) -> DataFrame:
    """Per state: stays with a usable departure, their mean and their longest length."""
    stay = F.col("depdate") - F.col("arrdate")
    usable = _with_state(raw).where(
        F.col("depdate").isNotNull() & (F.col("depdate") >= F.col("arrdate"))
    )
    return usable.groupBy(F.col("i94addr").alias("state")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg(stay).alias("mean_stay_days"),
        F.max(stay).cast("bigint").alias("max_stay_days"),
    )


def year_over_year_arrivals(raw: DataFrame, first: int = 2015, second: int = 2016) -> DataFrame:
    """Arrivals per state and calendar month in two years and the relative change."""
    in_first = F.col("i94yr") == F.lit(float(first))
    in_second = F.col("i94yr") == F.lit(float(second))
    counts = (
        _with_state(raw)
        .where(in_first | in_second)
        .groupBy(F.col("i94addr").alias("state"), F.col("i94mon").alias("arrival_month"))
        .agg(
            F.count_if(in_first).alias(f"arrivals_{first}"),
            F.count_if(in_second).alias(f"arrivals_{second}"),
        )
    )
    a, b = col(f"arrivals_{first}"), col(f"arrivals_{second}")
    return counts.withColumn("change", F.when(a != 0, ratio(b - a, a)))


# Visa classes as coded in the arrival records.
VISA_CLASSES = ((1.0, "business"), (2.0, "pleasure"), (3.0, "student"))


def visa_mix_per_state_month(raw: DataFrame) -> DataFrame:
    """Arrivals per state and month split by visa class (business, pleasure, student),
    with each class's share of the group; other or missing classes count in the total
    only. One grouped pass with conditional counts, no pivot."""
    visa = F.col("i94visa")
    grouped = (
        _with_state(raw)
        .groupBy(F.col("i94addr").alias("state"), F.col("i94mon").alias("arrival_month"))
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            *[F.count_if(visa == F.lit(code)).alias(name) for code, name in VISA_CLASSES],
        )
    )
    return grouped.select(
        "state",
        "arrival_month",
        "arrivals",
        *[F.col(name) for _, name in VISA_CLASSES],
        *[ratio(col(name), col("arrivals")).alias(f"{name}_share") for _, name in VISA_CLASSES],
    )


def port_state_flows(raw: DataFrame) -> DataFrame:
    """Arrivals per port of entry and destination state, with the flow's share of the
    port's arrivals and of the state's arrivals. Both totals are summed over the
    aggregated flows (ports x states), never over raw rows."""
    flows = (
        _with_state(raw)
        .groupBy("i94port", F.col("i94addr").alias("state"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    port_total = F.sum("arrivals").over(Window.partitionBy("i94port"))
    state_total = F.sum("arrivals").over(Window.partitionBy("state"))
    return flows.select(
        "i94port",
        "state",
        "arrivals",
        ratio(col("arrivals"), port_total).alias("share_of_port"),
        ratio(col("arrivals"), state_total).alias("share_of_state"),
    )
