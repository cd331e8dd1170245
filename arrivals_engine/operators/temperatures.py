"""Temperature transforms: the 2013 US filter, the state-code lookup and climate reports.

The temperature table is bounded (subdivisions x months), so its per-subdivision
windows hold at most a few thousand rows each. Reports that average temperatures count
identical rows once, because the export repeats some rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrivals_engine.functions.columns import text_contains

UNITED_STATES = "United States"


def date_column(temps: DataFrame) -> F.Column:
    """``dt`` as a date whether the input holds ISO text or an already typed date."""
    if isinstance(temps.schema["dt"].dataType, T.DateType):
        return F.col("dt")
    return F.to_date(F.col("dt"), "yyyy-MM-dd")


def with_date(temps: DataFrame) -> DataFrame:
    return temps.withColumn("dt", date_column(temps))


def in_year_text(year: str = "2013") -> F.Column:
    """The date's text contains ``year`` (the warehouse's year test)."""
    return text_contains(F.col("dt"), year)


def temperature_columns(temps: DataFrame) -> DataFrame:
    """Date, temperature and subdivision name."""
    return temps.select(date_column(temps).alias("dt"), "AverageTemperature", "State")


def temperature_year_flag(temps: DataFrame, year: str = "2013") -> DataFrame:
    """Every row with ``in_year`` telling whether its date text contains ``year``."""
    return temps.select(
        date_column(temps).alias("dt"), "State", in_year_text(year).alias("in_year")
    )


def country_year_rows(temps: DataFrame, country: str = UNITED_STATES, year: str = "2013"):
    """Rows of one country (exact text) whose date text contains ``year``."""
    return temps.where((F.col("Country") == F.lit(country)) & in_year_text(year))


def us_temperatures_2013(temps: DataFrame, country: str = UNITED_STATES, year: str = "2013"):
    """Date, temperature and state of the country's rows in the year; repeats kept."""
    rows = country_year_rows(temps, country, year)
    return rows.select(date_column(rows).alias("dt"), "AverageTemperature", "State")


def temperature_city_lookup(temps: DataFrame, cities: DataFrame) -> DataFrame:
    """Every temperature row left-joined to every city record of the same state name.

    ``cities`` holds flattened city records. A row appears once per matching record, or
    once with null city columns; the record's own state name is dropped. The city side
    is a bounded export, which adaptive execution broadcasts once it has measured it.
    """
    c = cities.select(
        F.col("state").alias("_city_state"),
        "state_code",
        "city",
        "male_population",
        "female_population",
        "race",
    )
    joined = temps.join(c, temps["State"] == c["_city_state"], "left").drop("_city_state")
    return joined.select(
        date_column(temps).alias("dt"),
        "AverageTemperature",
        "AverageTemperatureUncertainty",
        "State",
        "Country",
        "state_code",
        "city",
        "male_population",
        "female_population",
        "race",
    )


def temperature_dimension(
    temps: DataFrame, cities: DataFrame, country: str = UNITED_STATES, year: str = "2013"
) -> DataFrame:
    """The temperature dimension: the country's rows of the year with their state code.

    Each kept row repeats once per city record of its state name (race rows included),
    or appears once with a null code when no city matches.
    """
    kept = country_year_rows(temps, country, year)
    codes = cities.select(F.col("state").alias("_city_state"), "state_code")
    joined = kept.join(codes, kept["State"] == codes["_city_state"], "left")
    return joined.select(
        date_column(kept).alias("dt"),
        "AverageTemperature",
        F.col("State").alias("state"),
        "state_code",
    )


def distinct_known(temps: DataFrame) -> DataFrame:
    """Distinct rows with a temperature, with a typed date."""
    return with_date(temps.where(F.col("AverageTemperature").isNotNull()).distinct())


def temperature_climatology(temps: DataFrame) -> DataFrame:
    """Long-run mean temperature per subdivision and calendar month over all years."""
    rows = distinct_known(temps)
    return rows.groupBy("Country", "State", F.month("dt").alias("month")).agg(
        F.count(F.lit(1)).alias("years"),
        F.avg("AverageTemperature").alias("mean_temperature"),
        F.min(F.year("dt")).alias("first_year"),
        F.max(F.year("dt")).alias("last_year"),
    )


def temperature_anomaly(temps: DataFrame, year: int = 2013, country: str = UNITED_STATES):
    """Per state and month of ``year``: temperature, earlier-years baseline, difference.

    One aggregate computes both means: the year's rows and the rows of earlier years of
    the same calendar month.
    """
    rows = distinct_known(temps.where(F.col("Country") == F.lit(country)))
    this_year = F.year("dt") == F.lit(year)
    before = F.year("dt") < F.lit(year)
    grouped = rows.groupBy(F.col("State").alias("state"), F.month("dt").alias("month")).agg(
        F.count_if(this_year).alias("_n"),
        F.avg(F.when(this_year, F.col("AverageTemperature"))).alias("temp_2013"),
        F.avg(F.when(before, F.col("AverageTemperature"))).alias("baseline"),
    )
    return grouped.where(F.col("_n") > 0).select(
        "state",
        "month",
        "temp_2013",
        "baseline",
        (F.col("temp_2013") - F.col("baseline")).alias("anomaly"),
    )


def state_climate(temps: DataFrame, year: int = 2013, country: str = UNITED_STATES):
    """Mean temperature of each state over the distinct known rows of ``year``."""
    rows = distinct_known(temps.where(F.col("Country") == F.lit(country)))
    return (
        rows.where(F.year("dt") == F.lit(year))
        .groupBy(F.col("State").alias("state"))
        .agg(
            F.count(F.lit(1)).alias("months"),
            F.avg("AverageTemperature").alias("avg_temperature_2013"),
        )
    )


def monthly_state_temperature(temps: DataFrame, year: int = 2013, country: str = UNITED_STATES):
    """Mean temperature per state name and month of ``year`` over distinct known rows."""
    rows = distinct_known(temps.where(F.col("Country") == F.lit(country)))
    return (
        rows.where(F.year("dt") == F.lit(year))
        .groupBy(F.col("State").alias("state_name"), F.month("dt").alias("month"))
        .agg(F.avg("AverageTemperature").alias("temperature"))
    )


def temperature_gap_fill(temps: DataFrame) -> DataFrame:
    """Fill missing months of each subdivision by straight-line interpolation.

    A month is known when it has a temperature (the mean of its distinct values). Other
    months take the value on the line between the nearest known months before and after,
    weighted by the distance in months; with no known month on one side they stay null.
    """
    typed = with_date(temps)
    months = typed.groupBy("Country", "State", "dt").agg(
        F.expr("avg(DISTINCT AverageTemperature)").alias("value")
    )
    index = F.year("dt") * 12 + F.month("dt")
    point = F.when(F.col("value").isNotNull(), F.struct(index.alias("i"), F.col("value").alias("v")))
    series = Window.partitionBy("Country", "State").orderBy("dt")
    before = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = series.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    framed = months.select(
        "Country",
        "State",
        "dt",
        "value",
        index.alias("i"),
        F.last(point, ignorenulls=True).over(before).alias("prev"),
        F.first(point, ignorenulls=True).over(after).alias("next"),
    )
    known = F.col("value").isNotNull()
    bracketed = F.col("prev").isNotNull() & F.col("next").isNotNull()
    line = F.col("prev.v") + (F.col("next.v") - F.col("prev.v")) * (
        (F.col("i") - F.col("prev.i")) / (F.col("next.i") - F.col("prev.i"))
    )
    return framed.select(
        "Country",
        "State",
        "dt",
        F.when(known, F.col("value")).when(bracketed, line).alias("temperature"),
        (~known & bracketed).alias("filled"),
    )


def state_reference(codes: DataFrame, temps: DataFrame, country: str = UNITED_STATES) -> DataFrame:
    """Every postal code with its name and the name's spelling in the temperature table.

    Names match when they differ in letter case only. The spelling is null where the country
    has no such subdivision; a code has one row for each spelling found.
    """
    spellings = (
        temps.where(F.col("Country") == F.lit(country))
        .select(F.col("State").alias("temperature_state"))
        .distinct()
    )
    same_name = F.lower("name") == F.lower("temperature_state")
    return codes.join(spellings, same_name, "left").select(
        F.col("code").alias("state_code"), F.col("name").alias("state"), "temperature_state"
    )
