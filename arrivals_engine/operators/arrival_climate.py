"""The last known temperature at each arrival.

Readings end before the arrivals begin, so an arrival takes the latest earlier reading of
the same calendar month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivals_engine.functions.columns import sas_date
from arrivals_engine.operators.records import latest_records
from arrivals_engine.operators.temperatures import UNITED_STATES, state_reference


def monthly_readings(codes: DataFrame, temps: DataFrame) -> DataFrame:
    """Per state code and calendar month its readings, oldest first: state, month, readings.

    Repeated rows count once, and differing readings of one month are averaged. One row
    holds as many readings as there are years.
    """
    names = state_reference(codes, temps).where("temperature_state is not null")
    monthly = (
        temps.where((F.col("Country") == UNITED_STATES) & F.col("AverageTemperature").isNotNull())
        .join(names.select("state_code", "temperature_state"), F.col("State") == F.col("temperature_state"))
        .groupBy("state_code", F.to_date("dt").alias("reading_month"))
        .agg(F.expr("avg(DISTINCT AverageTemperature)").alias("temperature"))
    )
    readings = F.array_sort(F.collect_list(F.struct("reading_month", "temperature")))
    return monthly.groupBy(
        F.col("state_code").alias("state"), F.month("reading_month").alias("month")
    ).agg(readings.alias("readings"))


def temperature_at_arrival(rows: DataFrame, codes: DataFrame, temps: DataFrame) -> DataFrame:
    """Every current record with a state, and the last reading of its time of year.

    The reading is null where the code has none before the arrival, as for territories.
    Arrivals are joined once, to a row per state and calendar month.
    """
    arrivals = latest_records(rows).where("i94addr is not null")
    arrivals = arrivals.select(
        "cicid", F.col("i94addr").alias("state"), sas_date(F.col("arrdate")).alias("arrival_date")
    ).withColumn("month", F.month("arrival_date"))
    earlier = F.filter("readings", lambda reading: reading["reading_month"] <= F.col("arrival_date"))
    return (
        arrivals.join(monthly_readings(codes, temps), ["state", "month"], "left")
        .withColumn("earlier", earlier)
        .withColumn("last", F.get("earlier", F.size("earlier") - 1))
        .select("cicid", "state", "arrival_date", "last.reading_month", "last.temperature")
    )
