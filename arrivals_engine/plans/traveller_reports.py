"""Reports on travellers and on what they met: temperatures at arrival, travellers in any
period, and the layout of arrivals for look-ups by port or day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrivals_engine.operators import arrival_climate, traveller_counts
from arrivals_engine.operators.arrivals import clean_arrivals
from arrivals_engine.plans.record_reports import LATEST_ARRIVAL_RECORDS_SQL
from arrivals_engine.session import new_work_folder
from arrivals_engine.sinks import lookup_layout
from arrivals_engine.sources.tables import read_arrivals, read_postal_codes, read_state_temperatures

TEMPERATURE_AT_ARRIVAL_SQL = f"""
WITH readings AS (
    SELECT p.code, CAST(t.dt AS DATE) AS dt, avg(DISTINCT t.AverageTemperature) AS temperature
    FROM state_temperatures t JOIN postal_codes p ON lower(p.name) = lower(t.State)
    WHERE t.Country = 'United States' AND t.AverageTemperature IS NOT NULL GROUP BY 1, 2),
current AS (
    SELECT cicid, i94addr AS state, DATE '1960-01-01' + CAST(arrdate AS INTEGER) AS arrival_date
    FROM ({LATEST_ARRIVAL_RECORDS_SQL}) WHERE i94addr IS NOT NULL)
SELECT cicid, state, arrival_date, max(dt) AS reading_month, arg_max(temperature, dt) AS temperature
FROM current LEFT JOIN readings
ON code = state AND month(dt) = month(arrival_date) AND dt <= arrival_date GROUP BY 1, 2, 3
"""

#: Exact numbers, which the report estimates.
TRAVELLERS_IN_ANY_PERIOD_SQL = """
WITH arrived AS (
    SELECT i94addr AS state, make_date(CAST(i94yr AS INTEGER), CAST(i94mon AS INTEGER), 1) AS month, admnum
    FROM arrivals WHERE i94addr IS NOT NULL),
months AS (SELECT DISTINCT month AS last_month FROM arrived)
SELECT CAST(last_month - INTERVAL 11 MONTH AS DATE) AS first_month, last_month, state,
       count(DISTINCT admnum) AS travellers
FROM months JOIN arrived ON month <= last_month AND month >= last_month - INTERVAL 11 MONTH
GROUP BY 1, 2, 3
"""


def temperature_at_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current record with the last known temperature of its state and time of year."""
    return arrival_climate.temperature_at_arrival(
        read_arrivals(spark, tables_dir),
        read_postal_codes(spark, tables_dir),
        read_state_temperatures(spark, tables_dir),
    )


def travellers_in_any_period(
    spark: SparkSession, tables_dir: str, periods: DataFrame | None = None
) -> DataFrame:
    """Store the travellers' summaries and answer periods from them, by default every twelve months."""
    table = new_work_folder(spark, "traveller-summaries")
    traveller_counts.add_deliveries(read_arrivals(spark, tables_dir), table)
    summaries = traveller_counts.read_summaries(spark, table)
    if periods is None:
        periods = traveller_counts.twelve_months_ending(summaries)
    return traveller_counts.travellers_in_periods(summaries, periods)


def port_and_day_lookup_layout(
    spark: SparkSession, tables_dir: str, files: int = lookup_layout.FILES
) -> DataFrame:
    """Store the cleaned arrivals for look-ups by port or day; tells what each one costs."""
    path = new_work_folder(spark, "lookup-layout")
    lookup_layout.write_for_lookups(clean_arrivals(read_arrivals(spark, tables_dir)), path, files)
    return lookup_layout.lookup_costs(spark, path)
