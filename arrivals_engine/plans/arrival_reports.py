"""Arrival reports as runnable queries: each takes a session and the folder holding the
input tables and returns a lazy DataFrame.

Reference SQL beside each query states its result over the views ``arrivals``,
``city_demographics`` and ``state_temperatures``; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrivals_engine.operators import arrival_analytics as analytics
from arrivals_engine.operators import arrivals as ops
from arrivals_engine.sources.tables import read_arrivals

CLEANED_ARRIVALS_SQL = """
SELECT i94yr AS arrival_year, i94mon AS arrival_month, arrdate AS arrival_date,
       depdate AS departure_date, i94addr AS state, i94port AS city_of_arrival,
       gender, biryear AS age
FROM arrivals WHERE i94addr IS NOT NULL
"""

ARRIVALS_PER_STATE_MONTH_SQL = """
SELECT i94addr AS state, i94mon AS arrival_month, count(*) AS age
FROM arrivals WHERE i94addr IS NOT NULL GROUP BY 1, 2
"""

FEMALE_ARRIVALS_PER_STATE_MONTH_SQL = """
SELECT i94addr AS state, i94mon AS arrival_month, count(*) AS age
FROM arrivals WHERE i94addr IS NOT NULL AND gender = 'F' GROUP BY 1, 2
"""

MEAN_BIRTH_YEAR_PER_STATE_MONTH_SQL = """
SELECT i94addr AS state, i94mon AS arrival_month, avg(biryear) AS age
FROM arrivals WHERE i94addr IS NOT NULL GROUP BY 1, 2
"""

FEMALE_SHARE_PER_STATE_MONTH_SQL = """
SELECT state, arrival_month, "count", f_count, f_count::DOUBLE / "count" AS female_distribution
FROM (SELECT i94addr AS state, i94mon AS arrival_month, count(*) AS "count",
             count(*) FILTER (WHERE gender = 'F') AS f_count
      FROM arrivals WHERE i94addr IS NOT NULL GROUP BY 1, 2)
WHERE f_count > 0
"""

FEMALE_ARRIVAL_ROWS_SQL = CLEANED_ARRIVALS_SQL + " AND gender = 'F'"

FEMALE_COUNTS_RENAMED_SQL = """
SELECT i94addr AS f_state, i94mon AS f_arrival_month, count(*) AS f_count
FROM arrivals WHERE i94addr IS NOT NULL AND gender = 'F' GROUP BY 1, 2
"""

ARRIVAL_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM arrivals WHERE i94addr IS NOT NULL"

ARRIVAL_SUMMARY_SQL = """
SELECT state, arrival_month, "count", f_count, f_count::DOUBLE / "count" AS female_distribution, age
FROM (SELECT i94addr AS state, i94mon AS arrival_month, count(*) AS "count",
             count(*) FILTER (WHERE gender = 'F') AS f_count, avg(biryear) AS age
      FROM arrivals WHERE i94addr IS NOT NULL GROUP BY 1, 2)
WHERE f_count > 0
"""

GENDER_SHARES_PER_STATE_MONTH_SQL = """
SELECT state, arrival_month, arrivals, f::DOUBLE / arrivals AS female_share,
       m::DOUBLE / arrivals AS male_share, (arrivals - f - m)::DOUBLE / arrivals AS other_share
FROM (SELECT i94addr AS state, i94mon AS arrival_month, count(*) AS arrivals,
             count(*) FILTER (WHERE gender = 'F') AS f, count(*) FILTER (WHERE gender = 'M') AS m
      FROM arrivals WHERE i94addr IS NOT NULL GROUP BY 1, 2)
"""

ARRIVALS_PER_STATE_YEAR_MONTH_SQL = """
SELECT i94addr AS state, i94yr AS arrival_year, i94mon AS arrival_month, count(*) AS arrivals,
       count(*) FILTER (WHERE gender = 'F') AS female_arrivals
FROM arrivals WHERE i94addr IS NOT NULL GROUP BY 1, 2, 3
"""

AGE_BAND_DISTRIBUTION_SQL = """
SELECT state, age_band, arrivals, arrivals::DOUBLE / sum(arrivals) OVER (PARTITION BY state) AS share
FROM (SELECT i94addr AS state, CAST(floor((i94yr - biryear) / 10) * 10 AS INTEGER) AS age_band,
             count(*) AS arrivals
      FROM arrivals WHERE i94addr IS NOT NULL GROUP BY 1, 2)
"""

TOP_STATES_BY_ARRIVALS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, state) AS INTEGER) AS rank, state, arrivals
FROM (SELECT i94addr AS state, count(*) AS arrivals FROM arrivals
      WHERE i94addr IS NOT NULL GROUP BY 1)
ORDER BY arrivals DESC, state LIMIT 10
"""

PEAK_MONTH_PER_STATE_SQL = """
SELECT state, arrival_month, arrivals FROM (
  SELECT *, max(arrivals) OVER (PARTITION BY state) AS peak
  FROM (SELECT i94addr AS state, i94mon AS arrival_month, count(*) AS arrivals
        FROM arrivals WHERE i94addr IS NOT NULL GROUP BY 1, 2))
WHERE arrivals = peak
"""

DECODED_ARRIVALS_SQL = """
SELECT cicid, i94addr AS state,
       CAST(DATE '1960-01-01' + CAST(arrdate AS INTEGER) AS DATE) AS arrival_date,
       CAST(DATE '1960-01-01' + CAST(depdate AS INTEGER) AS DATE) AS departure_date,
       i94yr - biryear AS age_years, CAST(depdate - arrdate AS INTEGER) AS stay_days
FROM arrivals WHERE i94addr IS NOT NULL
"""

ARRIVALS_PER_PORT_SQL = """
SELECT i94port, count(*) AS arrivals, count(*)::DOUBLE / (SELECT count(*) FROM arrivals) AS share
FROM arrivals GROUP BY 1
"""

STAY_LENGTH_BY_STATE_SQL = """
SELECT i94addr AS state, count(*) AS stays, avg(depdate - arrdate) AS mean_stay_days,
       CAST(max(depdate - arrdate) AS BIGINT) AS max_stay_days
FROM arrivals WHERE i94addr IS NOT NULL AND depdate IS NOT NULL AND depdate >= arrdate
GROUP BY 1
"""

YEAR_OVER_YEAR_ARRIVALS_SQL = """
SELECT state, arrival_month, arrivals_2015, arrivals_2016,
       CASE WHEN arrivals_2015 <> 0 THEN (arrivals_2016 - arrivals_2015)::DOUBLE / arrivals_2015 END AS change
FROM (SELECT i94addr AS state, i94mon AS arrival_month,
             count(*) FILTER (WHERE i94yr = 2015) AS arrivals_2015,
             count(*) FILTER (WHERE i94yr = 2016) AS arrivals_2016
      FROM arrivals WHERE i94addr IS NOT NULL AND i94yr IN (2015, 2016) GROUP BY 1, 2)
"""

VISA_MIX_PER_STATE_MONTH_SQL = """
SELECT state, arrival_month, arrivals, business, pleasure, student,
       business::DOUBLE / arrivals AS business_share, pleasure::DOUBLE / arrivals AS pleasure_share,
       student::DOUBLE / arrivals AS student_share
FROM (SELECT i94addr AS state, i94mon AS arrival_month, count(*) AS arrivals,
             count(*) FILTER (WHERE i94visa = 1) AS business,
             count(*) FILTER (WHERE i94visa = 2) AS pleasure,
             count(*) FILTER (WHERE i94visa = 3) AS student
      FROM arrivals WHERE i94addr IS NOT NULL GROUP BY 1, 2)
"""

PORT_STATE_FLOWS_SQL = """
SELECT i94port, state, arrivals,
       arrivals::DOUBLE / sum(arrivals) OVER (PARTITION BY i94port) AS share_of_port,
       arrivals::DOUBLE / sum(arrivals) OVER (PARTITION BY state) AS share_of_state
FROM (SELECT i94port, i94addr AS state, count(*) AS arrivals FROM arrivals
      WHERE i94addr IS NOT NULL GROUP BY 1, 2)
"""


def cleaned_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned arrivals table: eight columns under warehouse names, rows with a state."""
    return ops.clean_arrivals(read_arrivals(spark, tables_dir))


def arrivals_per_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned arrivals per state and month, stored as ``age``."""
    return ops.arrivals_per_state_month(cleaned_arrivals(spark, tables_dir))


def female_arrivals_per_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female arrivals per state and month; groups without one are absent."""
    return ops.female_arrivals_per_state_month(cleaned_arrivals(spark, tables_dir))


def mean_birth_year_per_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean birth year per state and month, stored as ``age``."""
    return ops.mean_birth_year_per_state_month(cleaned_arrivals(spark, tables_dir))


def female_share_per_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and female counts with the female share, for groups with a female row."""
    return ops.female_share_per_state_month(cleaned_arrivals(spark, tables_dir))


def female_arrival_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned arrivals whose gender is exactly ``'F'``."""
    return ops.female_arrival_rows(cleaned_arrivals(spark, tables_dir))


def female_counts_renamed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female counts per state and month under join-helper names."""
    return ops.female_counts_renamed(female_arrivals_per_state_month(spark, tables_dir))


def arrival_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of cleaned arrival rows."""
    return ops.row_count(cleaned_arrivals(spark, tables_dir))


def arrival_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined state-month summary computed straight from the raw arrivals."""
    return ops.arrival_summary(cleaned_arrivals(spark, tables_dir))


def gender_shares_per_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female, male and other-or-unknown shares per state and month, every group kept."""
    return analytics.gender_shares_per_state_month(read_arrivals(spark, tables_dir))


def arrivals_per_state_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals and female arrivals per state, year and month, without merging years."""
    return analytics.arrivals_per_state_year_month(read_arrivals(spark, tables_dir))


def age_band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per state and ten-year age band, with the band's share of the state."""
    return analytics.age_band_distribution(read_arrivals(spark, tables_dir))


def top_states_by_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten state codes with the most arrivals, ranked 1 to 10."""
    return analytics.top_states_by_arrivals(read_arrivals(spark, tables_dir))


def peak_month_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's busiest arrival month or months."""
    return analytics.peak_month_per_state(read_arrivals(spark, tables_dir))


def decoded_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned arrivals with dates decoded, age in years and stay length in days."""
    return analytics.decoded_arrivals(read_arrivals(spark, tables_dir))


def arrivals_per_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per port of entry and the port's share of all arrivals."""
    return analytics.arrivals_per_port(read_arrivals(spark, tables_dir))


def stay_length_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: stays with a usable departure, mean and longest stay in days."""
    return analytics.stay_length_by_state(read_arrivals(spark, tables_dir))


def year_over_year_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and calendar month: arrivals in 2015 and 2016 and the relative change."""
    return analytics.year_over_year_arrivals(read_arrivals(spark, tables_dir))


def visa_mix_per_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per state and month by visa class, with each class's share."""
    return analytics.visa_mix_per_state_month(read_arrivals(spark, tables_dir))


def port_state_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per port and destination state with the flow's share of each."""
    return analytics.port_state_flows(read_arrivals(spark, tables_dir))
