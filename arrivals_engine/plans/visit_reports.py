"""Reports on corrections and stays as runnable queries, each with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrivals_engine.functions.columns import MONTH_ABBREVIATIONS
from arrivals_engine.operators import record_versions, visits
from arrivals_engine.plans.record_reports import LATEST_ARRIVAL_RECORDS_SQL
from arrivals_engine.session import new_work_folder
from arrivals_engine.sources.tables import read_arrivals

ARRIVAL_RECORD_HISTORY_SQL = """
WITH versions AS (
    SELECT DISTINCT cicid, i94addr, i94yr, i94mon, arrdate, depdate, gender, biryear, dtadfile, src_file
    FROM arrivals)
SELECT cicid, CAST(row_number() OVER v AS INTEGER) AS version,
       i94addr, i94yr, i94mon, arrdate, depdate, gender, biryear, dtadfile, src_file,
       CASE WHEN row_number() OVER v = 1 THEN [] ELSE list_filter([
           CASE WHEN arrdate IS DISTINCT FROM lag(arrdate) OVER v THEN 'arrdate' END,
           CASE WHEN biryear IS DISTINCT FROM lag(biryear) OVER v THEN 'biryear' END,
           CASE WHEN depdate IS DISTINCT FROM lag(depdate) OVER v THEN 'depdate' END,
           CASE WHEN gender IS DISTINCT FROM lag(gender) OVER v THEN 'gender' END,
           CASE WHEN i94addr IS DISTINCT FROM lag(i94addr) OVER v THEN 'i94addr' END,
           CASE WHEN i94mon IS DISTINCT FROM lag(i94mon) OVER v THEN 'i94mon' END,
           CASE WHEN i94yr IS DISTINCT FROM lag(i94yr) OVER v THEN 'i94yr' END
       ], lambda name: name IS NOT NULL) END AS changed,
       lead(dtadfile) OVER v AS superseded_on,
       row_number() OVER v = count(*) OVER (PARTITION BY cicid) AS is_current
FROM versions
WINDOW v AS (PARTITION BY cicid ORDER BY
    dtadfile NULLS FIRST, depdate NULLS FIRST, src_file NULLS FIRST, i94addr NULLS FIRST,
    arrdate NULLS FIRST, gender NULLS FIRST, biryear NULLS FIRST, i94yr NULLS FIRST, i94mon NULLS FIRST)
"""

# Takes the current records anew for every delivery month and compares neighbouring months.
ARRIVAL_RESTATEMENTS_SQL = f"""
WITH tagged AS (
    SELECT *, 2000 + CAST(regexp_extract(src_file, 'i94_([a-z]{{3}})([0-9]{{2}})_', 2) AS INTEGER) AS y,
           list_position({list(MONTH_ABBREVIATIONS)}, regexp_extract(src_file, 'i94_([a-z]{{3}})([0-9]{{2}})_', 1)) AS m
    FROM arrivals),
months AS (SELECT y, m, row_number() OVER (ORDER BY y, m) AS d FROM (SELECT DISTINCT y, m FROM tagged)),
current AS (
    SELECT d, t.* FROM months JOIN tagged t ON (t.y, t.m) <= (months.y, months.m)
    QUALIFY row_number() OVER (PARTITION BY d, cicid ORDER BY
        dtadfile DESC NULLS LAST, depdate DESC NULLS LAST, src_file DESC NULLS LAST,
        i94addr DESC NULLS LAST, arrdate DESC NULLS LAST, gender DESC NULLS LAST,
        biryear DESC NULLS LAST, i94yr DESC NULLS LAST, i94mon DESC NULLS LAST) = 1),
counts AS (
    SELECT d, i94addr, i94yr, i94mon, count(*) AS n FROM current WHERE i94addr IS NOT NULL GROUP BY ALL),
steps AS (
    SELECT d, i94addr, i94yr, i94mon, n FROM counts
    UNION ALL SELECT d + 1, i94addr, i94yr, i94mon, -n FROM counts)
SELECT CAST(months.y AS INTEGER) AS file_year, CAST(months.m AS INTEGER) AS file_month,
       i94addr AS state, i94yr AS arrival_year, i94mon AS arrival_month, CAST(sum(n) AS BIGINT) AS change
FROM steps JOIN months USING (d) GROUP BY ALL HAVING sum(n) <> 0
"""

VISITORS_PRESENT_PER_DAY_SQL = f"""
WITH stays AS (
    SELECT i94addr AS state, CAST(arrdate AS INTEGER) AS first_day,
           CAST(least(depdate, (SELECT max(arrdate) FROM arrivals)) AS INTEGER) AS last_day
    FROM ({LATEST_ARRIVAL_RECORDS_SQL})
    WHERE i94addr IS NOT NULL AND depdate >= arrdate),
days AS (SELECT state, unnest(range(first_day, last_day + 1)) AS day FROM stays)
SELECT state, DATE '1960-01-01' + CAST(day AS INTEGER) AS day, count(*) AS visitors FROM days GROUP BY ALL
"""

_DUE_SQL = """
WITH current AS (
    SELECT * FROM arrivals
    QUALIFY row_number() OVER (PARTITION BY cicid ORDER BY
        dtadfile DESC NULLS LAST, depdate DESC NULLS LAST, src_file DESC NULLS LAST,
        i94addr DESC NULLS LAST, arrdate DESC NULLS LAST, gender DESC NULLS LAST,
        biryear DESC NULLS LAST, i94yr DESC NULLS LAST, i94mon DESC NULLS LAST,
        dtaddto DESC NULLS LAST, i94cit DESC NULLS LAST) = 1),
due AS (
    SELECT cicid, i94cit, depdate,
           date_diff('day', DATE '1960-01-01', CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE)) AS due
    FROM current WHERE regexp_full_match(dtaddto, '[0-9]{8}'))
"""

OVERSTAYS_BY_CITIZENSHIP_SQL = f"""{_DUE_SQL}
SELECT i94cit, count(*) AS expected, count(*) FILTER (WHERE depdate > due) AS left_late,
       count(*) FILTER (WHERE depdate IS NULL) AS not_left,
       count(*) FILTER (WHERE depdate IS NULL OR depdate > due) / count(*) AS overstay_rate
FROM due WHERE due <= (SELECT max(arrdate) FROM arrivals) GROUP BY i94cit
"""

OVERSTAY_ALERTS_SQL = f"""{_DUE_SQL}
SELECT cicid, i94cit, DATE '1960-01-01' + CAST(due AS INTEGER) AS due_date,
       CASE WHEN depdate IS NULL THEN 'not_left' ELSE 'left_late' END AS status,
       CAST(coalesce(depdate, (SELECT max(arrdate) FROM arrivals)) - due AS INTEGER) AS days_over
FROM due WHERE due <= (SELECT max(arrdate) FROM arrivals) AND (depdate IS NULL OR depdate > due)
"""


def arrival_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each arrival record, written as a table and read back."""
    history = record_versions.record_history(read_arrivals(spark, tables_dir))
    path = new_work_folder(spark, "record-history") + "/arrival_record_history"
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def arrival_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each delivery month changed the arrivals of every state, year and month."""
    return record_versions.arrival_restatements(read_arrivals(spark, tables_dir))


def visitors_present_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors in each state on each day."""
    return visits.visitors_present(read_arrivals(spark, tables_dir))


def overstays_by_citizenship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late and missing departures per country of citizenship."""
    return visits.overstays_by_citizenship(read_arrivals(spark, tables_dir))
