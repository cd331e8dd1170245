"""Queries that write warehouse tables from the input tables and return them as read
back from storage. Each run writes below a fresh folder of the session's shared
checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrivals_engine.functions.columns import US_STATE_CODES
from arrivals_engine.operators import cities as city_ops
from arrivals_engine.operators import records
from arrivals_engine.operators import state_reports
from arrivals_engine.plans import incremental, warehouse_jobs
from arrivals_engine.schemas import ARRIVALS_SCHEMA, D_CITY_DEMOGRAPHIC
from arrivals_engine.session import new_work_folder
from arrivals_engine.sinks.warehouse import write_partitioned, write_table
from arrivals_engine.sources.tables import (
    read_arrivals,
    read_city_demographics,
    read_state_temperatures,
)
from arrivals_engine.sources.warehouse import read_partitioned, read_table

CITY_DIMENSION_WRITE_SQL = """
SELECT fields.male_population AS male_population, fields.female_population AS female_population,
       fields.race AS race, fields.state_code AS state_code, fields.state AS state, fields.city AS city
FROM city_demographics
"""

OVERWRITE_REPLACES_TABLE_SQL = """
SELECT fields.state AS state, fields.city AS city, fields.male_population AS male_population,
       fields.female_population AS female_population, fields.race AS race,
       fields.state_code AS state_code
FROM city_demographics WHERE fields.state_code < 'M'
"""

ARRIVAL_STATE_QUARANTINE_SQL = """
SELECT cicid, src_file, i94addr,
       CASE WHEN i94addr IS NULL THEN 'missing_state' ELSE 'unknown_state' END AS reason
FROM arrivals
WHERE i94addr IS NULL OR i94addr NOT IN ({codes})
""".format(codes=", ".join(f"'{c}'" for c in US_STATE_CODES))


def city_dimension_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flattened city records as the city dimension and read it back."""
    warehouse = new_work_folder(spark, "city-dimension")
    cities = city_ops.flatten_city_records(read_city_demographics(spark, tables_dir))
    write_table(cities, warehouse, D_CITY_DEMOGRAPHIC)
    return read_table(spark, warehouse, D_CITY_DEMOGRAPHIC)


def overwrite_replaces_table(spark: SparkSession, tables_dir: str, below: str = "M") -> DataFrame:
    """Write all city records by state code, overwrite with the codes below ``below``,
    and read back: partitions absent from the second write are gone."""
    path = new_work_folder(spark, "city-by-code") + "/cities"
    cities = city_ops.flatten_city_records(read_city_demographics(spark, tables_dir))
    columns = ["state", "city", "male_population", "female_population", "race", "state_code"]
    write_partitioned(
        cities.select(*columns), path, ["state_code"], overwrite="static", clustering="by_key"
    )
    subset = cities.where(F.col("state_code") < F.lit(below)).select(*columns)
    write_partitioned(subset, path, ["state_code"], overwrite="static", clustering="by_key")
    schema = T.StructType(
        [T.StructField(c, cities.schema[c].dataType) for c in columns]
    )
    return read_partitioned(spark, path, schema)


MONTHLY_FACT_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("f_count", T.LongType()),
        T.StructField("female_distribution", T.DoubleType()),
        T.StructField("mean_birth_year", T.DoubleType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("arrival_year", T.IntegerType()),
        T.StructField("arrival_month", T.IntegerType()),
    ]
)


def monthly_fact_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The by-year monthly fact, written partitioned by arrival year and month and read
    back. Unlike the classic fact it keeps the state code and does not merge years."""
    fact = state_reports.monthly_fact_by_year(
        read_arrivals(spark, tables_dir),
        read_city_demographics(spark, tables_dir),
        read_state_temperatures(spark, tables_dir),
    )
    path = new_work_folder(spark, "monthly-fact") + "/f_monthly_arrivals_by_year"
    write_partitioned(
        fact.select(*[f.name for f in MONTHLY_FACT_SCHEMA.fields]),
        path,
        ["arrival_year", "arrival_month"],
        clustering="by_key",
    )
    return read_partitioned(spark, path, MONTHLY_FACT_SCHEMA).select(
        "state",
        "arrival_year",
        "arrival_month",
        "count",
        "f_count",
        "female_distribution",
        "mean_birth_year",
        "state_name",
        "avg_temperature",
    )


QUARANTINE_SCHEMA = T.StructType(list(ARRIVALS_SCHEMA.fields) + [T.StructField("reason", T.StringType())])


def quarantine_arrivals(spark: SparkSession, raw: DataFrame, folder: str) -> DataFrame:
    """Write valid rows as the clean table and invalid ones, with the reason, as the
    quarantine table. Each write is its own column-pruned scan of the input; nothing the
    size of the input is cached."""
    tagged = raw.withColumn("reason", records.quarantine_reason(F.col("i94addr")))
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
        f"{folder}/clean_arrivals"
    )
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        f"{folder}/quarantined_arrivals"
    )
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{folder}/quarantined_arrivals")


def arrival_state_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined arrivals (missing or non-US state code) with the reason."""
    folder = new_work_folder(spark, "state-quarantine")
    quarantined = quarantine_arrivals(spark, read_arrivals(spark, tables_dir), folder)
    return quarantined.select("cicid", "src_file", "i94addr", "reason")


def arrival_upsert_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the deliveries one at a time, in delivery order, into a current-records
    table keyed by record id; returns the final stored table."""
    folder = new_work_folder(spark, "current-records")
    return incremental.upsert_deliveries(spark, read_arrivals(spark, tables_dir), folder)


MONTHLY_REFRESH_SQL = """
SELECT state, arrival_month, "count", f_count, f_count::DOUBLE / "count" AS female_distribution, age
FROM (SELECT i94addr AS state, i94mon AS arrival_month, count(*) AS "count",
             count(*) FILTER (WHERE gender = 'F') AS f_count, avg(biryear) AS age
      FROM arrivals WHERE i94addr IS NOT NULL AND i94mon = 7 GROUP BY 1, 2)
WHERE f_count > 0
"""


def monthly_refresh(spark: SparkSession, tables_dir: str, month: int = 7) -> DataFrame:
    """Build the arrival tables, then rebuild one arrival month in place; returns that
    month's summary rows as stored."""
    warehouse = new_work_folder(spark, "monthly-refresh")
    raw = read_arrivals(spark, tables_dir)
    warehouse_jobs.build_arrival_dimensions(spark, raw, warehouse)
    return incremental.refresh_month(spark, raw, warehouse, month)


def monthly_backfill_loop(spark: SparkSession, tables_dir: str, pause_after: int = 6) -> DataFrame:
    """Backfill the arrival tables delivery month by delivery month: pause after
    ``pause_after`` months, then resume from the log to the last month; returns the
    summary as stored."""
    folder = new_work_folder(spark, "backfill")
    raw = read_arrivals(spark, tables_dir)
    warehouse, work = f"{folder}/warehouse", f"{folder}/progress"
    incremental.backfill_by_month(spark, raw, warehouse, work, max_months=pause_after)
    return incremental.backfill_by_month(spark, raw, warehouse, work)
