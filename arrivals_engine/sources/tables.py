"""Readers for the raw inputs when they are already stored as Parquet.

Each reader applies the declared schema, so Spark prunes columns and pushes filters
into the Parquet scan and never samples the data to infer types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrivals_engine.schemas import (
    ARRIVALS_SCHEMA,
    CITY_DEMOGRAPHICS_SCHEMA,
    POSTAL_CODES_SCHEMA,
    STATE_TEMPERATURES_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw arrival records, one row per record as delivered."""
    return spark.read.schema(ARRIVALS_SCHEMA).parquet(table_path(tables_dir, "arrivals"))


def read_city_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City demographics export: one record per city and race, nested under ``fields``."""
    return spark.read.schema(CITY_DEMOGRAPHICS_SCHEMA).parquet(
        table_path(tables_dir, "city_demographics")
    )


def read_state_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly subdivision temperatures with the date still as text."""
    return spark.read.schema(STATE_TEMPERATURES_SCHEMA).parquet(
        table_path(tables_dir, "state_temperatures")
    )


def read_postal_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-letter postal codes of the United States with the names they stand for."""
    return spark.read.schema(POSTAL_CODES_SCHEMA).parquet(table_path(tables_dir, "postal_codes"))
