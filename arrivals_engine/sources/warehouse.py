"""Read stored warehouse tables back with their declared schema.

Partition values come from folder names. Reading with the declared schema keeps their
declared types: a state code such as ``'99'`` stays text and a null partition comes
back null, where type inference would turn codes into numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrivals_engine.schemas import TableSpec
from arrivals_engine.sinks.warehouse import table_location


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """A partitioned Parquet folder read with ``schema`` (partition columns included)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def read_table(spark: SparkSession, warehouse: str, spec: TableSpec) -> DataFrame:
    """A stored warehouse table: data columns first, then partition columns."""
    return read_partitioned(spark, table_location(warehouse, spec), spec.stored_schema)
