"""Arrival deliveries stored as Parquet files, one file per delivery.

All delivery files below a root are read in one multi-file scan under the declared
arrival schema. Parquet columns are matched by name, so files that list their columns
in another order, carry extra columns or lack one are combined correctly: extras are
dropped and missing columns read as null. One scan is the union of all deliveries
without one plan node per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrivals_engine.schemas import ARRIVALS_SCHEMA


def read_parquet_deliveries(
    spark: SparkSession, root: str, pattern: str = "*.parquet", schema=ARRIVALS_SCHEMA
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .parquet(root)
    )
