"""Corpus tables, and intermediate results kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrivals_engine.session import new_work_folder
from arrivals_engine.sources.tables import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the corpus: ``documents``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(table_path(tables_dir, name))


def saved(frame: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a table written to the shared folder.

    Cuts the lineage: the rows are computed once, and a lost executor takes none along.
    """
    path = new_work_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
