"""Arrivals warehouse on Spark.

Turns monthly arrival deliveries (SAS files, zipped CSV or Parquet), a JSON export of
city demographics and a CSV of monthly state temperatures into a partitioned Parquet
warehouse of dimension and fact tables, plus the reports analysts run on it.

Layout:

- ``sources``: readers for the raw inputs and the stored warehouse tables.
- ``sinks``: partitioned Parquet writes with explicit overwrite semantics.
- ``functions``: column expressions shared by the transforms.
- ``operators``: pure ``DataFrame -> DataFrame`` transforms and reports.
- ``plans``: jobs that read, transform and write whole tables.
- ``streaming``: Structured Streaming versions of the ingest and summary jobs.
"""

__all__ = ["schemas", "session"]
