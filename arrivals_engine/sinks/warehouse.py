"""Partitioned Parquet writes of warehouse tables.

Before a partitioned write the rows are clustered on the partition columns, so each
folder is written by few tasks (few files) instead of every task writing a file into
every folder. Two clusterings:

- ``rebalance`` (large tables such as the cleaned arrivals): adaptive execution splits
  a skewed key, such as a state holding a tenth of all arrivals, over several tasks and
  merges small ones.
- ``by_key`` (tables whose rows per key are bounded, such as the state-month
  aggregates with one row per folder): a plain hash repartition over the configured
  shuffle partitions, which keeps many folders being written in parallel even when
  the table is small.

A write that replaces a whole table counts its rows on the way, and leaves the number in a
small file beside the tables. Checks take it from there instead of reading the table again.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from arrivals_engine.schemas import TableSpec
from arrivals_engine.sources.filesystem import read_text, write_text


def table_location(warehouse: str, spec: TableSpec) -> str:
    return f"{warehouse.rstrip('/')}/{spec.name}"


def _count_file(warehouse: str, spec: TableSpec) -> str:
    return f"{warehouse.rstrip('/')}/_row_counts/{spec.name}.json"


def written_rows(warehouse: str, spec: TableSpec) -> int | None:
    """Rows of the table as counted while it was written; null where it was changed since."""
    return json.loads(read_text(_count_file(warehouse, spec)) or "null")


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast the table's columns by name, data columns first."""
    return df.select(
        *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in spec.stored_schema.fields]
    )


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_columns: list[str] | tuple[str, ...],
    *,
    overwrite: str = "static",
    mode: str = "overwrite",
    clustering: str = "rebalance",
    max_records_per_file: int = 5_000_000,
    counted: Observation | None = None,
) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_columns``.

    ``overwrite="static"`` replaces the whole table, so partitions absent from the new
    data disappear; ``"dynamic"`` replaces only the partitions the new data holds.
    ``counted`` receives the number of rows written, as ``rows``.
    """
    keys = [F.col(f"`{c}`") for c in partition_columns]
    if clustering == "by_key":
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        clustered = df.repartition(partitions, *keys)
    elif clustering == "rebalance":
        clustered = df.hint("rebalance", *keys)
    else:
        raise ValueError(f"unknown clustering {clustering!r}")
    if counted is not None:
        # after the shuffle, where a task that is run again counts once
        clustered = clustered.observe(counted, F.count(F.lit(1)).alias("rows"))
    (
        clustered.write.mode(mode)
        .option("partitionOverwriteMode", overwrite)
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*partition_columns)
        .parquet(path)
    )


def write_table(
    df: DataFrame,
    warehouse: str,
    spec: TableSpec,
    *,
    overwrite: str = "static",
    mode: str = "overwrite",
    clustering: str = "by_key",
) -> str:
    """Write a warehouse table under its declared columns and partitioning."""
    path = table_location(warehouse, spec)
    whole = mode == "overwrite" and overwrite == "static"
    counted = Observation() if whole else None
    if written_rows(warehouse, spec) is not None:
        write_text(_count_file(warehouse, spec), "null")
    write_partitioned(
        conform(df, spec),
        path,
        spec.partition_columns,
        overwrite=overwrite,
        mode=mode,
        clustering=clustering,
        counted=counted,
    )
    if counted is not None:
        write_text(_count_file(warehouse, spec), json.dumps(counted.get["rows"]))
    return path
