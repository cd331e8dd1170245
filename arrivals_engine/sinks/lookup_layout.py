"""Stores arrivals so that a look-up by port or by day reads only a few of the files.

Rows are cut into stripes by port and each stripe into files by day. Files then hold a
narrow range of both, and the ranges in their footers let a reader skip most of them. The
cuts come from the counts per port and day, so files are about equally large although
some ports hold many times the rows of others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrivals_engine.functions.columns import sas_date
from arrivals_engine.session import checkpointed

FILES = 64
PORT, DAY = "city_of_arrival", "arrival_date"


def _share_before(order: list[str], within: list[str]) -> Column:
    """The share of rows that come before a port and day, from 0 to below 1."""
    group = Window.partitionBy(*within)
    before = F.sum("rows").over(group.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - F.col("rows")
    return before / F.sum("rows").over(group)


def file_numbers(rows: DataFrame, files: int = FILES) -> DataFrame:
    """The file that each port and day goes to: city_of_arrival, arrival_date, file.

    Only counts are ordered here: as many rows as there are ports times days.
    """
    stripes = max(1, math.isqrt(files))
    slices = max(1, files // stripes)
    stripe = F.floor(_share_before([PORT, DAY], []) * stripes)
    place = F.floor(_share_before([DAY, PORT], ["stripe"]) * slices)
    counts = rows.groupBy(PORT, DAY).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("stripe", stripe).select(
        PORT, DAY, (F.col("stripe") * slices + place).cast("int").alias("file")
    )


def write_for_lookups(rows: DataFrame, path: str, files: int = FILES) -> None:
    """Write all ``rows``, repeats included, into at most ``files`` files."""
    numbers = file_numbers(rows, files).withColumnsRenamed({PORT: "port", DAY: "day"})
    same = F.col(PORT).eqNullSafe(F.col("port")) & F.col(DAY).eqNullSafe(F.col("day"))
    (
        rows.join(numbers, same)
        .repartitionById(files, F.col("file"))
        .sortWithinPartitions(PORT, DAY)
        .select(*rows.columns)
        .write.parquet(path)
    )


def _files_read(ranges: str, value: Column) -> Column:
    held = F.filter(ranges, lambda file: (file["least"] <= value) & (file["most"] >= value))
    return F.size(held).cast("long")


def lookup_costs(spark: SparkSession, path: str) -> DataFrame:
    """For every port and every day: the rows of a look-up, and the files it has to read.

    A file is read if the value lies between the least and the greatest it holds.
    """
    table = spark.read.parquet(path)
    found = []
    for column in (PORT, DAY):
        # Kept, so that the ranges come from these few rows: the least text of a group is found
        # by sorting, which takes memory for every row.
        held = checkpointed(
            table.groupBy(column, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
        )
        ranges = (
            held.groupBy("file")
            .agg(F.min(column).alias("least"), F.max(column).alias("most"))
            .agg(F.collect_list(F.struct("least", "most")))
            .scalar()
        )
        value = F.col(column)
        text = value if column == PORT else F.date_format(sas_date(value), "yyyy-MM-dd")
        found.append(
            held.groupBy(column)
            .agg(F.sum("rows").alias("row_count"))
            .withColumn("ranges", ranges)
            .select(
                F.lit(column).alias("filter_column"),
                text.alias("filter_value"),
                "row_count",
                _files_read("ranges", value).alias("files_read"),
            )
        )
    return found[0].union(found[1])
