"""How many different travellers came in any period, from small stored summaries.

A summary holds a sketch of the admission numbers of one state and month. Sketches of
several months can be merged without counting anyone twice, so periods of any length are
answered from the summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Two to this power registers a sketch: estimates stray by 0.8 % typically.
SKETCH_SIZE = 14
SUMMARIES = "delivery string, state string, month date, travellers binary"


def add_deliveries(rows: DataFrame, table: str) -> None:
    """Add the summaries of the deliveries in ``rows`` to the table, one for each state and month.

    Stored summaries are neither read nor changed, except those of the same deliveries, which
    are replaced: adding a delivery again changes nothing.
    """
    summaries = (
        rows.where("i94addr is not null")
        .groupBy(
            F.col("src_file").alias("delivery"),
            F.col("i94addr").alias("state"),
            F.make_date(F.col("i94yr").cast("int"), F.col("i94mon").cast("int"), F.lit(1)).alias("month"),
        )
        .agg(F.hll_sketch_agg(F.col("admnum").cast("long"), SKETCH_SIZE).alias("travellers"))
    )
    (
        summaries.repartition("delivery")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("delivery")
        .parquet(table)
    )


def read_summaries(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(table)


def twelve_months_ending(summaries: DataFrame) -> DataFrame:
    """For every month with arrivals, the twelve months that end with it."""
    months = summaries.select(F.col("month").alias("last_month")).distinct()
    return months.select(F.add_months("last_month", -11).alias("first_month"), "last_month")


def travellers_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated travellers per period and state with arrivals in it.

    ``periods`` has first_month and last_month, both first days of a month and included.
    """
    month = F.explode(F.sequence("first_month", "last_month", F.expr("interval 1 month")))
    months = periods.distinct().withColumn("month", month)
    merged = F.hll_union_agg("travellers")
    return (
        summaries.join(months, "month")
        .groupBy("first_month", "last_month", "state")
        .agg(F.hll_sketch_estimate(merged).alias("travellers"))
    )
