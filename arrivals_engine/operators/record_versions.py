"""What corrections changed: the versions of each arrival record, and how every delivery
month restated the arrival counts.

Repeated rows are reduced before anything is ordered, so a window holds one row per
version (or per delivery month) of a record id, and spills if one id has very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrivals_engine.functions.columns import delivery_month, delivery_year
from arrivals_engine.operators.records import CURRENT_COLUMNS, VERSION_ORDER, version_key

# Columns whose changes the history names, in alphabetical order.
TRACKED_COLUMNS = ("arrdate", "biryear", "depdate", "gender", "i94addr", "i94mon", "i94yr")


def record_history(rows: DataFrame) -> DataFrame:
    """Every version of each record id, numbered from the oldest.

    ``changed`` names the tracked columns that differ from the version before (null against
    a value differs), ``superseded_on`` is the date the next version was filed, and
    ``is_current`` marks the last one.
    """
    versions = rows.select(*CURRENT_COLUMNS).distinct()
    order = Window.partitionBy("cicid").orderBy(*[F.col(c).asc_nulls_first() for c in VERSION_ORDER])
    number = F.row_number().over(order)
    changes = [
        F.when((number > 1) & ~F.col(c).eqNullSafe(F.lag(c).over(order)), F.lit(c))
        for c in TRACKED_COLUMNS
    ]
    return versions.select(
        "cicid",
        number.alias("version"),
        *[c for c in CURRENT_COLUMNS if c != "cicid"],
        F.array_compact(F.array(*changes)).alias("changed"),
        F.lead("dtadfile").over(order).alias("superseded_on"),
        F.lead(F.lit(True)).over(order).isNull().alias("is_current"),
    )


def arrival_restatements(rows: DataFrame) -> DataFrame:
    """Per delivery month, the change it made to the arrivals of each state, year and month.

    What is known after a month is the current version of every record over all files up to
    that month. A record adds one to the group it moves into and takes one from the group it
    leaves; records that stay put, repeats and re-sent records change nothing. Files whose
    name tells no month come first, under a null month.
    """
    name = F.col("src_file")
    delivered = rows.groupBy(
        "cicid", delivery_year(name).alias("file_year"), delivery_month(name).alias("file_month")
    ).agg(F.max(version_key()).alias("best"))
    by_month = Window.partitionBy("cicid").orderBy("file_year", "file_month")
    known = delivered.withColumn(
        "now", F.max("best").over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("before", F.lag("now").over(by_month))

    def step(version: str, change: int) -> F.Column:
        return F.struct(
            F.col(f"{version}.i94addr").alias("state"),
            F.col(f"{version}.i94yr").alias("arrival_year"),
            F.col(f"{version}.i94mon").alias("arrival_month"),
            F.lit(change).alias("change"),
        )

    steps = known.select(
        "file_year", "file_month", F.inline(F.array(step("now", 1), step("before", -1)))
    )
    return (
        steps.where(F.col("state").isNotNull())
        .groupBy("file_year", "file_month", "state", "arrival_year", "arrival_month")
        .agg(F.sum("change").alias("change"))
        .where(F.col("change") != 0)
    )
