"""How long visitors stay: who is present on each day, and who overstays.

Both work on the current version of each arrival record. Days are SAS day numbers until
the last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrivals_engine.functions.columns import SAS_EPOCH, ratio, sas_date
from arrivals_engine.operators.records import latest_records


def last_arrival_day(rows: DataFrame) -> F.Column:
    """The greatest arrival day of all rows, as a scalar subquery."""
    return rows.agg(F.max("arrdate")).scalar()


def visitors_present(rows: DataFrame) -> DataFrame:
    """Visitors in each state on each day, arrival and departure day included.

    Stays without a usable departure are left out, and so are days after the last arrival,
    whose arrivals are unknown. Stays are not spread over their days: each adds one on its
    first day and takes one off after its last, so that only one row per state and day of
    change is ordered and summed up.
    """
    stays = latest_records(rows).where(
        F.col("i94addr").isNotNull() & (F.col("depdate") >= F.col("arrdate"))
    )
    steps = stays.select(
        F.col("i94addr").alias("state"),
        F.inline(
            F.array(
                F.struct(F.col("arrdate").cast("int").alias("from"), F.lit(1).alias("step")),
                F.struct((F.col("depdate").cast("int") + 1).alias("from"), F.lit(-1).alias("step")),
            )
        ),
    )
    changes = steps.groupBy("state", "from").agg(F.sum("step").alias("step"))
    end = last_arrival_day(rows).cast("int") + 1
    by_day = Window.partitionBy("state").orderBy("from")
    present = changes.select(
        "state",
        "from",
        F.sum("step").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("visitors"),
        F.lead("from").over(by_day).alias("next"),
    ).withColumn("until", F.least("next", end))
    days = F.sequence(sas_date(F.col("from")), sas_date(F.col("until") - 1))
    return present.where((F.col("visitors") > 0) & (F.col("from") < F.col("until"))).select(
        "state", F.explode(days).alias("day"), "visitors"
    )


def due_day() -> F.Column:
    """Day by which a visitor must leave; null without a calendar date, as for students."""
    date = F.when(F.col("dtaddto").rlike("^[0-9]{8}$"), F.try_to_date(F.col("dtaddto"), "MMddyyyy"))
    return F.date_diff(date, F.lit(SAS_EPOCH).cast("date"))


def overstays_by_citizenship(rows: DataFrame) -> DataFrame:
    """Per country of citizenship, the departures due by the last arrival day, and how many
    of these came late or are not on record.

    Records without a calendar date to leave by, such as students', are left out. Leaving on
    the due date is not late.
    """
    current = latest_records(rows, also=("dtaddto", "i94cit"))
    due = current.withColumn("due", due_day())
    counts = (
        due.where(F.col("due") <= last_arrival_day(rows))
        .groupBy("i94cit")
        .agg(
            F.count(F.lit(1)).alias("expected"),
            F.count_if(F.col("depdate") > F.col("due")).alias("left_late"),
            F.count_if(F.col("depdate").isNull()).alias("not_left"),
        )
    )
    overstays = F.col("left_late") + F.col("not_left")
    return counts.withColumn("overstay_rate", ratio(overstays, F.col("expected")))
