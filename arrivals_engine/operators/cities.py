"""City demographics transforms.

The export holds one record per city and race group, with the city's population
figures repeated on each, and some records repeated under a new id. Per-state figures
therefore first collapse records to one row per city (or city and race), then sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrivals_engine.functions.columns import ratio

# Members of the nested ``fields`` record that the warehouse keeps, in table order.
CITY_COLUMNS = ("state_code", "state", "city", "male_population", "female_population", "race")


def flatten_city_records(records: DataFrame) -> DataFrame:
    """Lift the six warehouse members of ``fields`` to top-level columns."""
    return records.select(*[F.col("fields").getField(c).alias(c) for c in CITY_COLUMNS])


def state_names(records: DataFrame) -> DataFrame:
    """One state name per state code: the least name among the code's records."""
    return (
        records.where(F.col("fields.state_code").isNotNull())
        .groupBy(F.col("fields.state_code").alias("state_code"))
        .agg(F.min("fields.state").alias("state_name"))
    )


def state_demography_profile(records: DataFrame) -> DataFrame:
    """Per state code: cities and summed male and female population, each city once.

    A city is a (state code, city) pair; its population is the greatest non-null value
    among its records, so race rows and repeated records never add twice.
    """
    per_city = (
        records.where(F.col("fields.state_code").isNotNull())
        .groupBy(
            F.col("fields.state_code").alias("state_code"), F.col("fields.city").alias("city")
        )
        .agg(
            F.min("fields.state").alias("state"),
            F.max("fields.male_population").alias("male_population"),
            F.max("fields.female_population").alias("female_population"),
        )
    )
    return per_city.groupBy("state_code").agg(
        F.min("state").alias("state"),
        F.count(F.lit(1)).alias("cities"),
        F.sum("male_population").alias("male_population"),
        F.sum("female_population").alias("female_population"),
    )


def state_race_composition(records: DataFrame) -> DataFrame:
    """People per state code and race group and their share of the state's total.

    A city-race value is the greatest count among its records, so repeated records add
    nothing; the share divides by the state's sum over all races.
    """
    f = F.col("fields")
    per_city_race = (
        records.where(
            f.getField("state_code").isNotNull()
            & f.getField("race").isNotNull()
            & f.getField("count").isNotNull()
        )
        .groupBy(
            f.getField("state_code").alias("state_code"),
            f.getField("city").alias("city"),
            f.getField("race").alias("race"),
        )
        .agg(F.max(f.getField("count")).alias("people"))
    )
    per_race = per_city_race.groupBy("state_code", "race").agg(F.sum("people").alias("people"))
    state_total = F.sum("people").over(Window.partitionBy("state_code"))
    return per_race.withColumn("share", ratio(F.col("people"), state_total))
