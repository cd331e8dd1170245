"""Declared schemas of the raw inputs and of every warehouse table.

Nothing is inferred at run time: each reader applies one of these schemas, so a scan
costs no extra pass and a numeric-looking partition value such as ``'99'`` stays text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw arrival records, one row per record as delivered. SAS numerics arrive as doubles.
ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("cicid", T.LongType()),
        T.StructField("i94yr", T.DoubleType()),
        T.StructField("i94mon", T.DoubleType()),
        T.StructField("i94cit", T.DoubleType()),
        T.StructField("i94res", T.DoubleType()),
        T.StructField("i94port", T.StringType()),
        T.StructField("arrdate", T.DoubleType()),
        T.StructField("i94mode", T.DoubleType()),
        T.StructField("i94addr", T.StringType()),
        T.StructField("depdate", T.DoubleType()),
        T.StructField("i94bir", T.DoubleType()),
        T.StructField("i94visa", T.DoubleType()),
        T.StructField("count", T.DoubleType()),
        T.StructField("dtadfile", T.StringType()),
        T.StructField("visapost", T.StringType()),
        T.StructField("entdepa", T.StringType()),
        T.StructField("entdepd", T.StringType()),
        T.StructField("matflag", T.StringType()),
        T.StructField("biryear", T.DoubleType()),
        T.StructField("dtaddto", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("airline", T.StringType()),
        T.StructField("admnum", T.DoubleType()),
        T.StructField("fltno", T.StringType()),
        T.StructField("visatype", T.StringType()),
        T.StructField("src_file", T.StringType()),
    ]
)

# The columns a SAS delivery file carries: every arrival column but the file name, with
# the record id stored as a SAS number.
SAS_ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.DoubleType() if f.name == "cicid" else f.dataType)
        for f in ARRIVALS_SCHEMA.fields
        if f.name != "src_file"
    ]
)

CITY_FIELDS_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("median_age", T.DoubleType()),
        T.StructField("male_population", T.LongType()),
        T.StructField("female_population", T.LongType()),
        T.StructField("total_population", T.LongType()),
        T.StructField("number_of_veterans", T.LongType()),
        T.StructField("foreign_born", T.LongType()),
        T.StructField("average_household_size", T.DoubleType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

# City demographics export: one record per city and race group.
CITY_DEMOGRAPHICS_SCHEMA = T.StructType(
    [
        T.StructField("recordid", T.StringType()),
        T.StructField("datasetid", T.StringType()),
        T.StructField("record_timestamp", T.TimestampType()),
        T.StructField("fields", CITY_FIELDS_SCHEMA),
    ]
)

# Monthly state temperatures as read from CSV text: the date is still text here.
STATE_TEMPERATURES_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("AverageTemperature", T.DoubleType()),
        T.StructField("AverageTemperatureUncertainty", T.DoubleType()),
        T.StructField("State", T.StringType()),
        T.StructField("Country", T.StringType()),
    ]
)

# Two-letter postal codes of the United States; kind is state, district, territory or military.
POSTAL_CODES_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)

# Typed temperature rows after the CSV reader has parsed the date.
TYPED_TEMPERATURES_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("AverageTemperature", T.DoubleType()),
        T.StructField("AverageTemperatureUncertainty", T.DoubleType()),
        T.StructField("State", T.StringType()),
        T.StructField("Country", T.StringType()),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: folder name, stored data columns and partition columns."""

    name: str
    data: T.StructType
    partitions: T.StructType

    @property
    def partition_columns(self) -> list[str]:
        return [f.name for f in self.partitions.fields]

    @property
    def stored_schema(self) -> T.StructType:
        """Schema as read back: data columns first, partition columns last."""
        return T.StructType(list(self.data.fields) + list(self.partitions.fields))


def _struct(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in pairs])


_S, _D, _L, _DATE = T.StringType(), T.DoubleType(), T.LongType(), T.DateType()
_STATE_MONTH = _struct(("state", _S), ("arrival_month", _D))

D_IMMIGRATION = TableSpec(
    "d_immigration",
    _struct(
        ("arrival_year", _D),
        ("arrival_date", _D),
        ("departure_date", _D),
        ("city_of_arrival", _S),
        ("gender", _S),
        ("age", _D),
    ),
    _STATE_MONTH,
)
D_AGE_AGGREGATE = TableSpec("d_age_aggregate", _struct(("age", _D)), _STATE_MONTH)
D_SEX_AGGREGATE = TableSpec("d_sex_aggregate", _struct(("age", _L)), _STATE_MONTH)
D_FEMALE_AGGREGATE = TableSpec("d_female_aggregate", _struct(("age", _L)), _STATE_MONTH)
D_SEX_DISTRIBUTION = TableSpec(
    "d_sex_distribution",
    _struct(("count", _L), ("f_count", _L), ("female_distribution", _D)),
    _STATE_MONTH,
)
D_AGE_AND_SEX_JOIN = TableSpec(
    "d_age_and_sex_join",
    _struct(("count", _L), ("f_count", _L), ("female_distribution", _D), ("age", _D)),
    _STATE_MONTH,
)
D_CITY_DEMOGRAPHIC = TableSpec(
    "d_city_demographic",
    _struct(("male_population", _L), ("female_population", _L), ("race", _S)),
    _struct(("state_code", _S), ("state", _S), ("city", _S)),
)
D_TEMPERATURE = TableSpec(
    "d_temperature",
    _struct(("dt", _DATE), ("AverageTemperature", _D)),
    _struct(("state_code", _S), ("state", _S)),
)
F_IMMIGRATION_WEATHER_DEMOGRAPHY = TableSpec(
    "f_immigration_weather_demography",
    _struct(
        ("count", _L),
        ("f_count", _L),
        ("female_distribution", _D),
        ("age", _D),
        ("dt", _DATE),
        ("AverageTemperature", _D),
    ),
    _struct(("state_code", _S), ("state", _S), ("arrival_month", _D)),
)

ARRIVAL_TABLES = (
    D_IMMIGRATION,
    D_AGE_AGGREGATE,
    D_SEX_AGGREGATE,
    D_FEMALE_AGGREGATE,
    D_SEX_DISTRIBUTION,
    D_AGE_AND_SEX_JOIN,
)
CITY_TEMPERATURE_TABLES = (D_CITY_DEMOGRAPHIC, D_TEMPERATURE)
DIMENSION_TABLES = ARRIVAL_TABLES + CITY_TEMPERATURE_TABLES
WAREHOUSE_TABLES = DIMENSION_TABLES + (F_IMMIGRATION_WEATHER_DEMOGRAPHY,)
TABLES_BY_NAME = {spec.name: spec for spec in WAREHOUSE_TABLES}
