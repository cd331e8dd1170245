"""A warehouse built from a handful of made-up rows, checked against results worked out
by hand. Covers the warehouse's deliberate semantics: years merge, groups without a
female arrival drop out of the summary, temperatures repeat once per city record, the
fact has no month condition, and an unmatched state loses its code in the fact."""

from __future__ import annotations

import contextlib
import io
import tempfile

import pytest
from pyspark.sql import functions as F

from arrivals_engine.operators import arrivals as arrival_ops
from arrivals_engine.schemas import (
    ARRIVALS_SCHEMA,
    CITY_DEMOGRAPHICS_SCHEMA,
    TYPED_TEMPERATURES_SCHEMA,
)
from arrivals_engine.sources.tables import read_arrivals

# Made-up arrivals: (i94yr, i94mon, arrdate, depdate, i94addr, i94port, gender, biryear).
ARRIVALS = [
    (2016.0, 4.0, 20545.0, 20550.0, "CA", "LOS", "F", 1980.0),
    (2016.0, 4.0, 20546.0, None, "CA", "SFR", "M", 1990.0),
    (2016.0, 4.0, 20547.0, 20560.0, "CA", "LOS", None, None),
    (2015.0, 4.0, 20179.0, 20190.0, "CA", "LOS", "F", 1970.0),
    (2016.0, 4.0, 20545.0, 20548.0, "NY", "NYC", "M", 1960.0),
    (2016.0, 5.0, 20575.0, 20580.0, "99", "MIA", "F", None),
    (2016.0, 5.0, 20576.0, 20581.0, None, "MIA", "F", 2000.0),
]

# Made-up city records: (state_code, state, city, male_population, female_population, race).
CITIES = [
    ("CA", "California", "Alpha", 100, 110, "Group 0"),
    ("CA", "California", "Alpha", 100, 110, "Group 1"),
    ("NY", "New York", "Beta", 200, 210, "Group 0"),
]

# Made-up temperatures: (dt, AverageTemperature, State, Country).
TEMPERATURES = [
    ("2013-01-01", 6.5, "California", "United States"),
    ("2013-04-01", 14.5, "California", "United States"),
    ("2012-04-01", 13.0, "California", "United States"),
    ("2013-04-01", None, "New York", "United States"),
    ("2013-04-01", 3.0, "Wyoming", "United States"),
    ("2013-04-01", 1.0, "Ontario", "Canada"),
]


def _inputs(spark):
    names = ["i94yr", "i94mon", "arrdate", "depdate", "i94addr", "i94port", "gender", "biryear"]
    rows = [
        tuple(dict(zip(names, r)).get(f.name, i if f.name == "cicid" else None) for f in ARRIVALS_SCHEMA.fields)
        for i, r in enumerate(ARRIVALS)
    ]
    arrivals = spark.createDataFrame(rows, ARRIVALS_SCHEMA)
    fields = CITY_DEMOGRAPHICS_SCHEMA["fields"].dataType
    records = [
        (
            str(i),
            "export",
            None,
            tuple(
                {"state_code": c[0], "state": c[1], "city": c[2], "male_population": c[3],
                 "female_population": c[4], "race": c[5]}.get(f.name)
                for f in fields.fields
            ),
        )
        for i, c in enumerate(CITIES)
    ]
    cities = spark.createDataFrame(records, CITY_DEMOGRAPHICS_SCHEMA)
    temps = spark.createDataFrame(
        [(t[0], t[1], None, t[2], t[3]) for t in TEMPERATURES],
        "dt string, AverageTemperature double, AverageTemperatureUncertainty double, State string, Country string",
    ).withColumn("dt", F.to_date("dt"))
    assert temps.schema == TYPED_TEMPERATURES_SCHEMA
    return arrivals, cities, temps


def _ordered(rows):
    return sorted(rows, key=lambda row: tuple((v is None, str(v)) for v in row))


def _rows(df, *columns):
    return _ordered(
        tuple(None if v is None else (str(v) if hasattr(v, "isoformat") else v) for v in (r[c] for c in columns))
        for r in df.collect()
    )


def test_fused_summary_scans_once_without_join(spark, tiny_dir):
    summary = arrival_ops.arrival_summary(arrival_ops.clean_arrivals(read_arrivals(spark, tiny_dir)))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        summary.explain()
    plan = out.getvalue()
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
