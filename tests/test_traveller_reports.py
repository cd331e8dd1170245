"""Temperatures at arrival, travellers in any period, and the layout for look-ups."""

from __future__ import annotations

import datetime as dt

from conftest import assert_same_rows, duckdb_result, rows_of
from pyspark.sql import functions as F

from arrivals_engine.operators import arrival_climate, traveller_counts
from arrivals_engine.operators.arrivals import clean_arrivals
from arrivals_engine.plans import traveller_reports as reports
from arrivals_engine.schemas import ARRIVALS_SCHEMA
from arrivals_engine.sinks import lookup_layout
from arrivals_engine.sources.tables import read_arrivals


def test_temperature_at_arrival_equals_sql(spark, small_dir):
    found = reports.temperature_at_arrival(spark, small_dir).toPandas()
    assert_same_rows(found, duckdb_result(small_dir, reports.TEMPERATURE_AT_ARRIVAL_SQL))
    assert found["temperature"].notna().any() and found["temperature"].isna().any()


def test_gaps_and_ties_of_readings(spark):
    """Made-up readings: a repeated row, two values for one month, a gap, and one after the arrival."""
    temps = spark.createDataFrame(
        [
            ("2012-03-01", 2.0), ("2012-03-01", 2.0), ("2012-03-01", 4.0),
            ("2013-03-01", None), ("2016-03-01", 9.0), ("2013-04-01", 7.0),
        ],
        "dt string, AverageTemperature double",
    ).selectExpr("*", "'New York' as State", "'United States' as Country")
    codes = spark.createDataFrame([("NY", "New York", "state")], "code string, name string, kind string")
    days = {1: dt.date(2015, 3, 31), 2: dt.date(2016, 3, 1), 3: dt.date(2015, 5, 1)}
    rows = spark.createDataFrame(
        [(i, "NY", float((day - dt.date(1960, 1, 1)).days)) for i, day in days.items()],
        "cicid long, i94addr string, arrdate double",
    )
    rows = rows.unionByName(spark.createDataFrame([], ARRIVALS_SCHEMA), allowMissingColumns=True)
    found = arrival_climate.temperature_at_arrival(rows, codes, temps).orderBy("cicid").collect()
    assert [(r.reading_month, r.temperature) for r in found] == [
        (dt.date(2012, 3, 1), 3.0),
        (dt.date(2016, 3, 1), 9.0),
        (None, None),
    ]


def test_travellers_are_estimated_within_five_percent(spark, small_dir):
    found = reports.travellers_in_any_period(spark, small_dir).toPandas()
    exact = duckdb_result(small_dir, reports.TRAVELLERS_IN_ANY_PERIOD_SQL)
    pairs = list(zip(rows_of(found), rows_of(exact), strict=True))
    assert [a[:3] for a, _ in pairs] == [b[:3] for _, b in pairs]
    assert all(abs(a[3] - b[3]) <= max(2, 0.05 * b[3]) for a, b in pairs)


def test_summaries_grow_by_delivery(spark, tmp_path):
    rows = [
        ("a", "NY", 1, 11.0), ("a", "NY", 2, 11.0), ("a", "NY", 2, 12.0), ("a", "CA", 1, None),
        ("b", "NY", 1, 13.0), ("b", None, 1, 14.0),
    ]
    frame = spark.createDataFrame(rows, "src_file string, i94addr string, i94mon int, admnum double")
    frame = frame.withColumn("i94yr", F.lit(2015.0))
    table = f"{tmp_path}/summaries"
    for delivery in ("a", "b", "b"):  # the second time changes nothing
        traveller_counts.add_deliveries(frame.where(F.col("src_file") == delivery), table)
    summaries = traveller_counts.read_summaries(spark, table)
    periods = spark.createDataFrame(
        [(dt.date(2015, 1, 1), dt.date(2015, m, 1)) for m in (1, 2)], "first_month date, last_month date"
    )
    found = traveller_counts.travellers_in_periods(summaries, periods).collect()
    assert {(r.last_month.month, r.state): r.travellers for r in found} == {
        (1, "NY"): 2, (2, "NY"): 3, (1, "CA"): 0, (2, "CA"): 0,
    }


def test_lookups_read_few_files(spark, small_dir, tmp_path):
    rows = clean_arrivals(read_arrivals(spark, small_dir))
    lookup_layout.write_for_lookups(rows, f"{tmp_path}/layout")
    stored = spark.read.parquet(f"{tmp_path}/layout")
    assert stored.exceptAll(rows).isEmpty() and rows.exceptAll(stored).isEmpty()
    sizes = [r["count"] for r in stored.groupBy(F.col("_metadata.file_path")).count().collect()]
    assert len(sizes) > 56 and max(sizes) < 3 * sum(sizes) / len(sizes)
    costs = lookup_layout.lookup_costs(spark, f"{tmp_path}/layout").toPandas()
    by_column = costs.groupby("filter_column")
    assert (by_column["row_count"].sum() == rows.count()).all()
    assert (by_column["files_read"].mean() <= 16).all() and (costs["files_read"] > 0).all()
    day = rows.groupBy("arrival_date").count().first()
    text = str(dt.date(1960, 1, 1) + dt.timedelta(days=int(day.arrival_date)))
    assert costs.set_index("filter_value").loc[text, "row_count"] == day["count"]


def test_lookup_costs_read_the_rows_once(spark, tmp_path, capsys):
    rows = spark.createDataFrame([("NYC", 1.0), ("NYC", 2.0), ("MIA", 2.0), ("MIA", 2.0)], "city_of_arrival string, arrival_date double")
    lookup_layout.write_for_lookups(rows, f"{tmp_path}/layout")
    costs = lookup_layout.lookup_costs(spark, f"{tmp_path}/layout")
    costs.explain()
    assert "FileScan" not in capsys.readouterr().out
    counts = {(r.filter_value, r.row_count) for r in costs.collect()}
    assert counts == {("NYC", 2), ("MIA", 2), ("1960-01-02", 1), ("1960-01-03", 3)}
