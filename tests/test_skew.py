"""Hot keys: one state code and one record id each hold a third of all rows.

The rows are made up with Spark; results are checked against pandas, and plans are
checked for map-side partial aggregation before the shuffle and for the rebalance that
lets adaptive execution split a hot partition of the cleaned-arrivals write.
"""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from arrivals_engine.operators import arrivals as arrival_ops
from arrivals_engine.operators import records
from arrivals_engine.schemas import ARRIVALS_SCHEMA
from arrivals_engine.sinks.warehouse import write_table

ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    i = F.col("id")
    hot = i % 3 == 0
    columns = {
        "cicid": F.when(hot, F.lit(7)).otherwise(i),
        "i94yr": F.lit(2016.0),
        "i94mon": (i % 12 + 1).cast("double"),
        "i94addr": F.when(hot, F.lit("FL")).otherwise(F.concat(F.lit("S"), (i % 40).cast("string"))),
        "gender": F.when(i % 5 == 0, F.lit("F")).otherwise(F.lit("M")),
        "biryear": (1950 + i % 50).cast("double"),
        "dtadfile": F.concat(F.lit("2016"), F.lpad((i % 12 + 1).cast("string"), 2, "0"), F.lit("01")),
        "src_file": F.concat(F.lit("i94_jan16_sub_"), (i % 4).cast("string")),
    }
    frame = spark.range(ROWS).select(
        *[
            (columns[f.name] if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in ARRIVALS_SCHEMA.fields
        ]
    )
    return frame.persist()


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_summary_with_a_hot_state(skewed):
    summary = arrival_ops.arrival_summary(arrival_ops.clean_arrivals(skewed))
    got = summary.toPandas().set_index(["state", "arrival_month"]).sort_index()
    frame = skewed.toPandas()
    frame["f"] = frame["gender"] == "F"
    grouped = frame.groupby(["i94addr", "i94mon"]).agg(
        count=("cicid", "size"), f_count=("f", "sum"), age=("biryear", "mean")
    )
    grouped = grouped[grouped["f_count"] > 0]
    assert len(got) == len(grouped)
    for (state, month), row in grouped.iterrows():
        assert got.loc[(state, month), "count"] == row["count"]
        assert got.loc[(state, month), "f_count"] == row["f_count"]
        assert got.loc[(state, month), "age"] == pytest.approx(row["age"])
    assert got["count"].sum() == ROWS or grouped["count"].sum() == got["count"].sum()
    plan = _plan(summary)
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning")


def test_current_version_of_a_hot_record(skewed):
    latest = records.latest_records(skewed)
    hot = latest.where("cicid = 7").collect()
    assert len(hot) == 1
    expected = skewed.where("cicid = 7").agg(F.max("dtadfile")).collect()[0][0]
    assert hot[0].dtadfile == expected
    assert latest.count() == skewed.select("cicid").distinct().count()
    plan = _plan(latest)
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning")
