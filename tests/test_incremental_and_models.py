"""Record versions, incremental jobs and models: made-up rows, laws and brute force."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from conftest import duckdb_result
from pyspark.sql import Observation
from pyspark.sql import functions as F

from arrivals_engine.operators import modeling, records
from arrivals_engine.schemas import ARRIVALS_SCHEMA
from arrivals_engine.sources.tables import read_arrivals


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def made_up_arrivals(spark, rows):
    """Arrival rows from dicts; missing columns are null. All values are made up."""
    columns = [f.name for f in ARRIVALS_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ARRIVALS_SCHEMA)


def test_latest_version_order_and_nulls(spark):
    frame = made_up_arrivals(
        spark,
        [
            {"cicid": 1, "dtadfile": "20150101", "depdate": 5.0, "src_file": "a", "i94addr": "NY"},
            {"cicid": 1, "dtadfile": "20150102", "depdate": None, "src_file": "a", "i94addr": "CA"},
            {"cicid": 2, "dtadfile": None, "depdate": 9.0, "src_file": "b", "i94addr": "TX"},
            {"cicid": 2, "dtadfile": "20150101", "depdate": None, "src_file": "a", "i94addr": None},
            {"cicid": 3, "dtadfile": "20150101", "depdate": 1.0, "src_file": "a", "i94addr": "FL"},
            {"cicid": 3, "dtadfile": "20150101", "depdate": 1.0, "src_file": "b", "i94addr": "GA"},
            {"cicid": 4, "dtadfile": "20150101", "depdate": 1.0, "src_file": "a", "i94addr": None},
            {"cicid": 4, "dtadfile": "20150101", "depdate": 1.0, "src_file": "a", "i94addr": "AL"},
        ],
    )
    got = {r.cicid: r.i94addr for r in records.latest_records(frame).collect()}
    assert got == {1: "CA", 2: None, 3: "GA", 4: "AL"}


def test_quarantine_reasons(spark):
    frame = made_up_arrivals(
        spark,
        [{"cicid": i, "i94addr": code} for i, code in enumerate(["NY", "DC", None, "PR", "ny", " NY", "99"])],
    )
    valid, quarantined = records.split_by_state_validity(frame)
    assert sorted(r.i94addr for r in valid.collect()) == ["DC", "NY"]
    reasons = {r.i94addr: r.reason for r in quarantined.collect()}
    assert reasons == {
        None: "missing_state",
        "PR": "unknown_state",
        "ny": "unknown_state",
        " NY": "unknown_state",
        "99": "unknown_state",
    }


def _files_of_month(root: str, month: float) -> dict:
    found = {}
    for folder, _, files in os.walk(root):
        if f"arrival_month={month!r}" in folder:
            continue
        for name in files:
            path = os.path.join(folder, name)
            found[path] = os.path.getsize(path)
    return found


def test_gender_imputation_beats_majority_share(spark, small_dir):
    predictions, report = modeling.impute_gender(read_arrivals(spark, small_dir))
    assert report.heldout_accuracy >= report.majority_share
    nulls = read_arrivals(spark, small_dir).where("gender IS NULL").count()
    got = predictions.toPandas()
    assert len(got) == nulls
    assert set(got["predicted_gender"]) <= {"F", "M"}


def test_gender_imputation_after_an_observation(spark):
    counted = Observation()
    spark.range(3).observe(counted, F.count(F.lit(1)).alias("rows")).collect()
    assert counted.get == {"rows": 3}
    rows = [
        {"cicid": i, "src_file": "a", "gender": (None, "F", "M", "M")[i % 4], "visatype": "B1" if i % 4 < 2 else "B2",
         "i94yr": 2016.0, "biryear": 1980.0, "arrdate": 20500.0, "depdate": 20510.0}
        for i in range(400)
    ]
    predictions, report = modeling.impute_gender(made_up_arrivals(spark, rows))
    assert report.used_model
    assert {(r.cicid, r.predicted_gender) for r in predictions.collect()} == {(i, "F") for i in range(0, 400, 4)}


def test_forecast_matches_brute_force(spark, tiny_dir):
    got = modeling.forecast_next_month(read_arrivals(spark, tiny_dir)).toPandas().set_index("state")
    raw = duckdb_result(tiny_dir, "SELECT i94addr AS state, i94yr, i94mon FROM arrivals WHERE i94addr IS NOT NULL")
    raw["period"] = raw["i94yr"].astype(int) * 12 + raw["i94mon"].astype(int) - 1
    latest = raw["period"].max()
    for state, rows in raw.groupby("state"):
        p = rows["period"]
        last_year = int((p == latest + 1 - 12).sum())
        recent = int(p.between(latest - 2, latest).sum())
        before = int(p.between(latest - 14, latest - 12).sum())
        if last_year > 0 and before > 0:
            expected = last_year * recent / before
        else:
            expected = float((p == latest).sum())
        assert abs(got.loc[state, "forecast_arrivals"] - expected) < 1e-9, state
    assert (got["forecast_year"] * 12 + got["forecast_month"] - 1 == latest + 1).all()


def test_clusters_cover_every_state_once(spark, small_dir):
    from arrivals_engine.sources.tables import read_city_demographics, read_state_temperatures

    got = modeling.cluster_states(
        read_arrivals(spark, small_dir),
        read_city_demographics(spark, small_dir),
        read_state_temperatures(spark, small_dir),
        k=4,
    ).toPandas()
    states = duckdb_result(small_dir, "SELECT DISTINCT i94addr AS state FROM arrivals WHERE i94addr IS NOT NULL")
    assert sorted(got["state"]) == sorted(states["state"])
    assert set(got["cluster"]) <= {0, 1, 2, 3}
    assert isinstance(got, pd.DataFrame)
