"""City, temperature and cross-table reports compared with their reference SQL."""

from __future__ import annotations

import os

import pytest


def test_gap_fill_interpolates_between_known_months(spark):
    # Made-up series: two known months around two missing ones, and a leading gap.
    rows = [
        ("2000-01-01", None, "X", "Y"),
        ("2000-02-01", 1.0, "X", "Y"),
        ("2000-03-01", None, "X", "Y"),
        ("2000-04-01", None, "X", "Y"),
        ("2000-05-01", 4.0, "X", "Y"),
        ("2000-05-01", 6.0, "X", "Y"),
    ]
    temps = spark.createDataFrame(rows, "dt string, AverageTemperature double, State string, Country string")
    from arrivals_engine.operators.temperatures import temperature_gap_fill

    got = {str(r.dt): (r.temperature, r.filled) for r in temperature_gap_fill(temps).collect()}
    assert got["2000-01-01"] == (None, False)
    assert got["2000-02-01"] == (1.0, False)
    assert got["2000-03-01"] == (pytest.approx(2.333333333), True)
    assert got["2000-04-01"] == (pytest.approx(3.666666667), True)
    assert got["2000-05-01"] == (5.0, False)
