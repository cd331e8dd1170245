"""Reports on corrections and stays, and the state reference, against reference SQL and laws."""

from __future__ import annotations

import os

import pytest

from arrivals_engine.operators.record_versions import arrival_restatements
from arrivals_engine.plans import visit_reports as v
from arrivals_engine.schemas import ARRIVALS_SCHEMA


def test_a_correction_moves_a_record_between_states(spark):
    # Made-up records: one moves from NY to CA, one older version arrives late.
    versions = [
        (1, "NY", "20150105", "a/i94_jan15_sub.sas7bdat"),
        (1, "CA", "20150205", "i94_feb15_sub.sas7bdat"),
        (2, "TX", "20150206", "i94_feb15_sub.sas7bdat"),
        (2, "FL", "20150104", "i94_mar15_sub.sas7bdat"),
    ]
    rows = [
        {"cicid": i, "i94addr": state, "dtadfile": filed, "src_file": name, "i94yr": 2015.0, "i94mon": 1.0}
        for i, state, filed, name in versions
    ]
    columns = [f.name for f in ARRIVALS_SCHEMA.fields]
    frame = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ARRIVALS_SCHEMA)
    got = {(r.file_month, r.state): r.change for r in arrival_restatements(frame).collect()}
    assert got == {(1, "NY"): 1, (2, "NY"): -1, (2, "CA"): 1, (2, "TX"): 1}
