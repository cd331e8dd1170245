"""Readers and writers on small files the tests write themselves."""

from __future__ import annotations

import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F
from arrivals_engine.schemas import (
    ARRIVALS_SCHEMA,
    D_TEMPERATURE,
)
from arrivals_engine.sinks.warehouse import write_partitioned, write_table
from arrivals_engine.sources.archive import read_zipped_csv
from arrivals_engine.sources.discovery import discover_files
from arrivals_engine.sources.warehouse import read_partitioned, read_table


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_static_overwrite_removes_absent_partitions(spark):
    path = os.path.join(fresh(), "t")
    rows = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "v int, k string")
    write_partitioned(rows, path, ["k"], overwrite="static", clustering="by_key")
    write_partitioned(rows.where("k < 'B'"), path, ["k"], overwrite="static", clustering="by_key")
    back = read_partitioned(spark, path, "v int, k string").collect()
    assert sorted((r.v, r.k) for r in back) == [(1, "A")]


def test_dynamic_overwrite_keeps_other_partitions(spark):
    path = os.path.join(fresh(), "t")
    rows = spark.createDataFrame([(1, "A"), (2, "B")], "v int, k string")
    write_partitioned(rows, path, ["k"], clustering="by_key")
    update = spark.createDataFrame([(9, "B")], "v int, k string")
    write_partitioned(update, path, ["k"], overwrite="dynamic", clustering="rebalance")
    back = read_partitioned(spark, path, "v int, k string").collect()
    assert sorted((r.v, r.k) for r in back) == [(1, "A"), (9, "B")]


def test_partition_values_keep_declared_types(spark):
    warehouse = fresh()
    # Made-up rows: a numeric-looking code, a null code and a name with an apostrophe.
    rows = spark.createDataFrame(
        [("2013-01-01", 1.5, "99", "Nowhere"), ("2013-02-01", None, None, "O'Brien – Ville")],
        "dt string, AverageTemperature double, state_code string, state string",
    ).withColumn("dt", F.to_date("dt"))
    write_table(rows, warehouse, D_TEMPERATURE)
    back = read_table(spark, warehouse, D_TEMPERATURE)
    assert back.schema == D_TEMPERATURE.stored_schema
    got = {(r.state_code, r.state) for r in back.collect()}
    assert got == {(None, "O'Brien – Ville"), ("99", "Nowhere")}


def test_discovery_rules(spark):
    # Made-up file tree: matching files at several depths plus decoys and hidden files.
    root = fresh()
    files = {
        "a.sas7bdat": b"x",
        "_under.sas7bdat": b"x",
        "2015/empty.sas7bdat": b"",
        "2016/07/deep.sas7bdat": b"x",
        "2016/07/notes.txt": b"x",
        ".hidden.sas7bdat": b"x",
        ".cache/b.sas7bdat": b"x",
        "2016/.tmp/c.sas7bdat": b"x",
    }
    for name, content in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "wb") as out:
            out.write(content)
    found = sorted(r.path for r in discover_files(spark, root, "*.sas7bdat").collect())
    assert found == ["2015/empty.sas7bdat", "2016/07/deep.sas7bdat", "_under.sas7bdat", "a.sas7bdat"]


def test_zip_members_matching_pattern(spark):
    # Made-up archive: two delivery members and one member that must be skipped.
    folder = fresh()
    header = ",".join(f.name for f in ARRIVALS_SCHEMA.fields)
    row = ",".join("1" if f.dataType.typeName() in ("long", "double") else "x" for f in ARRIVALS_SCHEMA.fields)
    archive = os.path.join(folder, "a.zip")
    with zipfile.ZipFile(archive, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("2015/i94_jan15_sub.csv", header + "\n" + row + "\n" + row + "\n")
        zf.writestr("i94_feb15_sub.csv", header + "\n" + row + "\n")
        zf.writestr("readme.csv", "junk\n")
    frame = read_zipped_csv(spark, [archive], "*i94_*_sub*.csv", ARRIVALS_SCHEMA)
    assert frame.schema == ARRIVALS_SCHEMA
    assert frame.count() == 3
