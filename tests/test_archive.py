"""CSV members of zip archives, read whole and in blocks. All rows are made up."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrivals_engine.sources.archive import read_zipped_csv, whole_records

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("extra", T.DoubleType())])


@pytest.fixture
def archive(tmp_path):
    """Two members with quoted line breaks and quotes, one without rows, one of another kind."""
    path = f"{tmp_path}/rows.zip"
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as out:
        for part in range(2):
            rows = [f'"line {i}\nof ""{part}"", é",{2 * i + part}\r\n' for i in range(3000)]
            out.writestr(f"part{part}.csv", '"name",id\r\n' + "".join(rows))
        out.writestr("part2.csv", "id,name\n")
        out.writestr("notes.txt", "id\n1\n")
    return path


@pytest.mark.parametrize(("large_member", "tasks"), [(1 << 20, 2), (5000, 15)])
def test_members_read_whole_and_in_blocks_are_equal(spark, archive, large_member, tasks):
    rows = read_zipped_csv(spark, [archive], "part*.csv", SCHEMA, block_size=2000, large_member=large_member)
    found = [tuple(r) for r in rows.orderBy("id").collect()]
    assert found == [(k, f'line {k // 2}\nof "{k % 2}", é', None) for k in range(6000)]
    assert rows.select(F.spark_partition_id()).distinct().count() >= tasks


def test_blocks_end_with_records():
    text = b'a,b\n"x\ny",1\n\n"",2\nlast'
    for size in range(1, len(text) + 1):
        blocks = list(whole_records(io.BytesIO(text), size))
        assert b"".join(blocks) == text
        assert all(block.count(b'"') % 2 == 0 for block in blocks)


def test_no_matching_member_gives_no_rows(spark, archive):
    assert read_zipped_csv(spark, [archive], "*.sas", SCHEMA).collect() == []
