"""Discovery of delivery files below a root folder, at any depth.

Only file metadata is read. Unlike Spark's own file listing, zero-length files and
names starting with ``_`` are kept (deliveries may be placeholders or carry such
names); hidden names starting with ``.`` and everything inside hidden folders are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrivals_engine.sources.filesystem import list_matching


def discover_files(spark: SparkSession, root: str, pattern: str = "*.sas7bdat") -> DataFrame:
    """One row per matching file: ``path`` relative to ``root`` with ``/`` separators."""
    found = list_matching(root, pattern)
    return spark.createDataFrame([(relative,) for relative, _ in found], "path string")
