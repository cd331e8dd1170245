"""Complete versions of the warehouse.

A refresh writes its nine tables to a folder of their own. Only after both quality checks
does one small file name that folder as the next version, so readers meet all tables of a
refresh or none. Versions are never written to again: whoever began on one finishes on it,
and earlier ones stay readable. A refresh that fails or stops publishes nothing.

One refresh at a time may publish to a root. Folders without a version, left by stopped
refreshes, and versions that nobody needs any more may be deleted by whoever runs the job.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine.plans.warehouse_jobs import refresh_warehouse
from arrivals_engine.schemas import WAREHOUSE_TABLES, TableSpec
from arrivals_engine.sources.filesystem import exists, list_matching, read_text, write_text
from arrivals_engine.sources.warehouse import read_table
from arrivals_engine.session import unique_folder

VERSIONS = "_versions"


class NoSuchVersion(LookupError):
    def __init__(self, root: str, version: int | None):
        super().__init__(f"no version {version} at {root}" if version else f"nothing is published at {root}")


def published_versions(root: str) -> list[int]:
    """Numbers of the published versions, oldest first."""
    if not exists(f"{root}/{VERSIONS}"):
        return []
    return sorted(int(name.removesuffix(".json")) for name, _ in list_matching(f"{root}/{VERSIONS}", "*.json"))


def version_warehouse(root: str, version: int | None = None) -> str:
    """The warehouse of a published version, by default the newest.

    Ask once and read every table from the answer: all come from the same refresh then.
    """
    number = version or max(published_versions(root), default=None)
    described = read_text(f"{root}/{VERSIONS}/{number:06d}.json") if number else None
    if described is None:
        raise NoSuchVersion(root, version)
    return f"{root}/{json.loads(described)['folder']}"


def refresh_version(
    spark: SparkSession, raw_arrivals: DataFrame, city_records: DataFrame, temperatures: DataFrame, root: str
) -> int:
    """Refresh the warehouse from the raw inputs and publish it as the next version.

    Returns the version's number. When a check or a write fails, its error is raised and
    readers keep the newest version that there was.
    """
    warehouse = unique_folder(root, "refresh")
    report = refresh_warehouse(spark, raw_arrivals, city_records, temperatures, warehouse)
    rows = {row.table_name: row.row_count for row in report.collect()}
    number = max(published_versions(root), default=0) + 1
    folder = warehouse.removeprefix(f"{root}/")
    write_text(f"{root}/{VERSIONS}/{number:06d}.json", json.dumps({"folder": folder, "rows": rows}))
    return number


def read_all_versions(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """One table as every published version holds it, with the version's number."""
    if spec not in WAREHOUSE_TABLES:
        raise ValueError(f"{spec.name} is no table of the warehouse")
    numbers = published_versions(root)
    if not numbers:
        raise NoSuchVersion(root, None)
    return reduce(
        DataFrame.unionByName,
        [
            read_table(spark, version_warehouse(root, n), spec).select(F.lit(n).alias("version"), "*")
            for n in numbers
        ],
    )
