"""Session settings and the shared working folder.

Jobs never pick a machine-local folder for intermediate data: every table they stage or
checkpoint lives below the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and shuffle partition
# counts from runtime sizes and splits skewed partitions (one state holds a tenth of all
# arrivals); UTC keeps SAS day numbers and dates free of zone shifts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "arrivals-warehouse",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    When neither ``spark.checkpoint.dir`` nor a context checkpoint folder is set, a
    local-mode session (one machine, so any folder is shared) gets a fresh folder under
    the system temp folder; any other session raises, because a job that stages data
    must not fall back to a folder only one machine can see.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return folder.rstrip("/")


def unique_folder(parent: str, name: str) -> str:
    """A path below ``parent`` that no other run uses."""
    return f"{parent}/{name}-{uuid.uuid4().hex[:12]}"


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run of a job."""
    return unique_folder(shared_folder(spark), name)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, for results that are read again."""
    context = df.sparkSession.sparkContext
    folder = shared_folder(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and kept as Parquet in the shared folder, for large tables read again."""
    folder = new_work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package: ModuleType | None = None) -> None:
    """Make a Python package importable in executor tasks, once per application.

    Readers that run Python inside tasks (SAS decoding, zip members, file header
    checks) need this package on the executors. It is zipped into the shared folder and
    added with ``addPyFile``, so it works wherever the driver was started from; a
    package that is already installed on every node is simply shipped again.
    """
    if package is None:
        import arrivals_engine as package
    context = spark.sparkContext
    key = (context.applicationId, package.__name__)
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(package.__file__))
    parent = os.path.dirname(root)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression=zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(root):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, parent))
    target = f"{new_work_folder(spark, 'python-package')}/{package.__name__}.zip"
    from arrivals_engine.sources.filesystem import resolve

    filesystem, inner = resolve(target)
    filesystem.create_dir(os.path.dirname(inner), recursive=True)
    with filesystem.open_output_stream(inner) as out:
        out.write(buffer.getvalue())
    context.addPyFile(target)
    _SHIPPED.add(key)
