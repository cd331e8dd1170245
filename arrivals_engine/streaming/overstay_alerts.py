"""Alerts for visitors who stay past the date they were admitted until, from a stream.

Each batch stores the latest version that it brought of every record, and the reporting day,
the latest arrival day seen so far. The greatest of the stored versions is the current one. So
no record has to stay in memory between batches. An alert stands as soon as the reporting day
has reached its due date, whether or not the record is delivered again, and falls when a
correction shows that the visitor left in time. All files of a batch are overwritten when it is
replayed, so a restart neither loses nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from arrivals_engine.functions.columns import sas_date
from arrivals_engine.operators.records import CURRENT_COLUMNS, latest_records, version_key
from arrivals_engine.operators.visits import due_day
from arrivals_engine.schemas import ARRIVALS_SCHEMA
from arrivals_engine.sources.filesystem import read_text, write_text
from arrivals_engine.streaming.jobs import AVAILABLE_NOW, delivery_stream

_VERSION = (*CURRENT_COLUMNS, "dtaddto", "i94cit")
_STAYS = T.StructType([ARRIVALS_SCHEMA[c] for c in _VERSION]).add("due", T.IntegerType()).add("batch", T.LongType())
_CHANGES = "cicid long, i94cit double, due_date date, status string, batch long"


def _reporting_day(folder: str, batch_id: int) -> float:
    """The latest arrival day up to a batch; before the first one, no day has come."""
    return float(read_text(f"{folder}/days/{batch_id}") or "-inf")


def _status(stay: str, day: float) -> F.Column:
    """``left_late`` or ``not_left``; null where no alert stands on that day."""
    due, left = F.col(f"{stay}.due"), F.col(f"{stay}.depdate")
    return F.when(due <= F.lit(day), F.when(left.isNull(), "not_left").when(left > due, "left_late"))


def _newest(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """Each record's stay after a batch (``now``) and after the one before it (``before``)."""
    stays = spark.read.schema(_STAYS).parquet(f"{folder}/stays").where(F.col("batch") <= batch_id)
    stay = F.struct(version_key().alias("version"), "dtaddto", "i94cit", "due")
    best = stays.groupBy("cicid").agg(
        F.max(stay).alias("now"), F.max(F.when(F.col("batch") < batch_id, stay)).alias("before")
    )
    return best.select(
        "cicid",
        *[F.struct(f"{s}.i94cit", f"{s}.due", f"{s}.version.depdate").alias(s) for s in ("now", "before")],
    )


def start_overstay_alerts(
    spark: SparkSession, landing: str, folder: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Follow the deliveries in ``landing`` and keep the alerts below ``folder``.

    Read the standing alerts with :func:`overstay_alerts`, and what each batch raised, changed
    or withdrew with :func:`alert_changes`.
    """
    folder = folder.rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        session, stored = batch.sparkSession, f"{folder}/stays/batch={batch_id}"
        versions = latest_records(
            batch, also=("dtaddto", "i94cit"), over_versions={"last_arrival": F.max("arrdate")}
        )
        versions.withColumn("due", due_day()).write.mode("overwrite").parquet(stored)
        before = _reporting_day(folder, batch_id - 1)
        seen = session.read.schema("last_arrival double").parquet(stored).agg(F.max("last_arrival")).first()[0]
        day = before if seen is None else max(before, seen)
        alerts = (
            _newest(session, folder, batch_id)
            .select("cicid", "now.*", _status("now", day).alias("status"), _status("before", before).alias("old"))
            .where("status is not null or old is not null")
        )
        alerts.write.mode("overwrite").parquet(f"{folder}/alerts/{batch_id}")
        changes = (
            session.read.schema(alerts.schema)
            .parquet(f"{folder}/alerts/{batch_id}")
            .where(~F.col("status").eqNullSafe(F.col("old")))
            .select("cicid", "i94cit", sas_date(F.col("due")).alias("due_date"), "status")
        )
        changes.write.mode("overwrite").parquet(f"{folder}/changes/batch={batch_id}")
        write_text(f"{folder}/days/{batch_id}", f"{day}\n")
        write_text(f"{folder}/latest", f"{batch_id}\n")

    arrivals = delivery_stream(spark, landing).select(*_VERSION)
    writer = arrivals.writeStream.foreachBatch(publish)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def overstay_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts that stand after the last whole batch: cicid, i94cit, due_date, status, days_over.

    ``days_over`` counts the days from the due date to the departure or, where none is on
    record, to the reporting day.
    """
    folder = folder.rstrip("/")
    latest = read_text(f"{folder}/latest")
    if latest is None:
        raise FileNotFoundError(f"no whole batch in {folder!r}")
    until = F.coalesce("depdate", F.lit(_reporting_day(folder, int(latest))))
    return (
        spark.read.parquet(f"{folder}/alerts/{int(latest)}")
        .where(F.col("status").isNotNull())
        .select(
            "cicid",
            "i94cit",
            sas_date(F.col("due")).alias("due_date"),
            "status",
            (until - F.col("due")).cast("int").alias("days_over"),
        )
    )


def alert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts in the order they came: a status that is new or changed, or null where one fell."""
    return spark.read.schema(_CHANGES).parquet(f"{folder.rstrip('/')}/changes")
