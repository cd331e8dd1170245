"""Model-based reports as runnable queries."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from arrivals_engine.operators import modeling
from arrivals_engine.session import new_work_folder
from arrivals_engine.sources.filesystem import write_text
from arrivals_engine.sources.tables import (
    read_arrivals,
    read_city_demographics,
    read_state_temperatures,
)

log = logging.getLogger(__name__)


def gender_imputation(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Predicted gender for arrivals with none; the held-out accuracy and majority-label
    share are logged and stored as ``report.json`` beside the predictions."""
    predictions, report = modeling.impute_gender(read_arrivals(spark, tables_dir), seed)
    folder = new_work_folder(spark, "gender-imputation")
    write_text(f"{folder}/report.json", json.dumps(report.__dict__, indent=2))
    log.info("gender imputation: %s", report)
    predictions.write.mode("overwrite").parquet(f"{folder}/predictions")
    return spark.read.parquet(f"{folder}/predictions")


def state_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival states grouped by monthly arrival profile and climate (k-means)."""
    return modeling.cluster_states(
        read_arrivals(spark, tables_dir),
        read_city_demographics(spark, tables_dir),
        read_state_temperatures(spark, tables_dir),
    )


def arrivals_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's arrivals per state from the monthly history."""
    return modeling.forecast_next_month(read_arrivals(spark, tables_dir))
