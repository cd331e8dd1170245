"""Models over the arrivals: gender imputation, state clustering and a monthly
forecast.

Features are built with grouped DataFrame aggregates; models are Spark ML estimators,
so training runs on the executors and nothing is collected but model parameters and a
few metrics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivals_engine.operators import cities as city_ops
from arrivals_engine.operators import temperatures as temp_ops
from arrivals_engine.session import checkpointed, new_work_folder

# --- gender imputation --------------------------------------------------------------

CATEGORICAL_FEATURES = ("i94addr", "visatype", "airline", "entdepa", "matflag", "i94mode", "i94visa")
NUMERIC_FEATURES = ("age_years", "biryear", "stay_days")


@dataclass
class ImputationReport:
    heldout_accuracy: float
    majority_share: float
    majority_label: str
    used_model: bool
    heldout_rows: int


def _gender_features(raw: DataFrame) -> DataFrame:
    return raw.select(
        "cicid",
        "src_file",
        "gender",
        *[F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c) for c in CATEGORICAL_FEATURES],
        (F.col("i94yr") - F.col("biryear")).alias("age_years"),
        F.col("biryear"),
        (F.col("depdate") - F.col("arrdate")).alias("stay_days"),
    )


def _gender_pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}_vec" for c in CATEGORICAL_FEATURES]
    imputed = [f"{c}_imp" for c in NUMERIC_FEATURES]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=list(CATEGORICAL_FEATURES), outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            Imputer(inputCols=list(NUMERIC_FEATURES), outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=encoded + imputed, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    )


def _fitted(rows: DataFrame) -> PipelineModel:
    """The pipeline fitted to ``rows``, stored and read back.

    A fresh logistic regression keeps a summary that refers to the session. Tasks cannot be sent
    that, once the session has counted rows in an ``Observation``. A stored model has no summary.
    """
    folder = new_work_folder(rows.sparkSession, "gender-model")
    _gender_pipeline().fit(rows).write().save(folder)
    return PipelineModel.load(folder)


def _accuracy(predicted: DataFrame, prediction: F.Column) -> float:
    row = predicted.agg(F.avg((prediction == F.col("label")).cast("double")).alias("a")).collect()[0]
    return float(row.a) if row.a is not None else 0.0


def impute_gender(
    raw: DataFrame, seed: int = 42, fit_rows_bound: int = 2_000_000
) -> tuple[DataFrame, ImputationReport]:
    """Predict ``F`` or ``M`` for arrivals with a null gender.

    Labelled rows (gender exactly F or M) are split: a random fifth is held out for the
    report, the rest trains a logistic regression on one-hot categorical and imputed
    numeric features. A validation split of the training rows decides between the model
    and always predicting the more common label, so the model is used only where it
    beats that baseline. Returns the predictions and the held-out report.

    The model has few coefficients, so about ``fit_rows_bound`` labelled rows, drawn at
    random, are enough to fit and judge it; every row without a gender gets a prediction.
    """
    rows = _gender_features(raw)
    labelled = rows.where(F.col("gender").isin("F", "M")).withColumn(
        "label", (F.col("gender") == "F").cast("double")
    )
    share = min(1.0, fit_rows_bound / max(labelled.count(), 1))
    if share < 1.0:
        labelled = labelled.sample(share, seed=seed)
    labelled = checkpointed(labelled)
    train, heldout = labelled.randomSplit([0.8, 0.2], seed=seed)
    fit_rows, validation = train.randomSplit([0.8, 0.2], seed=seed + 1)
    majority_is_f = train.agg(F.avg("label")).collect()[0][0] > 0.5
    majority = F.lit(1.0 if majority_is_f else 0.0)

    candidate = _fitted(fit_rows)
    model_validation = _accuracy(candidate.transform(validation), F.col("prediction"))
    baseline_validation = _accuracy(validation, majority)
    use_model = model_validation > baseline_validation
    model = _fitted(train) if use_model else None

    def predict(frame: DataFrame) -> DataFrame:
        if model is None:
            return frame.withColumn("prediction", majority)
        return model.transform(frame)

    heldout_accuracy = _accuracy(predict(heldout), F.col("prediction"))
    share_f = heldout.agg(F.avg("label"), F.count(F.lit(1))).collect()[0]
    f_share = float(share_f[0] or 0.0)
    report = ImputationReport(
        heldout_accuracy=heldout_accuracy,
        majority_share=max(f_share, 1.0 - f_share),
        majority_label="F" if f_share > 0.5 else "M",
        used_model=use_model,
        heldout_rows=int(share_f[1]),
    )
    missing = rows.where(F.col("gender").isNull())
    predictions = predict(missing).select(
        "cicid",
        "src_file",
        F.when(F.col("prediction") == 1.0, F.lit("F")).otherwise(F.lit("M")).alias("predicted_gender"),
    )
    return predictions, report


# --- clustering states --------------------------------------------------------------

MONTHS = tuple(range(1, 13))


def state_features(raw: DataFrame, records: DataFrame, temps: DataFrame) -> DataFrame:
    """Per arrival state code: the share of its arrivals in each calendar month and its
    long-run mean temperature per calendar month (null where the state has no climate
    record)."""
    month = F.col("i94mon").cast("int")
    profile = (
        raw.where(F.col("i94addr").isNotNull())
        .groupBy(F.col("i94addr").alias("state"))
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            *[F.count_if(month == m).alias(f"n{m}") for m in MONTHS],
        )
    )
    shares = profile.select(
        "state", "arrivals", *[(F.col(f"n{m}") / F.col("arrivals")).alias(f"share_{m}") for m in MONTHS]
    )
    names = city_ops.state_names(records)
    climate = (
        temp_ops.temperature_climatology(temps)
        .where(F.col("Country") == F.lit(temp_ops.UNITED_STATES))
        .groupBy(F.col("State").alias("state_name"))
        .pivot("month", list(MONTHS))
        .agg(F.first("mean_temperature"))
    )
    climate = climate.select("state_name", *[F.col(str(m)).alias(f"temp_{m}") for m in MONTHS])
    return (
        shares.join(names, shares["state"] == names["state_code"], "left")
        .drop("state_code")
        .join(climate, "state_name", "left")
    )


def cluster_states(raw: DataFrame, records: DataFrame, temps: DataFrame, k: int = 4, seed: int = 7):
    """Group arrival states by monthly arrival profile and climate with k-means over
    standardised features; missing climate values take the cross-state median."""
    # One small row per state, kept so that the fitting passes do not read the arrivals again.
    features = checkpointed(state_features(raw, records, temps))
    share_cols = [f"share_{m}" for m in MONTHS]
    temp_cols = [f"temp_{m}" for m in MONTHS]
    imputed = [f"{c}_imp" for c in temp_cols]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=temp_cols, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=share_cols + imputed, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    clustered = pipeline.fit(features).transform(features)
    summer = F.col("share_6") + F.col("share_7") + F.col("share_8")
    mean_temp = sum(F.coalesce(F.col(c), F.lit(0.0)) for c in temp_cols) / sum(
        F.col(c).isNotNull().cast("int") for c in temp_cols
    )
    return clustered.select(
        "state",
        F.col("cluster").cast("int").alias("cluster"),
        "arrivals",
        summer.alias("summer_share"),
        F.when(F.col("temp_1").isNotNull() | F.col("temp_7").isNotNull(), mean_temp).alias(
            "mean_temperature"
        ),
    )


# --- forecasting next month ---------------------------------------------------------


def forecast_next_month(raw: DataFrame) -> DataFrame:
    """Next month's arrivals per state: the same month a year earlier scaled by the
    year-on-year trend of the latest three months, or the latest month when there is
    no year-earlier history.

    The latest month of the data is one global aggregate; every state's history then
    reduces to a handful of conditional sums in one grouped pass.
    """
    period = (F.col("i94yr").cast("int") * 12 + F.col("i94mon").cast("int") - 1).alias("period")
    rows = raw.where(F.col("i94addr").isNotNull()).select(F.col("i94addr").alias("state"), period)
    latest = rows.agg(F.max("period")).collect()[0][0]
    if latest is None:
        return rows.sparkSession.createDataFrame(
            [], "state string, forecast_year int, forecast_month int, forecast_arrivals double, "
            "latest_month_arrivals bigint, same_month_last_year bigint, trend double, method string"
        )
    target = latest + 1
    p = F.col("period")
    history = rows.groupBy("state").agg(
        F.count_if(p == latest).alias("latest_month_arrivals"),
        F.count_if(p == target - 12).alias("same_month_last_year"),
        F.count_if(p.between(latest - 2, latest)).alias("recent"),
        F.count_if(p.between(latest - 14, latest - 12)).alias("year_before"),
    )
    trend = F.when(F.col("year_before") > 0, F.col("recent") / F.col("year_before"))
    seasonal = F.col("same_month_last_year") > 0
    return history.select(
        "state",
        F.lit(target // 12).cast("int").alias("forecast_year"),
        F.lit(target % 12 + 1).cast("int").alias("forecast_month"),
        F.when(seasonal & trend.isNotNull(), F.col("same_month_last_year") * trend)
        .otherwise(F.col("latest_month_arrivals").cast("double"))
        .alias("forecast_arrivals"),
        "latest_month_arrivals",
        "same_month_last_year",
        trend.alias("trend"),
        F.when(seasonal & trend.isNotNull(), F.lit("seasonal_trend"))
        .otherwise(F.lit("latest_month"))
        .alias("method"),
    )
