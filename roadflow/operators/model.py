"""Window-delay model: training data, fitting, persistence and scoring.

The model regresses a window's mean delay on five features of the same
window (mean speed, mean congestion, max and min speed, reading count). It
estimates the delay of the window it is given; it is not a forecast.
"""

from __future__ import annotations

import time
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.functions import conditions, metrics
from roadflow.sources import fs

TRAINING_COLUMNS = [c for c in schemas.FEATURE_COLUMNS if c != "road_closure_flag"]
PREDICTION = "predicted_delay_seconds"
REPORT_COLUMNS = [
    "location", "window_start", "window_end", "avg_congestion_10min", "traffic_condition",
    "actual_avg_delay_seconds", "predicted_delay_seconds",
]


def preview_features(features: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` stored rows by location, then window start (a top-k,
    not a full sort); all ten columns unchanged."""
    return features.select(*schemas.FEATURE_COLUMNS).orderBy("point", "window_start").limit(n)


def training_set(features: DataFrame) -> DataFrame:
    """Complete windows only: rows with null or NaN in any of the ten stored
    columns are dropped, then the nine training columns are kept (repeats
    stay)."""
    return features.select(*schemas.FEATURE_COLUMNS).dropna(how="any").select(*TRAINING_COLUMNS)


def assembler(handle_invalid: str = "error", inputs: list[str] = schemas.MODEL_INPUTS) -> VectorAssembler:
    return VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid=handle_invalid)


def feature_vectors(training: DataFrame) -> DataFrame:
    """Each row's five model inputs as an ordered array beside its label."""
    assembled = assembler().transform(training)
    return assembled.select("point", "window_start",
                            vector_to_array(F.col("features")).alias("features"),
                            F.col(schemas.MODEL_LABEL).alias("label"))


def delay_regressor(max_iter: int = 20, max_depth: int = 5, step_size: float = 0.1,
                    seed: int = 42, label: str = schemas.MODEL_LABEL) -> GBTRegressor:
    """Boosted regression trees: squared loss, 32 bins, no subsampling."""
    return GBTRegressor(featuresCol="features", labelCol=label,
                        predictionCol="prediction", maxIter=max_iter, maxDepth=max_depth,
                        stepSize=step_size, seed=seed, lossType="squared", maxBins=32,
                        subsamplingRate=1.0)


def train_delay_model(training: DataFrame, **params) -> PipelineModel:
    """Fit assembler + trees on every training row (no split).

    Raises ValueError when there is no complete window to learn from.
    """
    if training.isEmpty():
        raise ValueError("no complete feature windows to train on: every row has a null "
                         "or NaN column, or no window has been written yet")
    return Pipeline(stages=[assembler(), delay_regressor(**params)]).fit(training)


def save_model(model: PipelineModel, path: str) -> None:
    """Make this the model that :func:`load_model` finds in the folder ``path``.

    Each save adds a version in one step and leaves the earlier ones, so a job
    that starts meanwhile never finds a model missing or half written."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    model.write().save(f"{path}/.{version}")
    fs.move(SparkSession.active(), f"{path}/.{version}", f"{path}/{version}")


def load_model(path: str) -> PipelineModel:
    """The model last saved in the folder ``path``."""
    versions = [name for name in fs.list_dirs(SparkSession.active(), path) if name[:20].isdigit()]
    if not versions:
        raise ValueError(f"no trained model in {path}: run the training job for this folder first")
    return PipelineModel.load(f"{path}/{versions[-1]}")


def complete_inputs(features: DataFrame) -> DataFrame:
    """Rows whose five model inputs are all present and not NaN."""
    ok = None
    for c in schemas.MODEL_INPUTS:
        col = F.col(c)
        cond = col.isNotNull() & ~F.isnan(col.cast("double"))
        ok = cond if ok is None else ok & cond
    return features.where(ok)


def predict_delay(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Stateless scoring (batch or stream): adds ``predicted_delay_seconds``."""
    scored = model.transform(features)
    return scored.select(*features.columns, F.col("prediction").alias(PREDICTION))


def score_features(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Score every stored window with complete inputs; other rows are left out."""
    stored = features.select(*schemas.FEATURE_COLUMNS)
    return predict_delay(model, complete_inputs(stored))


def prediction_report(scored: DataFrame) -> DataFrame:
    """Report rows: location, window bounds, rounded congestion, window
    condition (from the unrounded mean), rounded actual and predicted delay."""
    return scored.select(
        F.col("point").alias("location"), "window_start", "window_end",
        metrics.round2(F.col("avg_congestion_10min")).alias("avg_congestion_10min"),
        conditions.window_condition(F.col("avg_congestion_10min"),
                                    F.col("road_closure_flag")).alias("traffic_condition"),
        metrics.round2(F.col("avg_delay_10min")).alias("actual_avg_delay_seconds"),
        metrics.round2(F.col(PREDICTION)).alias("predicted_delay_seconds"))


def evaluate_model(training: DataFrame, test_days: int = 7, **params) -> DataFrame:
    """One row of errors on windows that the model has not seen.

    Rows of the last ``test_days`` days are predicted by a model fitted on the earlier ones;
    repeated rows count once. ``r2`` is null when all test labels are equal, and
    ``baseline_rmse`` is the error of always predicting the mean label of the training rows."""
    rows = training.distinct()
    split = F.lit(rows.agg(F.max("window_start")).first()[0]).cast("timestamp") - F.expr(f"INTERVAL {test_days} DAYS")
    older, newer = rows.where(F.col("window_start") < split), rows.where(F.col("window_start") >= split)
    fitted = train_delay_model(older, **params)
    train_rows, mean = older.agg(F.count("*"), F.avg(schemas.MODEL_LABEL)).first()
    label = F.col(schemas.MODEL_LABEL)
    error = F.col("prediction") - label
    return (fitted.transform(newer)
            .agg(F.count("*").alias("test_rows"), F.avg(error * error).alias("squared"), F.avg(F.abs(error)).alias("mae"),
                 F.var_pop(label).alias("spread"), F.avg((label - mean) ** 2).alias("baseline"))
            .select(F.lit(train_rows).cast("long").alias("train_rows"), "test_rows", F.sqrt("squared").alias("rmse"), "mae",
                    (1 - F.try_divide("squared", "spread")).alias("r2"), F.sqrt("baseline").alias("baseline_rmse")))
