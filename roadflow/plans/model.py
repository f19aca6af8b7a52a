"""Plans over the feature table (``traffic_features``) and the delay model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.functions import conditions
from roadflow.operators import forecast
from roadflow.operators import model as M
from roadflow.plans import ingest
from roadflow.session import ensure_checkpoint_dir, model_folder
from roadflow.sources.features import read_features
from roadflow.sources.messages import table_path

FEATURE_TABLE = "traffic_features"


def stored_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_features(spark, table_path(tables_dir, FEATURE_TABLE))


def inspect_features(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` stored rows by location then window start (a top-k)."""
    return M.preview_features(stored_features(spark, tables_dir), n)


def window_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored window labelled from its closure flag and mean congestion."""
    f = stored_features(spark, tables_dir)
    return f.select("point", "window_start", "window_end", "avg_congestion_10min",
                    "road_closure_flag",
                    conditions.window_condition(F.col("avg_congestion_10min"),
                                                F.col("road_closure_flag")).alias("traffic_condition"))


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.training_set(stored_features(spark, tables_dir))


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.feature_vectors(training_set(spark, tables_dir))


def run_training_job(training: DataFrame, model_path: str, **params) -> tuple[PipelineModel, DataFrame]:
    """Fit on every training row, save the whole pipeline in the folder
    ``model_path`` and return the model with its in-sample predictions."""
    fitted = M.train_delay_model(training, **params)
    M.save_model(fitted, model_path)
    predicted = fitted.transform(training).select(
        "point", "window_start", schemas.MODEL_LABEL, "prediction")
    return fitted, predicted


def training_job(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the delay model on the feature table, save it in ``model_path`` (by
    default a folder of the shared checkpoint root) and return each training
    row with its label and prediction. Scoring jobs load it from there."""
    return run_training_job(training_set(spark, tables_dir), model_path or model_folder(spark, "delay"))[1]


def score_features(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score stored windows with the model that the training job saved."""
    return M.score_features(M.load_model(model_path or model_folder(spark, "delay")), stored_features(spark, tables_dir))


def prediction_batch(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    return M.prediction_report(score_features(spark, tables_dir, model_path))


def messages_to_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Window features from the traffic topic, then the delay model fitted on
    them (as the feature and training jobs do in sequence). The windows are
    written once, so the log is read once."""
    ensure_checkpoint_dir(spark)
    windows = ingest.window_features_batch(spark, tables_dir).checkpoint()
    return run_training_job(M.training_set(windows), model_path or model_folder(spark, "delay-from-messages"))[1]


def messages_to_predictions(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Window features from the traffic topic scored with the model that the
    training job saved."""
    model = M.load_model(model_path or model_folder(spark, "delay"))
    windows = ingest.window_features_batch(spark, tables_dir)
    return M.prediction_report(M.predict_delay(model, M.complete_inputs(windows)))


def model_evaluation(spark: SparkSession, tables_dir: str, test_days: int = 7) -> DataFrame:
    """Errors of the delay model on the feature table's last days, learnt from the others."""
    ensure_checkpoint_dir(spark)
    return M.evaluate_model(training_set(spark, tables_dir).checkpoint(), test_days)


def delay_forecast(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """The mean delay to expect in the window after each window of the traffic topic, from
    a model of the feature table's successive windows, saved in ``model_path``."""
    path = model_path or model_folder(spark, "delay-forecast")
    M.save_model(forecast.train_forecast_model(stored_features(spark, tables_dir)), path)
    return forecast.forecast_delay(M.load_model(path), ingest.window_features_batch(spark, tables_dir))


# ---- SQL statements of the results (DuckDB, tables as views), for tests ----

WINDOW_CONDITIONS = """
SELECT point, window_start, window_end, avg_congestion_10min, road_closure_flag,
       CASE WHEN road_closure_flag = 1 THEN 'CLOSED'
            WHEN NOT (isfinite(avg_congestion_10min) OR isinf(avg_congestion_10min)) THEN 'FREE_FLOW'
            WHEN avg_congestion_10min < 0.5 THEN 'STAND_STILL'
            WHEN avg_congestion_10min < 0.75 THEN 'HEAVY'
            WHEN avg_congestion_10min < 0.98 THEN 'MODERATE'
            ELSE 'FREE_FLOW' END AS traffic_condition
FROM traffic_features
"""

TRAINING_SET = """
SELECT point, window_start, window_end, avg_speed_10min, avg_delay_10min, avg_congestion_10min,
       max_speed_10min, min_speed_10min, traffic_events_10min
FROM traffic_features
WHERE point IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
  AND avg_speed_10min IS NOT NULL AND (isfinite(avg_speed_10min) OR isinf(avg_speed_10min))
  AND avg_delay_10min IS NOT NULL AND (isfinite(avg_delay_10min) OR isinf(avg_delay_10min))
  AND avg_congestion_10min IS NOT NULL AND (isfinite(avg_congestion_10min) OR isinf(avg_congestion_10min))
  AND max_speed_10min IS NOT NULL AND (isfinite(max_speed_10min) OR isinf(max_speed_10min))
  AND min_speed_10min IS NOT NULL AND (isfinite(min_speed_10min) OR isinf(min_speed_10min))
  AND traffic_events_10min IS NOT NULL AND road_closure_flag IS NOT NULL
"""

FEATURE_PREVIEW = """
SELECT * FROM traffic_features ORDER BY point, window_start LIMIT 20
"""
