"""Forecasts of a location's mean delay in the next 10-minute window.

The model learns from pairs of successive windows. All its inputs are known when the
earlier window ends.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.operators.model import assembler, delay_regressor

INPUTS = [*schemas.MODEL_INPUTS, schemas.MODEL_LABEL, "road_closure_flag", "hour"]
NEXT_DELAY = "next_delay"


def with_next_delay(windows: DataFrame) -> DataFrame:
    """Adds the mean delay of the location's window that starts 10 minutes later, null if
    there is none, and the hour of day at which that window starts. windows has each
    location and start time once."""
    following = Window.partitionBy("point").orderBy("window_start")
    start = F.col("window_start") + F.expr("INTERVAL 10 MINUTES")
    return windows.withColumns({
        NEXT_DELAY: F.when(F.lead("window_start").over(following) == start, F.lead(schemas.MODEL_LABEL).over(following)),
        "hour": F.floor(F.pmod(F.unix_seconds(start), F.lit(86400)) / 3600)})


def train_forecast_model(features: DataFrame, **params) -> PipelineModel:
    """Fits the forecast on all pairs of successive complete windows; repeated rows count once.

    Raises ValueError when there is no such pair."""
    pairs = with_next_delay(features.select(*schemas.FEATURE_COLUMNS).dropna(how="any")
                            .dropDuplicates(["point", "window_start"])).where(F.col(NEXT_DELAY).isNotNull())
    if pairs.isEmpty():
        raise ValueError("no successive windows to learn a forecast from: no location has two complete "
                         "windows 10 minutes apart")
    return Pipeline(stages=[assembler("keep", INPUTS), delay_regressor(label=NEXT_DELAY, **params)]).fit(pairs)


def forecast_delay(model: PipelineModel, windows: DataFrame) -> DataFrame:
    """One forecast for each window's successor, beside the delay it then had, if known."""
    return model.transform(with_next_delay(windows)).select(
        "point", "window_start", (F.col("window_start") + F.expr("INTERVAL 10 MINUTES")).alias("forecast_start"),
        F.col("prediction").alias("forecast_delay_seconds"), F.col(NEXT_DELAY).alias("actual_delay_seconds"))
