"""Tumbling-window traffic features per location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow import schemas


def window_features(observations: DataFrame, size: str = "10 minutes",
                    time_col: str = "event_time", lateness: str | None = None) -> DataFrame:
    """Group readings by ``point`` and epoch-aligned ``[start, end)`` windows.

    Seven aggregates: mean speed, mean delay, mean of per-reading congestion
    ratios (not a ratio of means), max and min speed, reading count, and a
    closure flag (1 when any reading reported a closure). Only non-empty
    windows have a row. Column names keep the ``_10min`` suffix whatever
    ``size`` is. On a stream pass ``lateness``: windows are then emitted once,
    after the watermark passes their end, and later readings for them are
    dropped.
    """
    if lateness is not None:
        observations = observations.withWatermark(time_col, lateness)
    grouped = observations.groupBy("point", F.window(time_col, size).alias("window")).agg(
        F.avg("currentSpeed").alias("avg_speed_10min"),
        F.avg("delay_seconds").alias("avg_delay_10min"),
        F.avg("congestion_ratio").alias("avg_congestion_10min"),
        F.max("currentSpeed").alias("max_speed_10min"),
        F.min("currentSpeed").alias("min_speed_10min"),
        F.count(F.lit(1)).alias("traffic_events_10min"),
        F.max(F.col("roadClosure").cast("int")).alias("road_closure_flag"))
    return grouped.select(
        "point",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *schemas.FEATURE_COLUMNS[3:])
