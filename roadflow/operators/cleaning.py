"""Normalization, default filling, metrics, validity filters and dedupe."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadflow import schemas
from roadflow.functions import conditions, metrics

UNKNOWN = "UNKNOWN"


def _zero_if_missing(col: Column, zero) -> Column:
    return F.nanvl(F.coalesce(col, F.lit(zero)), F.lit(zero)) if isinstance(zero, float) \
        else F.coalesce(col, F.lit(zero))


def normalize_text(parsed: DataFrame) -> DataFrame:
    """point: U+0020 spaces trimmed (tabs and other white space stay);
    frc: trimmed and upper-cased. Nulls stay null."""
    return parsed.withColumns({"point": F.trim(F.col("point")),
                               "frc": F.upper(F.trim(F.col("frc")))})


def fill_defaults(df: DataFrame) -> DataFrame:
    """Null point/frc -> 'UNKNOWN'; null or NaN speeds and confidence -> 0.0;
    null travel times -> 0; null closure -> false. Drops nothing."""
    replaced = {
        "point": F.coalesce(F.col("point"), F.lit(UNKNOWN)),
        "frc": F.coalesce(F.col("frc"), F.lit(UNKNOWN)),
        "currentSpeed": _zero_if_missing(F.col("currentSpeed"), 0.0),
        "freeFlowSpeed": _zero_if_missing(F.col("freeFlowSpeed"), 0.0),
        "confidence": _zero_if_missing(F.col("confidence"), 0.0),
        "currentTravelTime": _zero_if_missing(F.col("currentTravelTime"), 0),
        "freeFlowTravelTime": _zero_if_missing(F.col("freeFlowTravelTime"), 0),
        "roadClosure": F.coalesce(F.col("roadClosure"), F.lit(False)),
    }
    return df.withColumns(replaced)


def fill_observations(parsed: DataFrame) -> DataFrame:
    """Normalize text, then fill missing values; drops nothing and keeps the
    column order. A blank point stays ''."""
    return fill_defaults(normalize_text(parsed))


def assign_event_time(df: DataFrame, col: str = "timestamp") -> DataFrame:
    """``event_time`` = the record time (the producer's timestamp)."""
    return df.withColumn("event_time", F.col(col))


def with_metrics(observations: DataFrame) -> DataFrame:
    """Add ``congestion_ratio`` (null when free-flow speed is 0) and
    ``delay_seconds`` (int, may be negative)."""
    return observations.select(
        "*",
        metrics.congestion_ratio(F.col("currentSpeed"), F.col("freeFlowSpeed")).alias("congestion_ratio"),
        metrics.delay_seconds(F.col("currentTravelTime"), F.col("freeFlowTravelTime")).alias("delay_seconds"))


def confidence_in_range(col: Column = None) -> Column:
    c = F.col("confidence") if col is None else col
    return c.between(0.0, 1.0)


def ingest_valid(df: DataFrame) -> DataFrame:
    """Clean-ingest validity: currentSpeed >= 0, freeFlowSpeed > 0,
    0 <= confidence <= 1 (applied after filling)."""
    return df.where((F.col("currentSpeed") >= 0) & (F.col("freeFlowSpeed") > 0)
                    & confidence_in_range())


def feature_valid(df: DataFrame) -> DataFrame:
    """Feature-path validity: freeFlowSpeed > 0, freeFlowTravelTime > 0,
    0 <= confidence <= 1. Negative current speed is kept."""
    return df.where((F.col("freeFlowSpeed") > 0) & (F.col("freeFlowTravelTime") > 0)
                    & confidence_in_range())


DEDUPE_KEYS = ["message_key", "offset", "point"]


def dedupe_messages(observations: DataFrame, within: str | None = None,
                    time_col: str = "timestamp") -> DataFrame:
    """Drop redelivered records: one row per (message_key, offset, point).

    The partition is not in the key, so equal keys from different partitions
    collapse. Producer retries (same payload at a new offset) are kept. On a
    stream the state of this dedupe never expires unless ``within`` is set:
    then a watermark of that lateness on ``time_col`` bounds the state and
    duplicates are removed while they are within it. For batch input
    ``within`` does not change the result.
    """
    if observations.isStreaming:
        if within is None:
            return observations.dropDuplicates(DEDUPE_KEYS)
        return (observations.withWatermark(time_col, within)
                .dropDuplicatesWithinWatermark(DEDUPE_KEYS))
    # Batch: keep the row from the lowest partition of each key. Groups hold
    # only redeliveries of one record, so a window over one shuffle is cheaper
    # than an aggregate whose map-side buffers carry every column twice.
    first = Window.partitionBy(*DEDUPE_KEYS).orderBy("partition")
    return (observations.withColumn("_copy", F.row_number().over(first))
            .where(F.col("_copy") == 1).drop("_copy"))


def label_ingest(df: DataFrame) -> DataFrame:
    return df.withColumn("traffic_condition", conditions.ingest_condition(
        F.col("congestion_ratio"), F.col("roadClosure")))


def label_observation(df: DataFrame) -> DataFrame:
    return df.withColumn("traffic_condition", conditions.observation_condition(
        F.col("congestion_ratio"), F.col("roadClosure")))


def stamp_processed_at(df: DataFrame, now: Column | None = None) -> DataFrame:
    return df.withColumn("processed_at", F.current_timestamp() if now is None else now)


OBSERVATION_COLUMNS = ["message_key", *schemas.OBSERVATION_FIELDS, *schemas.ENVELOPE_COLUMNS]
FEATURE_OBSERVATION_COLUMNS = [
    *schemas.OBSERVATION_FIELDS, "event_time", "congestion_ratio", "delay_seconds",
    "traffic_condition",
]


def feature_observations(filled: DataFrame, time_col: str = "timestamp", keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-reading rows of the feature path: event time, validity filter,
    ratio, delay and the per-reading label; no dedupe. ``keep`` names further
    columns to pass on."""
    valid = feature_valid(assign_event_time(filled, time_col))
    return label_observation(with_metrics(valid)).select(*FEATURE_OBSERVATION_COLUMNS, *keep)


def clean_observations(filled: DataFrame, within: str | None = None,
                       labeler: Callable[[DataFrame], DataFrame] = label_ingest) -> DataFrame:
    """Clean-ingest rows: validity filter, dedupe, ratio, delay, condition
    label and processing time. The label defaults to the ingest bands kept for
    compatibility; pass ``labeler=label_observation`` for the monotone one."""
    deduped = dedupe_messages(ingest_valid(filled), within=within)
    return stamp_processed_at(labeler(with_metrics(deduped)))


LOG_ORDER = ["event_time", "partition", "offset"]


def latest_reading(readings: DataFrame) -> DataFrame:
    """The whole latest row of each location: greatest event time, then partition, then
    offset. On a stream the state holds one row for every location ever heard of, and a
    late reading never replaces a newer one."""
    rest = [name for name in readings.columns if name != "point"]
    latest = F.max_by(F.struct(*rest), F.struct(*LOG_ORDER)).alias("latest")
    return readings.groupBy("point").agg(latest).select("point", "latest.*")
