"""The streaming jobs: raw ingest, clean ingest, window features and
prediction. Each ``*_stream`` function returns the streaming DataFrame; each
``run_*`` function starts it against a sink and returns the query."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadflow.operators import cleaning, messages, model, windows
from roadflow.sources.features import read_feature_stream
from roadflow.sources.messages import read_message_stream
from roadflow.streaming.sinks import append_to_folder, write_console, write_feature_stream, write_parquet_stream

WINDOW = "10 minutes"
LATENESS = "10 minutes"
FEATURE_TRIGGER = "30 seconds"


def parsed_stream(spark: SparkSession, source, starting_offsets: str = "earliest",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    records = read_message_stream(spark, source, starting_offsets, max_files_per_trigger)
    return messages.parse_observations(messages.decode_envelope(records))


def raw_ingest_stream(spark: SparkSession, source, **kw) -> DataFrame:
    """Parsed observations with their envelope; no filter, dedupe or state.
    Malformed payloads are kept with null fields."""
    return parsed_stream(spark, source, "earliest", **kw)


def clean_ingest_stream(spark: SparkSession, source, within: str | None = None,
                        starting_offsets: str = "earliest",
                        labeler: Callable[[DataFrame], DataFrame] = cleaning.label_ingest,
                        **kw) -> DataFrame:
    """Parse, normalize, fill, validate, dedupe, then ratio, delay, condition
    label (the ingest bands unless ``labeler`` says otherwise) and processing
    time. Without ``within`` the dedupe state grows with every distinct key;
    with it, state expires after that lateness on the record time."""
    filled = cleaning.fill_observations(parsed_stream(spark, source, starting_offsets, **kw))
    return cleaning.clean_observations(filled, within=within, labeler=labeler)


def feature_stream(spark: SparkSession, source, size: str = WINDOW,
                   lateness: str = LATENESS, **kw) -> DataFrame:
    """Watermarked window features: each window is emitted once, when the
    watermark (greatest valid event time minus ``lateness``) passes its end;
    later readings for it are dropped."""
    filled = cleaning.fill_observations(parsed_stream(spark, source, "earliest", **kw))
    return windows.window_features(cleaning.feature_observations(filled), size=size,
                                   lateness=lateness)


def current_conditions_stream(spark: SparkSession, source, **kw) -> DataFrame:
    """The latest valid reading of every location, with its place in the log. In
    update mode each micro-batch emits the locations it heard of."""
    filled = cleaning.fill_observations(parsed_stream(spark, source, "earliest", **kw))
    return cleaning.latest_reading(cleaning.feature_observations(filled, keep=("partition", "offset")))


def prediction_stream(spark: SparkSession, features_path: str, fitted: PipelineModel, **kw) -> DataFrame:
    """Stateless scoring of feature rows as they arrive, as report rows.
    Rows with incomplete model inputs are left out."""
    features = read_feature_stream(spark, features_path, **kw)
    return model.prediction_report(model.score_features(fitted, features))


def _start(rows: DataFrame, path: str | None, checkpoint: str | None, trigger: str | None) -> StreamingQuery:
    """Append to the folder ``path``, or show the first rows of each batch on the console."""
    if path is None:
        return write_console(rows, checkpoint, trigger)
    if checkpoint is None:
        raise ValueError("writing to a folder needs a checkpoint location")
    return write_parquet_stream(rows, path, checkpoint, trigger)


def run_raw_ingest(spark: SparkSession, source, checkpoint: str | None = None,
                   trigger: str | None = None, path: str | None = None) -> StreamingQuery:
    return _start(raw_ingest_stream(spark, source), path, checkpoint, trigger)


def run_clean_ingest(spark: SparkSession, source, checkpoint: str, within: str | None = None,
                     trigger: str | None = None, path: str | None = None,
                     starting_offsets: str = "earliest") -> StreamingQuery:
    rows = clean_ingest_stream(spark, source, within=within, starting_offsets=starting_offsets)
    return _start(rows, path, checkpoint, trigger)


def run_feature_job(spark: SparkSession, source, feature_path: str, state_dir: str,
                    trigger: str = FEATURE_TRIGGER, **kw) -> StreamingQuery:
    """Append closed windows to the (unpartitioned) feature folder every
    ``trigger``; ``"available_now"`` runs a backfill and stops."""
    return write_feature_stream(feature_stream(spark, source, **kw), feature_path, state_dir, trigger)


def run_current_conditions(spark: SparkSession, source, path: str, state_dir: str,
                           trigger: str = FEATURE_TRIGGER, **kw) -> StreamingQuery:
    """Append the locations that changed to the folder ``path`` after every
    micro-batch. :func:`current_conditions` reads the present state from it. A
    restart with the same ``state_dir`` goes on from every location's latest reading."""
    return append_to_folder(current_conditions_stream(spark, source, **kw), path, state_dir, trigger, mode="update")


def current_conditions(updates: DataFrame) -> DataFrame:
    """One row per location from the updates that the job has written."""
    return cleaning.latest_reading(updates).select(*cleaning.FEATURE_OBSERVATION_COLUMNS)


def run_prediction_job(spark: SparkSession, features_path: str, model_path: str,
                       checkpoint: str | None = None, trigger: str | None = None,
                       path: str | None = None) -> StreamingQuery:
    """Load the saved model once, then report predictions for new feature files."""
    fitted = model.load_model(model_path)
    return _start(prediction_stream(spark, features_path, fitted), path, checkpoint, trigger)
