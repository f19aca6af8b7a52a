"""Run the streaming jobs over a stored topic until caught up, and read back
what they wrote.

Each run gets a fresh folder under the shared checkpoint root holding its
stream checkpoint and its output, and uses the run-until-caught-up trigger,
so the result is the job's complete output for the data present. The
console sink of the live jobs is replaced by a checkpointed Parquet sink so
the output can be returned as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadflow import schemas
from roadflow.plans import ingest, responses
from roadflow.plans.ingest import TRAFFIC_TOPIC
from roadflow.plans.model import FEATURE_TABLE, run_training_job, training_set
from roadflow.operators import model
from roadflow.session import fresh_dir, model_folder
from roadflow.sources import fs
from roadflow.sources.messages import table_path
from roadflow.streaming import jobs
from roadflow.streaming.sinks import AVAILABLE_NOW, write_parquet_stream


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _to_parquet(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    work = fresh_dir(spark, name)
    drain(write_parquet_stream(stream, f"{work}/out", f"{work}/checkpoint", AVAILABLE_NOW))
    return spark.read.schema(stream.schema).parquet(f"{work}/out")


def raw_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything the raw-ingest stream emits for the stored traffic topic."""
    source = table_path(tables_dir, TRAFFIC_TOPIC)
    return _to_parquet(spark, jobs.raw_ingest_stream(spark, source), "raw-ingest")


def clean_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything the clean-ingest stream emits (dedupe state in the checkpoint)."""
    source = table_path(tables_dir, TRAFFIC_TOPIC)
    return _to_parquet(spark, jobs.clean_ingest_stream(spark, source), "clean-ingest")


def clean_ingest_bounded_state(spark: SparkSession, tables_dir: str,
                               within: str = "8 hours") -> DataFrame:
    """Clean ingest whose dedupe state expires ``within`` after the record time.
    Records that arrive later than that are dropped, so the default lies above the
    six hours by which records of the traffic topic are known to be late."""
    source = table_path(tables_dir, TRAFFIC_TOPIC)
    return _to_parquet(spark, jobs.clean_ingest_stream(spark, source, within=within),
                       "clean-ingest-bounded")


def run_features_into(spark: SparkSession, source: str, feature_path: str, state_dir: str,
                      **kw) -> DataFrame:
    """Backfill closed windows of ``source`` into ``feature_path`` and return
    the folder's whole contents afterwards."""
    fs.mkdirs(spark, feature_path)
    drain(jobs.run_feature_job(spark, source, feature_path, state_dir, trigger=AVAILABLE_NOW, **kw))
    return spark.read.schema(schemas.FEATURES).parquet(feature_path)


def feature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed window features the feature stream writes for the stored topic."""
    work = fresh_dir(spark, "feature-job")
    source = table_path(tables_dir, TRAFFIC_TOPIC)
    fs.mkdirs(spark, f"{work}/features")
    drain(jobs.run_feature_job(spark, source, f"{work}/features", f"{work}/state",
                               trigger=AVAILABLE_NOW))
    stream_schema = jobs.feature_stream(spark, source).schema
    return spark.read.schema(stream_schema).parquet(f"{work}/features")


def run_conditions_into(spark: SparkSession, source: str, path: str, state_dir: str, **kw) -> DataFrame:
    """Bring the folder of current conditions up to date and return one row per location."""
    fs.mkdirs(spark, path)
    drain(jobs.run_current_conditions(spark, source, path, state_dir, trigger=AVAILABLE_NOW, **kw))
    schema = jobs.current_conditions_stream(spark, source).schema
    return jobs.current_conditions(spark.read.schema(schema).parquet(path))


def current_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest valid reading and condition of every location of the traffic topic."""
    work = fresh_dir(spark, "current-conditions")
    return run_conditions_into(spark, table_path(tables_dir, TRAFFIC_TOPIC), f"{work}/updates", f"{work}/state")


def polls_to_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chain: publish successful polls to a topic folder, follow it into window
    features, and report closed windows with the model trained on the stored feature table."""
    work = fresh_dir(spark, "polls-to-predictions")
    topic, features = f"{work}/topic", f"{work}/features"
    responses.publish(responses.timed_messages(spark, tables_dir), topic)
    run_training_job(training_set(spark, tables_dir), f"{work}/model")
    run_features_into(spark, topic, features, f"{work}/state")
    stream = jobs.prediction_stream(spark, features, model.load_model(f"{work}/model"))
    return _to_parquet(spark, stream, "prediction-job")


def prediction_job(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Prediction reports the scoring stream emits for the stored feature table,
    with the model that the training job saved."""
    fitted = model.load_model(model_path or model_folder(spark, "delay"))
    stream = jobs.prediction_stream(spark, table_path(tables_dir, FEATURE_TABLE), fitted)
    return _to_parquet(spark, stream, "prediction-job")


# ---- SQL statement of the feature stream's result (DuckDB, tables as views), for tests ----

# With the whole topic in one micro-batch nothing is late, and a window is
# written once the watermark (latest valid event time minus the lateness)
# has reached its end.
CLOSED_WINDOW_FEATURES = f"""
WITH w AS ({ingest.WINDOW_FEATURES}),
m AS (SELECT max(event_time) AS latest FROM ({ingest.FEATURE_OBSERVATIONS}) o)
SELECT w.* FROM w, m WHERE w.window_end <= m.latest - INTERVAL 10 MINUTE
"""
