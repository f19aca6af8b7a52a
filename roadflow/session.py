"""Session set-up and shared scratch locations.

Jobs that must write intermediate state (stream checkpoints, trained models,
lineage cuts) put it under the cluster's shared checkpoint folder, read from
the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every roadflow session wants: UTC event time, adaptive execution
# with skew handling (one hot location can hold a large share of the log),
# and broadcast joins decided only on measured sizes: the planner's static
# estimate does not see how many rows a polyline explode produces, so static
# broadcasting is off and adaptive execution broadcasts a join side only
# after its shuffle has shown it to be under the threshold. Streaming state
# (the ingest dedupe keys, open windows) lives in RocksDB rather than the
# executor heap, with changelog checkpoints so each micro-batch uploads only
# its changes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "roadflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with roadflow's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, as the session names it."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running stateful jobs")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/roadflow/{name}-{uuid.uuid4().hex}"


def model_folder(spark: SparkSession, name: str) -> str:
    """The folder under the shared root where models of this name are saved."""
    return f"{shared_root(spark)}/roadflow/models/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Fail early when ``DataFrame.checkpoint`` has nowhere to write."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/lineage")
