"""Streaming sinks: console, Parquet file sink, and an exactly-once appender
into a folder that batch jobs also read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadflow.sources import fs

AVAILABLE_NOW = "available_now"


def trigger_options(trigger: str | None) -> dict:
    """``"30 seconds"`` -> a processing-time trigger; ``"available_now"`` ->
    process everything available, then stop (backfills and tests)."""
    if trigger is None:
        return {}
    if trigger == AVAILABLE_NOW:
        return {"availableNow": True}
    return {"processingTime": trigger}


def write_console(df: DataFrame, checkpoint: str | None = None, trigger: str | None = None,
                  num_rows: int = 20) -> StreamingQuery:
    """Append-mode console output without truncating values."""
    w = df.writeStream.format("console").outputMode("append") \
        .option("truncate", "false").option("numRows", str(num_rows))
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w.trigger(**trigger_options(trigger)).start()


def write_parquet_stream(df: DataFrame, path: str, checkpoint: str,
                         trigger: str | None = "30 seconds") -> StreamingQuery:
    """Checkpointed append to a fresh Parquet folder through Spark's file sink
    (its commit log makes the output exactly-once)."""
    return (df.writeStream.format("parquet").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(trigger)).start())


ROWS_PER_FILE = 1_000_000


def _compute(batch: DataFrame) -> None:
    batch.write.format("noop").mode("overwrite").save()


class FolderAppender:
    """foreachBatch writer that appends each micro-batch's rows to ``path``
    exactly once, leaving every other file of the folder untouched.

    Spark's file sink keeps a log inside its output folder, and batch readers
    of a folder with such a log see only the files it lists; a folder that
    already holds a table written by someone else must therefore be appended
    to with plain files. Each attempt at a batch writes to its own new staging
    folder under ``state_dir``; once that write has succeeded its files are
    moved in under names carrying the batch id, and finally the batch is
    marked committed. A batch of up to ``rows_per_file`` rows is one file,
    whatever the number of partitions, so readers see all of it or nothing.

    A batch replayed after a failure resumes the moves of its completed
    staging folder, or stages afresh when no attempt completed, so no row is
    written twice and nothing is ever deleted. A replay whose rows are already
    written is still computed, because running the batch is what carries the
    stream's state and watermark forward.
    """

    def __init__(self, path: str, state_dir: str, rows_per_file: int = ROWS_PER_FILE):
        self.path = path.rstrip("/")
        self.state_dir = state_dir.rstrip("/")
        self.rows_per_file = rows_per_file

    def _completed_attempt(self, spark, batch_id: int) -> str | None:
        root = f"{self.state_dir}/staging/{batch_id}"
        for name in fs.list_dirs(spark, root):
            if fs.exists(spark, f"{root}/{name}/_SUCCESS"):
                return f"{root}/{name}"
        return None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marker = f"{self.state_dir}/committed/{batch_id}"
        if fs.exists(spark, marker):
            _compute(batch)
            return
        staging = self._completed_attempt(spark, batch_id)
        if staging is None:
            batch.persist()
            try:
                rows = batch.count()
                if not rows:
                    fs.touch(spark, marker)
                    return
                staging = f"{self.state_dir}/staging/{batch_id}/attempt-{uuid.uuid4().hex}"
                batch.coalesce(-(-rows // self.rows_per_file)).write.mode("errorifexists").parquet(staging)
            finally:
                batch.unpersist()
        else:
            _compute(batch)
        for name in fs.list_files(spark, staging, ".parquet"):
            fs.move(spark, f"{staging}/{name}", f"{self.path}/batch-{batch_id:012d}-{name}")
        fs.touch(spark, marker)


def append_to_folder(df: DataFrame, path: str, state_dir: str,
                     trigger: str | None = "30 seconds", mode: str = "append") -> StreamingQuery:
    """Append a stream's rows to an existing table folder, exactly once; in
    ``"update"`` mode these are the rows that each micro-batch changed.
    Stream checkpoint and commit markers live under ``state_dir``."""
    return (df.writeStream.outputMode(mode)
            .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
            .foreachBatch(FolderAppender(path, state_dir))
            .trigger(**trigger_options(trigger)).start())


def write_feature_stream(features: DataFrame, path: str, state_dir: str,
                         trigger: str | None = "30 seconds") -> StreamingQuery:
    """The feature job's sink: closed windows appended to the unpartitioned
    feature folder on a timer, exactly once, readable by batch jobs."""
    return append_to_folder(features, path, state_dir, trigger)
