"""Message-log sources and sinks.

A topic is read either from Kafka or from a stored copy of its records with
the same six envelope columns (key, value, topic, partition, offset,
timestamp) in Parquet, for backfills and offline runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from roadflow import schemas
from roadflow.sources import fs


@dataclass(frozen=True)
class KafkaTopic:
    """A live topic: bootstrap servers and topic name.

    ``max_offsets_per_trigger`` bounds how many records one micro-batch of a
    stream takes, so a backfill from the earliest offset runs as a series of
    bounded batches (also under the run-until-caught-up trigger) instead of
    one batch holding the whole topic.
    """
    bootstrap_servers: str
    topic: str
    max_offsets_per_trigger: int | None = None


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, source, starting_offsets: str = "earliest") -> DataFrame:
    """Bounded read of a whole topic (from the earliest offset by default)."""
    if isinstance(source, KafkaTopic):
        return (spark.read.format("kafka")
                .option("kafka.bootstrap.servers", source.bootstrap_servers)
                .option("subscribe", source.topic)
                .option("startingOffsets", starting_offsets)
                .load().select(*schemas.ENVELOPE.fieldNames()))
    return spark.read.parquet(source).select(*schemas.ENVELOPE.fieldNames())


def records_between(records: DataFrame, since=None, until=None) -> DataFrame:
    """Records whose ``timestamp`` lies in ``[since, until)``; either bound may
    be left out. Bounds are timestamps or timestamp text. On a stored log the
    bound reaches the Parquet scan, so row groups outside it are not read:
    a large log can be backfilled a day at a time."""
    cond = None
    if since is not None:
        cond = F.col("timestamp") >= F.lit(since).cast("timestamp")
    if until is not None:
        upper = F.col("timestamp") < F.lit(until).cast("timestamp")
        cond = upper if cond is None else cond & upper
    return records if cond is None else records.where(cond)


def stream_parquet(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a Parquet table as a stream of new files, under a declared schema.

    ``path`` may be a folder of files or one file; a single file is followed
    through its folder with a name filter, so it arrives as one micro-batch.
    """
    reader: DataStreamReader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")


def read_message_stream(spark: SparkSession, source, starting_offsets: str = "earliest",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic as a stream. ``starting_offsets`` applies to Kafka;
    a stored log is always followed from its first file."""
    if isinstance(source, KafkaTopic):
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source.bootstrap_servers)
                  .option("subscribe", source.topic)
                  .option("startingOffsets", starting_offsets))
        if source.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(source.max_offsets_per_trigger))
        return reader.load().select(*schemas.ENVELOPE.fieldNames())
    return stream_parquet(spark, source, schemas.ENVELOPE, max_files_per_trigger)


def write_messages(messages: DataFrame, sink, topic: str | None = None) -> None:
    """Publish key/value messages: to a Kafka topic, or offline by appending
    them with their other columns, such as the record time, to a Parquet folder."""
    if isinstance(sink, KafkaTopic):
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", sink.bootstrap_servers)
         .option("topic", topic or sink.topic).save())
    else:
        messages.write.mode("append").parquet(sink)
