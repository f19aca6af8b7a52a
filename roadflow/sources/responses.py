"""The raw flow-API poll log (poll_id, point, polled_at, status, body)."""

from pyspark.sql import DataFrame, SparkSession

from roadflow import schemas


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """The stored poll log."""
    return spark.read.parquet(path).select(*schemas.RESPONSES.fieldNames())
