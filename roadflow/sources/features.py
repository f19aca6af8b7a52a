"""The window feature table: batch and streaming reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow import schemas
from roadflow.sources.messages import stream_parquet


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of the feature table, schema taken from the files."""
    return spark.read.parquet(path)


def read_feature_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the feature folder as new files arrive, with the declared
    ten-column schema."""
    return stream_parquet(spark, path, schemas.FEATURES, max_files_per_trigger)


def feature_schema_report(features: DataFrame) -> list[tuple[str, str]]:
    """(name, type) of each stored column, for previews."""
    return [(f.name, f.dataType.simpleString()) for f in features.schema.fields]
