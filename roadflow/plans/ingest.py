"""Batch plans over the stored traffic topic (``flow_messages``).

Each function takes a session and the folder holding the stored tables and
returns a lazy DataFrame over the whole topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import cleaning, late, messages, rejects, windows
from roadflow.session import ensure_checkpoint_dir, fresh_dir
from roadflow.sources.messages import read_messages, records_between, table_path

TRAFFIC_TOPIC = "flow_messages"


def traffic_records(spark: SparkSession, tables_dir: str, since=None, until=None) -> DataFrame:
    """Stored traffic-topic records, all of them unless ``since`` / ``until``
    bound the record time to ``[since, until)`` (pushed to the scan). The
    plans below take the same optional bounds; for window features, bounds on
    window boundaries (multiples of 10 minutes) give complete windows."""
    return records_between(read_messages(spark, table_path(tables_dir, TRAFFIC_TOPIC)), since, until)


def decode_envelope(spark: SparkSession, tables_dir: str, since=None, until=None) -> DataFrame:
    """Every stored record with its key and value decoded as UTF-8 text."""
    return messages.decode_envelope(traffic_records(spark, tables_dir, since, until))


def parse_observations(spark: SparkSession, tables_dir: str, since=None, until=None) -> DataFrame:
    """Every stored record's payload parsed into the eight observation fields."""
    return messages.parse_observations(decode_envelope(spark, tables_dir, since, until))


def filled_observations(spark: SparkSession, tables_dir: str, since=None, until=None) -> DataFrame:
    """Parsed observations with text normalized and defaults filled."""
    return cleaning.fill_observations(parse_observations(spark, tables_dir, since, until))


def observation_metrics(spark: SparkSession, tables_dir: str, since=None, until=None) -> DataFrame:
    """Filled observations with congestion ratio and delay, unfiltered."""
    return cleaning.with_metrics(filled_observations(spark, tables_dir, since, until))


def dedupe_messages(spark: SparkSession, tables_dir: str, since=None, until=None) -> DataFrame:
    """One filled observation per (message_key, offset, point)."""
    return cleaning.dedupe_messages(filled_observations(spark, tables_dir, since, until))


def clean_observations(spark: SparkSession, tables_dir: str, since=None, until=None) -> DataFrame:
    """Batch form of the clean-ingest stream: validity filter, dedupe, ratio,
    delay, ingest label and processing time."""
    return cleaning.clean_observations(filled_observations(spark, tables_dir, since, until))


def feature_observations(spark: SparkSession, tables_dir: str, since=None, until=None) -> DataFrame:
    """Per-reading rows of the feature path, before windowing."""
    return cleaning.feature_observations(filled_observations(spark, tables_dir, since, until))


def window_features_batch(spark: SparkSession, tables_dir: str, since=None, until=None) -> DataFrame:
    """Backfill: 10-minute window features per location over the whole topic,
    every reading counted (late ones included)."""
    return windows.window_features(feature_observations(spark, tables_dir, since, until))


def late_rows(spark: SparkSession, tables_dir: str, lateness: str = "10 minutes") -> DataFrame:
    """Valid traffic readings the feature stream drops as late when it follows the topic,
    with the watermark each met and how far behind it was (count them with ``.count()``).
    Always over the whole log: lateness depends on every earlier reading."""
    filled = filled_observations(spark, tables_dir)
    readings = cleaning.with_metrics(cleaning.feature_valid(cleaning.assign_event_time(filled)))
    # Several steps read these columns; the checkpoint lets them share one parse of the log.
    ensure_checkpoint_dir(spark)
    readings = readings.select("point", "event_time", "partition", "offset", "currentSpeed", "delay_seconds").checkpoint()
    return late.late_readings(late.with_batch(readings), lateness=lateness)


def rejected_readings(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Writes the records that the validity filters leave out to a quarantine folder, by
    default a new one, with the reasons, and returns what was written."""
    folder = folder or fresh_dir(spark, "quarantine")
    rejects.rejected_readings(traffic_records(spark, tables_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


# ---- SQL statements of the results (DuckDB, tables as views), for tests ----
# They state what the queries above return, for tests; JSON fields are read
# with the same strict typing as the parser (wrong JSON type -> NULL).

DECODED_RECORDS = """
SELECT decode(key) AS message_key, decode(value) AS json_str,
       topic, "partition", "offset", "timestamp"
FROM flow_messages
"""

_TYPED_FIELDS = """
  CASE WHEN json_type(j, '$.point') = 'VARCHAR' THEN json_extract_string(j, '$.point') END AS point,
  CASE WHEN json_type(j, '$.currentSpeed') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(json_extract(j, '$.currentSpeed') AS DOUBLE) END AS currentSpeed,
  CASE WHEN json_type(j, '$.freeFlowSpeed') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(json_extract(j, '$.freeFlowSpeed') AS DOUBLE) END AS freeFlowSpeed,
  CASE WHEN json_type(j, '$.currentTravelTime') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract(j, '$.currentTravelTime') AS INTEGER) END AS currentTravelTime,
  CASE WHEN json_type(j, '$.freeFlowTravelTime') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract(j, '$.freeFlowTravelTime') AS INTEGER) END AS freeFlowTravelTime,
  CASE WHEN json_type(j, '$.confidence') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(json_extract(j, '$.confidence') AS DOUBLE) END AS confidence,
  CASE WHEN json_type(j, '$.roadClosure') = 'BOOLEAN'
       THEN CAST(json_extract(j, '$.roadClosure') AS BOOLEAN) END AS roadClosure,
  CASE WHEN json_type(j, '$.frc') = 'VARCHAR' THEN json_extract_string(j, '$.frc') END AS frc"""

PARSED_OBSERVATIONS = f"""
WITH d AS (
  SELECT decode(key) AS message_key, topic, "partition", "offset", "timestamp",
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN CAST(decode(value) AS JSON) END AS j
  FROM flow_messages)
SELECT message_key, {_TYPED_FIELDS},
       topic, "partition", "offset", "timestamp"
FROM d
"""

FILLED_OBSERVATIONS = f"""
WITH p AS ({PARSED_OBSERVATIONS})
SELECT message_key,
       coalesce(trim(point, ' '), 'UNKNOWN') AS point,
       CASE WHEN currentSpeed IS NULL OR NOT (isfinite(currentSpeed) OR isinf(currentSpeed)) THEN 0.0 ELSE currentSpeed END AS currentSpeed,
       CASE WHEN freeFlowSpeed IS NULL OR NOT (isfinite(freeFlowSpeed) OR isinf(freeFlowSpeed)) THEN 0.0 ELSE freeFlowSpeed END AS freeFlowSpeed,
       coalesce(currentTravelTime, 0) AS currentTravelTime,
       coalesce(freeFlowTravelTime, 0) AS freeFlowTravelTime,
       CASE WHEN confidence IS NULL OR NOT (isfinite(confidence) OR isinf(confidence)) THEN 0.0 ELSE confidence END AS confidence,
       coalesce(roadClosure, false) AS roadClosure,
       coalesce(upper(trim(frc, ' ')), 'UNKNOWN') AS frc,
       topic, "partition", "offset", "timestamp"
FROM p
"""

OBSERVATION_METRICS = f"""
WITH f AS ({FILLED_OBSERVATIONS})
SELECT *, CASE WHEN freeFlowSpeed = 0 THEN NULL ELSE currentSpeed / freeFlowSpeed END AS congestion_ratio,
       CAST(currentTravelTime - freeFlowTravelTime AS INTEGER) AS delay_seconds
FROM f
"""

FEATURE_OBSERVATIONS = f"""
WITH f AS ({FILLED_OBSERVATIONS}),
v AS (
  SELECT point, currentSpeed, freeFlowSpeed, currentTravelTime, freeFlowTravelTime, confidence,
         roadClosure, frc, "timestamp" AS event_time,
         currentSpeed / freeFlowSpeed AS congestion_ratio,
         CAST(currentTravelTime - freeFlowTravelTime AS INTEGER) AS delay_seconds
  FROM f
  WHERE freeFlowSpeed > 0 AND freeFlowTravelTime > 0 AND confidence BETWEEN 0 AND 1)
SELECT *, CASE WHEN roadClosure THEN 'CLOSED'
               WHEN congestion_ratio < 0.3 THEN 'STAND STILL'
               WHEN congestion_ratio < 0.6 THEN 'HEAVY'
               WHEN congestion_ratio < 0.9 THEN 'MODERATE'
               ELSE 'FREE_FLOW' END AS traffic_condition
FROM v
"""

WINDOW_FEATURES = f"""
WITH o AS ({FEATURE_OBSERVATIONS}),
w AS (SELECT *, to_timestamp((epoch_us(event_time) // 600000000) * 600) AS window_start FROM o)
SELECT point, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       avg(currentSpeed) AS avg_speed_10min, avg(delay_seconds) AS avg_delay_10min,
       avg(congestion_ratio) AS avg_congestion_10min, max(currentSpeed) AS max_speed_10min,
       min(currentSpeed) AS min_speed_10min, count(*) AS traffic_events_10min,
       max(CAST(roadClosure AS INTEGER)) AS road_closure_flag
FROM w GROUP BY point, window_start
"""

REJECTED_READINGS = f"""
WITH f AS (SELECT DISTINCT ON ("partition", "offset") * FROM ({FILLED_OBSERVATIONS}) x),
m AS (SELECT DISTINCT ON ("partition", "offset") * FROM flow_messages),
r AS (
  SELECT m."partition", m."offset", m."timestamp", m.key, m.value,
         CASE WHEN json_valid(decode(m.value)) THEN json_type(decode(m.value)) = 'OBJECT' ELSE false END AS readable,
         list_filter([CASE WHEN NOT currentSpeed >= 0 THEN 'currentSpeed' END,
                      CASE WHEN NOT freeFlowSpeed > 0 THEN 'freeFlowSpeed' END,
                      CASE WHEN NOT freeFlowTravelTime > 0 THEN 'freeFlowTravelTime' END,
                      CASE WHEN NOT confidence BETWEEN 0 AND 1 THEN 'confidence' END], lambda x: x IS NOT NULL) AS failing
  FROM f JOIN m USING ("partition", "offset"))
SELECT "partition", "offset", "timestamp", key, value,
       CASE WHEN readable THEN failing ELSE ['unreadable'] END AS reasons
FROM r WHERE len(failing) > 0
"""
