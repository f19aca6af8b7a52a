"""Decode, parse and encode message-log records.

The traffic topic stores one JSON observation per record; the geometry topic
adds the segment's polyline. Records may be repeated, malformed, truncated,
empty or null: decoding never drops a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow import schemas
from roadflow.functions.jsonfields import is_one_value


def _utf8(col: Column) -> Column:
    """Binary -> text, with any invalid UTF-8 byte replaced by U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def decode_envelope(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Key and value bytes as text (``message_key``, ``json_str``), keeping the
    envelope columns and those ``keep`` names. Null stays null; empty bytes give ''."""
    return records.select(
        _utf8(F.col("key")).alias("message_key"),
        _utf8(F.col("value")).alias("json_str"),
        *schemas.ENVELOPE_COLUMNS, *keep)


def _strict_schema(payload_schema: T.StructType) -> T.StructType:
    """The payload schema with text fields read as VARIANT, so their JSON type
    can be checked: Spark's JSON reader would otherwise render a number or an
    object given for a text field as text."""
    return T.StructType([T.StructField(f.name, T.VariantType() if f.dataType == T.StringType() else f.dataType)
                         for f in payload_schema.fields])


def _flatten_payload(df: DataFrame, keep: list[str], payload_schema: T.StructType) -> DataFrame:
    # inline(array(from_json(...))) yields exactly one row per record (all
    # nulls when the payload does not parse) and keeps a single parse in the
    # plan: later filters on payload fields cannot be pushed below the
    # generator, which would otherwise copy the JSON parse into each filter.
    # Non-numeric number text ("NaN", "Infinity") is not accepted as a number.
    parsed = F.from_json(F.when(is_one_value(F.col("json_str")), F.col("json_str")), _strict_schema(payload_schema),
                         {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"})
    flat = df.select(*keep, F.inline(F.array(parsed)))
    text_fields = {f.name: F.when(F.schema_of_variant(F.col(f.name)) == "STRING",
                                  F.col(f.name).cast("string"))
                   for f in payload_schema.fields if f.dataType == T.StringType()}
    return flat.withColumns(text_fields)


def parse_observations(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply the eight-field observation schema to ``json_str``.

    A field is null when absent, JSON null or of the wrong JSON type (an int
    field takes integer literals only; a boolean only true/false; a text field
    only a JSON string; quoted numbers, "NaN" included, stay null). A null, empty, malformed or non-object payload gives
    all eight fields null. Strings are kept exactly as written.
    Output: message_key, the eight fields, topic, partition, offset, timestamp and
    the columns ``keep`` names.
    """
    flat = _flatten_payload(decoded, ["message_key", *schemas.ENVELOPE_COLUMNS, *keep],
                            schemas.OBSERVATION)
    return flat.select("message_key", *schemas.OBSERVATION_FIELDS, *schemas.ENVELOPE_COLUMNS, *keep)


def parse_geometry_observations(decoded: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """The eight observation fields plus ``coordinates`` (array of
    latitude/longitude structs, order and repeats kept), with partition and
    offset identifying each record, or the envelope columns ``keep`` names."""
    flat = _flatten_payload(decoded, list(keep), schemas.GEOMETRY_OBSERVATION)
    return flat.select(*schemas.OBSERVATION_FIELDS, "coordinates", *keep)


def encode_messages(observations: DataFrame, with_coordinates: bool = False,
                    keep: list[str] | None = None) -> DataFrame:
    """Key/value message columns: key = point bytes; value = compact JSON of the
    eight observation fields in schema order (plus ``coordinates`` when asked)."""
    fields = list(schemas.OBSERVATION_FIELDS) + (["coordinates"] if with_coordinates else [])
    value = F.to_json(F.struct(*[F.col(c) for c in fields]))
    return observations.select(
        *(keep or []),
        F.encode(F.col("point"), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"))
