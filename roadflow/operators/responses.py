"""Normalize raw flow-API responses into observation records.

A successful poll (HTTP 200 whose body parses as JSON) becomes one record.
Fields are read from the body's ``flowSegmentData`` object with strict JSON
types; a field that is absent, null or of another JSON type gets the
producer default (0.0, 0, false or 'UNKNOWN'). The body is parsed once into
a VARIANT and every field is read from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow import schemas
from roadflow.functions import jsonfields as J

SEGMENT = "$.flowSegmentData"
UNKNOWN = "UNKNOWN"


def _defaults(v) -> list:
    return [
        F.coalesce(J.json_double(v, f"{SEGMENT}.currentSpeed"), F.lit(0.0)).alias("currentSpeed"),
        F.coalesce(J.json_double(v, f"{SEGMENT}.freeFlowSpeed"), F.lit(0.0)).alias("freeFlowSpeed"),
        F.coalesce(J.json_int(v, f"{SEGMENT}.currentTravelTime"), F.lit(0)).alias("currentTravelTime"),
        F.coalesce(J.json_int(v, f"{SEGMENT}.freeFlowTravelTime"), F.lit(0)).alias("freeFlowTravelTime"),
        F.coalesce(J.json_double(v, f"{SEGMENT}.confidence"), F.lit(0.0)).alias("confidence"),
        F.coalesce(J.json_boolean(v, f"{SEGMENT}.roadClosure"), F.lit(False)).alias("roadClosure"),
        F.coalesce(J.json_string(v, f"{SEGMENT}.frc"), F.lit(UNKNOWN)).alias("frc"),
    ]


def _parsed_successes(responses: DataFrame, strict: bool = False) -> DataFrame:
    ok = responses.where(F.col("status") == 200)
    # The generator keeps one parse per body: a filter on the parsed value
    # cannot be pushed below it, which would otherwise copy the parse.
    # Lenient parsing drops a 200 body that is not JSON; strict parsing fails
    # the job on it, as a producer that stops on a bad response would.
    parse = F.parse_json if strict else F.try_parse_json
    if not strict:
        ok = ok.where(J.is_one_value(F.col("body")))
    parsed = F.inline(F.array(F.struct(parse(F.col("body")).alias("_v"))))
    return ok.select(*[c for c in responses.columns if c != "body"], parsed).where(F.col("_v").isNotNull())


def normalize_responses(responses: DataFrame, keep: list[str] | None = None,
                        strict: bool = False) -> DataFrame:
    """Observation records from successful polls; ``point`` is the polled
    location as stored (untrimmed). Client retries stay separate records.
    A 200 body that is not JSON, or repeats a key in an object, is dropped, or
    fails the job when ``strict``."""
    keep = ["poll_id"] if keep is None else keep
    v = F.col("_v")
    return _parsed_successes(responses, strict).select(*keep, "point", *_defaults(v))


def normalize_geometry_responses(responses: DataFrame, keep: list[str] | None = None,
                                 strict: bool = False) -> DataFrame:
    """As :func:`normalize_responses`, plus the segment polyline from
    ``flowSegmentData.coordinates.coordinate`` in its given order; an empty
    list when that path is absent."""
    keep = ["poll_id"] if keep is None else keep
    v = F.col("_v")
    coords = F.try_variant_get(v, f"{SEGMENT}.coordinates.coordinate", schemas.POLYLINE.simpleString())
    empty = F.array().cast(schemas.POLYLINE)
    return _parsed_successes(responses, strict).select(
        *keep, "point", *_defaults(v), F.coalesce(coords, empty).alias("coordinates"))
