"""Records that the validity filters leave out, with the reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.jsonfields import is_one_value
from roadflow.operators import cleaning, messages

UNREADABLE = "unreadable"
# Field: what a value must meet to pass the filters of clean ingest and of the feature path.
REQUIRED = {"currentSpeed": "currentSpeed >= 0", "freeFlowSpeed": "freeFlowSpeed > 0",
            "freeFlowTravelTime": "freeFlowTravelTime > 0", "confidence": "confidence BETWEEN 0 AND 1"}


def rejected_readings(records: DataFrame) -> DataFrame:
    """The stored records that fail a validity filter: partition, offset, timestamp, key, value
    and reasons, once for each partition and offset.

    reasons names each field whose value, or default if it is missing, fails. A payload that is
    no JSON object has the one reason 'unreadable'; its defaults always fail, so only records
    that fail are looked at again."""
    decoded = messages.decode_envelope(records, keep=("key", "value"))
    filled = cleaning.fill_observations(messages.parse_observations(decoded, keep=("json_str", "key", "value")))
    failing = F.array_compact(F.array(*(F.when(~F.expr(rule), F.lit(field)) for field, rule in REQUIRED.items())))
    readable = is_one_value(F.col("json_str")) & F.json_object_keys("json_str").isNotNull()
    return (filled.withColumn("reasons", failing).where("size(reasons) > 0")
            .withColumn("reasons", F.when(F.coalesce(readable, F.lit(False)), F.col("reasons"))
                        .otherwise(F.array(F.lit(UNREADABLE))))
            .select("partition", "offset", "timestamp", "key", "value", "reasons")
            .dropDuplicates(["partition", "offset"]))
