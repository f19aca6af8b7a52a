"""Readings a watermarked window stream drops as late.

A stream has one watermark for all partitions of its topic: the greatest valid event time
so far minus the allowed lateness. It moves between micro-batches only. A micro-batch
drops a reading when the watermark had passed the end of the reading's window before the
batch began to plan, that is, after the last but one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LATE_COLUMNS = [
    "point", "event_time", "window_start", "window_end", "partition", "offset",
    "watermark", "behind_seconds", "currentSpeed", "delay_seconds",
]


def with_batch(readings: DataFrame, trigger_seconds: int = 30, block_size: int = 1 << 20) -> DataFrame:
    """Adds ``batch``, the number of the micro-batch that reads each of ``readings`` when a
    stream follows the log live.

    A log does not store when a record arrived. It cannot have arrived before any reading
    at a lower offset of its partition was made, so arrival is the greatest event time up
    to it. That maximum is taken within blocks of offsets, and over the blocks before."""
    rows = readings.withColumn("block", F.floor(F.col("offset") / block_size))
    blocks = rows.groupBy("partition", "block").agg(F.max("event_time").alias("latest"))
    earlier = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("partition", "block", F.max("latest").over(earlier).alias("carried"))
    so_far = Window.partitionBy("partition", "block").orderBy("offset").rangeBetween(Window.unboundedPreceding, 0)
    arrived = F.greatest(F.max("event_time").over(so_far), "carried")
    return (rows.join(carry, ["partition", "block"])
            .withColumn("batch", F.floor(F.unix_seconds(arrived) / trigger_seconds)).drop("block", "carried"))


def late_readings(readings: DataFrame, lateness: str = "10 minutes", size: str = "10 minutes") -> DataFrame:
    """Late readings among valid feature-path ``readings`` (which must carry ``partition``,
    ``offset``, ``event_time`` and ``batch``), with the watermark each met.

    Each micro-batch gives one row to the running maximum, so its size follows the time
    that the log covers and not the number of readings."""
    before = Window.orderBy("batch").rangeBetween(Window.unboundedPreceding, -2)
    marks = (readings.groupBy("batch").agg(F.max("event_time").alias("latest"))
             .select("batch", (F.max("latest").over(before) - F.expr(f"INTERVAL {lateness}")).alias("watermark")))
    window = F.window("event_time", size)
    behind = F.unix_seconds("watermark") - F.unix_seconds("event_time")
    return (readings.withColumns({"window_start": window.start, "window_end": window.end}).join(marks, "batch")
            .where("window_end <= watermark").withColumn("behind_seconds", behind).select(*LATE_COLUMNS))
