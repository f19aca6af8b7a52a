"""Late readings against what a window stream drops over the same micro-batches."""
import datetime as dt
import random

from pyspark.sql import functions as F

from roadflow.operators import late, windows
from roadflow.streaming.sinks import write_parquet_stream

T0 = dt.datetime(2026, 3, 2)
COLUMNS = "partition int, offset long, event_time timestamp, batch long"


def _features(df, **kw):
    rows = df.withColumns({"point": F.lit("A"), "currentSpeed": F.lit(1.0), "roadClosure": F.lit(False),
                           "delay_seconds": F.lit(0), "congestion_ratio": F.lit(1.0)})
    return windows.window_features(rows, **kw)


def test_late_readings_are_those_the_stream_drops(spark, scratch):
    rnd = random.Random(7)
    rows = [(partition, 8 * batch + n,
             T0 + dt.timedelta(minutes=6 * batch + rnd.randint(0, 5) - rnd.choice([0, 0, 0, 14, 25, 60])), batch)
            for batch in range(12) for partition in range(2) for n in range(8)]
    for batch in range(12):
        part = spark.createDataFrame([r for r in rows if r[3] == batch], COLUMNS)
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    stream = spark.readStream.schema(COLUMNS).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    write_parquet_stream(_features(stream, lateness="10 minutes"), f"{scratch}/out", f"{scratch}/state",
                         "available_now").awaitTermination()

    log = spark.createDataFrame(rows, COLUMNS)
    kept = {r.window_start: r.n for r in spark.read.parquet(f"{scratch}/out")
            .select("window_start", F.col("traffic_events_10min").alias("n")).collect()}
    total = {r.window_start: r.n for r in _features(log)
             .select("window_start", F.col("traffic_events_10min").alias("n")).collect()}
    readings = log.withColumns({"point": F.lit("A"), "currentSpeed": F.lit(1.0), "delay_seconds": F.lit(0)})
    dropped = {r.window_start: r["count"] for r in late.late_readings(readings).groupBy("window_start").count().collect()}
    assert sum(dropped.values()) > 10
    closed = [start for start in total if start <= max(kept)]
    assert {s: total[s] - kept.get(s, 0) for s in closed if total[s] > kept.get(s, 0)} == dropped


def test_batches_follow_the_latest_reading_of_a_partition(spark):
    minutes = {0: [0, 1, 5, 2, 6, 0, 9], 1: [3, 1, 4]}
    rows = [(p, n, T0 + dt.timedelta(minutes=m)) for p, times in minutes.items() for n, m in enumerate(times)]
    log = spark.createDataFrame([*rows, rows[3]], "partition int, offset long, event_time timestamp")
    for block_size in (2, 1 << 20):
        found = late.with_batch(log, 60, block_size).collect()
        start = min(r.batch for r in found)
        assert len(found) == 11
        assert {(r.partition, r.offset): r.batch - start for r in found} == {
            (p, n): max(times[:n + 1]) for p, times in minutes.items() for n in range(len(times))}
