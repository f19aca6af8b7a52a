"""Streaming jobs over file-backed topics of made-up readings: watermark,
restart and appends."""
import datetime as dt
import json
from pathlib import Path

from pyspark.sql import functions as F

from roadflow.schemas import ENVELOPE
from roadflow.sources import fs
from roadflow.streaming import jobs
from roadflow.streaming.runs import drain
from roadflow.streaming.sinks import AVAILABLE_NOW, write_parquet_stream

MIDNIGHT = dt.datetime(2026, 3, 2, 0, 0, 0)


def _write_batch(spark, folder, name, minutes, offset0, point="A", partition=0, dup_offsets=()):
    rows = []
    for i, m in enumerate(minutes):
        payload = {"point": point, "currentSpeed": 30.0, "freeFlowSpeed": 60.0, "currentTravelTime": 120,
                   "freeFlowTravelTime": 60, "confidence": 1.0, "roadClosure": False, "frc": "FRC2"}
        rows.append((point.encode(), json.dumps(payload).encode(), "traffic_events", partition, offset0 + i,
                     MIDNIGHT + dt.timedelta(minutes=m)))
    for o in dup_offsets:
        rows.append(rows[o - offset0])
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)


def _windows(spark, path):
    if not fs.list_files(spark, path, ".parquet"):
        return set()
    return {(int((r.window_start - MIDNIGHT).total_seconds() // 60), r.traffic_events_10min)
            for r in spark.read.parquet(path).collect()}


def test_watermark_steps_and_restart(spark, scratch):
    """Each step adds one file and runs until caught up on the same checkpoint."""
    src, out, state = f"{scratch}/src", f"{scratch}/features", f"{scratch}/state"
    fs.mkdirs(spark, out)
    steps = [
        ([0, 9, 10], set()),
        ([20], {(0, 2)}),
        ([5, 12, 25], {(0, 2)}),
        ([15, 45], {(0, 2), (10, 3), (20, 2)}),
    ]
    offset = 0
    for n, (minutes, expected) in enumerate(steps):
        _write_batch(spark, src, f"step={n}", minutes, offset)
        offset += len(minutes)
        drain(jobs.run_feature_job(spark, src, out, state, trigger=AVAILABLE_NOW, max_files_per_trigger=1))
        assert _windows(spark, out) == expected, n
    # Restart on the same checkpoint with no new data: nothing is written twice.
    drain(jobs.run_feature_job(spark, src, out, state, trigger=AVAILABLE_NOW))
    assert spark.read.parquet(out).count() == 3


def test_append_keeps_existing_files_visible(spark, scratch):
    src, out, state = f"{scratch}/src", f"{scratch}/features", f"{scratch}/state"
    existing = spark.createDataFrame([("Z", MIDNIGHT, MIDNIGHT, 1.0, 1.0, 1.0, 1.0, 1.0, 1, 0)],
                                     "point string, window_start timestamp, window_end timestamp, "
                                     "avg_speed_10min double, avg_delay_10min double, avg_congestion_10min double, "
                                     "max_speed_10min double, min_speed_10min double, traffic_events_10min long, "
                                     "road_closure_flag int")
    existing.coalesce(1).write.parquet(out)
    _write_batch(spark, src, "b0", [0, 3, 30], 0)
    drain(jobs.run_feature_job(spark, src, out, state, trigger=AVAILABLE_NOW))
    drain(jobs.run_feature_job(spark, src, out, state, trigger=AVAILABLE_NOW))
    rows = spark.read.parquet(out).collect()
    assert sorted((r.point, r.traffic_events_10min) for r in rows) == [("A", 2), ("Z", 1)]
    assert [f.dataType.simpleString() for f in spark.read.parquet(out).schema.fields] == \
        [f.dataType.simpleString() for f in existing.schema.fields]


def test_clean_ingest_restart_emits_each_row_once(spark, scratch):
    src, out, chk = f"{scratch}/src", f"{scratch}/out", f"{scratch}/chk"
    _write_batch(spark, src, "b0", [0, 1, 2], 0, dup_offsets=(0,))
    q = write_parquet_stream(jobs.clean_ingest_stream(spark, src), out, chk, AVAILABLE_NOW)
    drain(q)
    # Redelivery of offset 1 in a later file, plus one new record.
    _write_batch(spark, src, "b1", [1, 4], 1)
    drain(write_parquet_stream(jobs.clean_ingest_stream(spark, src), out, chk, AVAILABLE_NOW))
    offsets = sorted(r.offset for r in spark.read.parquet(out).collect())
    assert offsets == [0, 1, 2]
    assert _count_distinct(spark, out) == 3


def _count_distinct(spark, path):
    return spark.read.parquet(path).select("message_key", "offset", "point").distinct().count()


def test_raw_ingest_keeps_everything(spark, scratch):
    src, out, chk = f"{scratch}/src", f"{scratch}/out", f"{scratch}/chk"
    _write_batch(spark, src, "b0", [0, 1], 0, dup_offsets=(0,))
    drain(write_parquet_stream(jobs.raw_ingest_stream(spark, src), out, chk, AVAILABLE_NOW))
    assert spark.read.parquet(out).count() == 3


def test_bounded_dedupe_drops_repeats_within_bound(spark, scratch):
    src, out, chk = f"{scratch}/src", f"{scratch}/out", f"{scratch}/chk"
    _write_batch(spark, src, "b0", [0, 1, 2], 0, dup_offsets=(0, 1))
    stream = jobs.clean_ingest_stream(spark, src, within="10 minutes")
    drain(write_parquet_stream(stream, out, chk, AVAILABLE_NOW))
    assert spark.read.parquet(out).groupBy("offset").count().where(F.col("count") > 1).count() == 0
    assert spark.read.parquet(out).count() == 3


def test_clean_ingest_appends_to_a_folder(spark, scratch):
    src = f"{scratch}/src"
    _write_batch(spark, src, "b0", [0, 1], 0, dup_offsets=(0,))
    drain(jobs.run_clean_ingest(spark, src, f"{scratch}/chk", within="8 hours", trigger=AVAILABLE_NOW, path=f"{scratch}/out"))
    assert spark.read.parquet(f"{scratch}/out").count() == 2


def test_feature_job_restarts_after_a_crash_before_the_commit(spark, scratch):
    src, out, state = f"{scratch}/src", f"{scratch}/features", f"{scratch}/state"
    fs.mkdirs(spark, out)
    for n, minutes in enumerate([[0, 12], [45]]):
        _write_batch(spark, src, f"step={n}", minutes, 10 * n)
        drain(jobs.run_feature_job(spark, src, out, state, trigger=AVAILABLE_NOW))
    # As after a crash: the rows are written but the last batch is not committed.
    commits = Path(state, "checkpoint/commits")
    last = max((f for f in commits.iterdir() if f.name.isdigit()), key=lambda f: int(f.name))
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)
    drain(jobs.run_feature_job(spark, src, out, state, trigger=AVAILABLE_NOW))
    assert _windows(spark, out) == {(0, 1), (10, 1)}
    _write_batch(spark, src, "step=2", [90], 20)
    drain(jobs.run_feature_job(spark, src, out, state, trigger=AVAILABLE_NOW))
    assert _windows(spark, out) == {(0, 1), (10, 1), (40, 1)}
    assert spark.read.parquet(out).count() == 3
