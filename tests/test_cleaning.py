"""Validity filters, dedupe and metrics on a made-up base reading changed one field
at a time (ratio 0.5, delay 60 before the change)."""
import pytest
from pyspark.sql import functions as F

from roadflow.operators import cleaning, windows
from roadflow.schemas import OBSERVATION_FIELDS

BASE = dict(message_key="A", point="A", currentSpeed=30.0, freeFlowSpeed=60.0, currentTravelTime=120,
            freeFlowTravelTime=60, confidence=0.95, roadClosure=False, frc="FRC2",
            topic="traffic_events", partition=0, offset=0)
SCHEMA = ("message_key string, point string, currentSpeed double, freeFlowSpeed double, "
          "currentTravelTime int, freeFlowTravelTime int, confidence double, roadClosure boolean, "
          "frc string, topic string, partition int, offset long")


def _filled(spark, changes):
    rows = []
    for i, ch in enumerate(changes):
        r = dict(BASE, offset=i)
        r.update(ch)
        rows.append(tuple(r[k] for k in BASE))
    df = spark.createDataFrame(rows, SCHEMA).withColumn("timestamp", F.to_timestamp(F.lit("2026-03-02 00:00:00")))
    return cleaning.fill_observations(df)


CASES = [
    # change, kept by clean ingest, kept by the feature path
    ({}, True, True),
    ({"currentSpeed": None}, True, True),
    ({"currentSpeed": -1.0}, False, True),
    ({"freeFlowSpeed": None}, False, False),
    ({"freeFlowSpeed": 0.0}, False, False),
    ({"currentTravelTime": None}, True, True),
    ({"freeFlowTravelTime": None}, True, False),
    ({"freeFlowTravelTime": 0}, True, False),
    ({"confidence": None}, True, True),
    ({"confidence": 0.0}, True, True),
    ({"confidence": 1.0}, True, True),
    ({"confidence": 1.5}, False, False),
    ({"confidence": -0.2}, False, False),
]


@pytest.mark.parametrize("change,ingest_kept,feature_kept", CASES)
def test_validity_filters(spark, change, ingest_kept, feature_kept):
    filled = _filled(spark, [change])
    assert cleaning.ingest_valid(filled).count() == int(ingest_kept)
    assert cleaning.feature_valid(filled).count() == int(feature_kept)


def test_metrics_after_filling(spark):
    rows = cleaning.with_metrics(_filled(spark, [{}, {"currentTravelTime": None}, {"freeFlowTravelTime": None},
                                                 {"freeFlowSpeed": 0.0}])).orderBy("offset").collect()
    assert [(r.congestion_ratio, r.delay_seconds) for r in rows] == [(0.5, 60), (0.5, -60), (0.5, 120), (None, 60)]


def test_dedupe_key_is_key_offset_point(spark):
    changes = [{}, {"offset": 0}, {"offset": 0, "partition": 3}, {"offset": 0, "point": " A "},
               {"offset": 0, "point": "B"}, {"offset": 5}, {"offset": 0, "message_key": None},
               {"offset": 0, "message_key": None, "currentSpeed": 1.0}]
    rows = _filled(spark, [{**c, "offset": c.get("offset", i)} for i, c in enumerate(changes)])
    # (A,0,A) x4 incl. the trimmed point and another partition; (A,0,B); (A,5,A); (null,0,A) x2
    assert cleaning.dedupe_messages(rows).count() == 4


def test_clean_observations_label_and_stamp(spark):
    out = cleaning.clean_observations(_filled(spark, [{}, {"offset": 0}, {"roadClosure": True, "offset": 1}]))
    got = sorted((r.offset, r.traffic_condition, r.processed_at is not None) for r in out.collect())
    assert got == [(0, "HEAVY", True), (1, "CLOSED", True)]


def test_clean_observations_with_the_monotone_label(spark):
    # ratios 0.0, 0.5 and 1.0: the ingest bands invert them, the per-reading bands do not
    filled = _filled(spark, [{"currentSpeed": 0.0}, {}, {"currentSpeed": 60.0}])
    ingest = cleaning.clean_observations(filled)
    monotone = cleaning.clean_observations(filled, labeler=cleaning.label_observation)
    assert [r.traffic_condition for r in ingest.orderBy("offset").collect()] == \
        ["FREE_FLOW", "HEAVY", "STAND STILL"]
    assert [r.traffic_condition for r in monotone.orderBy("offset").collect()] == \
        ["STAND STILL", "HEAVY", "FREE_FLOW"]


def test_window_features_small(spark):
    base = {"point": "A"}
    rows = []
    for i, (minute, speed, closed) in enumerate([(0, 30.0, False), (9, 60.0, True), (10, 15.0, False)]):
        rows.append((dict(base, offset=i, currentSpeed=speed, roadClosure=closed), minute))
    filled = _filled(spark, [r for r, _ in rows])
    minutes = {i: m for i, (_, m) in enumerate(rows)}
    mapping = F.create_map(*[x for k, v in minutes.items() for x in (F.lit(k), F.lit(v))])
    filled = filled.withColumn("timestamp", F.to_timestamp(F.lit("2026-03-02 00:00:00"))
                               + F.make_interval(mins=mapping[F.col("offset")]))
    out = windows.window_features(cleaning.feature_observations(filled)).orderBy("window_start").collect()
    assert len(out) == 2
    first, second = out
    assert first.traffic_events_10min == 2 and first.road_closure_flag == 1
    assert first.avg_speed_10min == 45.0 and first.max_speed_10min == 60.0 and first.min_speed_10min == 30.0
    assert first.avg_congestion_10min == pytest.approx((0.5 + 1.0) / 2)
    assert (second.window_end - second.window_start).total_seconds() == 600
    assert second.traffic_events_10min == 1 and second.road_closure_flag == 0
    assert list(first.asDict()) == ["point", "window_start", "window_end", "avg_speed_10min", "avg_delay_10min",
                                    "avg_congestion_10min", "max_speed_10min", "min_speed_10min",
                                    "traffic_events_10min", "road_closure_flag"]
    assert OBSERVATION_FIELDS[0] == "point"


def test_dedupe_and_clean_keep_one_whole_row_per_key_on_stored_rows(spark, data_root):
    from collections import Counter

    from roadflow.plans import ingest

    tables = f"{data_root}/odd"
    filled = ingest.filled_observations(spark, tables)
    cols = filled.columns
    rows = Counter(tuple(r) for r in filled.collect())
    key = [cols.index(c) for c in cleaning.DEDUPE_KEYS]

    def keys_of(rs):
        return [tuple(r[i] for i in key) for r in rs]

    kept = [tuple(r) for r in ingest.dedupe_messages(spark, tables).select(*cols).collect()]
    assert sorted(keys_of(kept), key=repr) == sorted(set(keys_of(rows)), key=repr)
    assert all(r in rows for r in kept)

    valid = {r for r in rows if r[cols.index("currentSpeed")] >= 0 and r[cols.index("freeFlowSpeed")] > 0
             and 0 <= r[cols.index("confidence")] <= 1}
    clean = [tuple(r) for r in ingest.clean_observations(spark, tables).select(*cols).collect()]
    assert sorted(keys_of(clean), key=repr) == sorted(set(keys_of(valid)), key=repr)
    assert all(r in valid for r in clean)
