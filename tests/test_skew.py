"""A hot location holding a third of all readings (made-up data): the results
stay whole, and the plans combine map-side and shuffle on keys finer than the
location, so the hot location is never gathered into one task."""
import datetime as dt
import re

from pyspark.sql import functions as F

from roadflow.operators import cleaning, graph, windows

SCHEMA = ("message_key string, point string, currentSpeed double, freeFlowSpeed double, "
          "currentTravelTime int, freeFlowTravelTime int, confidence double, roadClosure boolean, "
          "frc string, topic string, partition int, offset long, timestamp timestamp")
START = dt.datetime(2026, 3, 2)


def _readings(spark):
    rows = []
    for i in range(3000):
        point = "HOT" if i % 3 == 0 else f"P{i % 50}"
        rows.append((point, point, 30.0 + i % 7, 60.0, 120, 60, 0.9, False, "FRC2", "traffic_events",
                     i % 4, i, START + dt.timedelta(seconds=7 * i)))
    return spark.createDataFrame(rows, SCHEMA)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _exchange_keys(plan):
    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)


def test_window_features_combine_before_shuffling_on_location_and_window(spark):
    per_reading = cleaning.feature_observations(cleaning.fill_observations(_readings(spark)))
    out = windows.window_features(per_reading)
    plan = _plan(out)
    assert "partial_count" in plan and "partial_avg" in plan
    keys = _exchange_keys(plan)
    assert keys and all("point" in k and "window" in k for k in keys)
    hot = out.where(F.col("point") == "HOT")
    assert hot.agg(F.sum("traffic_events_10min")).first()[0] == 1000
    assert hot.count() == len({(7 * i) // 600 for i in range(0, 3000, 3)})


def test_batch_dedupe_limits_each_key_before_the_shuffle(spark):
    readings = cleaning.fill_observations(_readings(spark))
    doubled = readings.unionByName(readings)
    out = cleaning.dedupe_messages(doubled)
    plan = _plan(out)
    before_exchange = plan.split("Exchange hashpartitioning")[1]
    assert "WindowGroupLimit" in before_exchange
    assert out.count() == 3000 and out.where(F.col("point") == "HOT").count() == 1000


def test_snapshot_dedupe_combines_before_the_shuffle(spark):
    polyline = F.array(F.struct(F.lit(1.0).alias("latitude"), F.lit(2.0).alias("longitude")),
                       F.struct(F.lit(1.5).alias("latitude"), F.lit(2.5).alias("longitude")))
    snaps = (_readings(spark).select("point", "currentSpeed", "freeFlowSpeed", "currentTravelTime",
                                     "freeFlowTravelTime", "confidence", "roadClosure", "frc",
                                     "partition", "offset")
             .withColumn("coordinates", polyline))
    out = graph.graph_snapshots(snaps)
    plan = _plan(out)
    assert "partial_min_by" in plan
    # the hot location repeats 7 distinct readings; each keeps its lowest (partition, offset)
    hot = out.where(F.col("point") == "HOT").collect()
    assert len(hot) == 7
    for r in hot:
        same = [i for i in range(0, 3000, 3) if 30.0 + i % 7 == r.currentSpeed]
        assert (r.partition, r.offset) == min((i % 4, i) for i in same)
