"""Current conditions and the chain from polls to predictions, against batch results."""
import datetime as dt
import os

from pyspark.sql import functions as F

from roadflow.operators import cleaning, model
from roadflow.plans import ingest, responses
from roadflow.plans import model as plans
from roadflow.streaming import runs


def expected_conditions(readings):
    latest = {}
    for row in readings.collect():
        order = (row.event_time, row.partition, row.offset)
        if row.point not in latest or order > latest[row.point][0]:
            latest[row.point] = order, tuple(row)[:-2]
    return sorted(row for _, row in latest.values())


def readings(spark, tables):
    return cleaning.feature_observations(ingest.filled_observations(spark, tables), keep=("partition", "offset"))


def test_current_conditions_equal_a_plain_loop(spark, data_root):
    for sample in ("sf0.001", "odd"):
        tables = f"{data_root}/{sample}"
        found = runs.current_conditions(spark, tables)
        assert found.columns == cleaning.FEATURE_OBSERVATION_COLUMNS
        assert sorted(map(tuple, found.collect())) == expected_conditions(readings(spark, tables))


def test_conditions_outlive_a_restart_and_ignore_older_readings(spark, data_root, scratch):
    records = spark.read.parquet(f"{data_root}/sf0.001/flow_messages.parquet")
    parts = [records.where(F.hash("offset") % 3 == n) for n in (0, -1, 1, -2, 2)]
    for part in parts[:3]:
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    first = runs.run_conditions_into(spark, f"{scratch}/topic", f"{scratch}/now", f"{scratch}/state",
                                     max_files_per_trigger=1).count()
    assert len(os.listdir(f"{scratch}/state/committed")) >= 3
    for part in [*parts[3:], parts[0]]:   # the last ones are repeats
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    found = runs.run_conditions_into(spark, f"{scratch}/topic", f"{scratch}/now", f"{scratch}/state",
                                     max_files_per_trigger=1)
    assert found.count() >= first > 0
    assert sorted(map(tuple, found.collect())) == expected_conditions(readings(spark, f"{data_root}/sf0.001"))


def test_producers_publish_what_they_return(spark, data_root, scratch):
    sent = responses.traffic_producer(spark, f"{data_root}/sf0.001", f"{scratch}/topic")
    assert sent.columns == ["poll_id", "key", "value"]
    stored = spark.read.parquet(f"{scratch}/topic")
    assert stored.count() == responses.normalize_responses(spark, f"{data_root}/sf0.001").count() > 0


def test_predictions_from_polls_equal_the_batch_rule(spark, data_root):
    tables = f"{data_root}/sf0.001"
    found = runs.polls_to_predictions(spark, tables)
    assert found.columns == model.REPORT_COLUMNS
    normalized = responses.responses.normalize_responses(responses._polls(spark, tables), keep=["polled_at"])
    last = cleaning.feature_observations(cleaning.fill_observations(normalized), "polled_at").agg(
        F.max("event_time")).first()[0]
    windows = responses.responses_to_features(spark, tables).where(
        F.col("window_end") <= F.lit(last - dt.timedelta(minutes=10)))
    fitted = model.train_delay_model(plans.training_set(spark, tables))
    expected = model.prediction_report(model.predict_delay(fitted, windows))

    def near(df):
        return sorted(tuple(round(value, 1) if isinstance(value, float) else value for value in row)
                      for row in df.drop("traffic_condition").collect())
    assert len(near(expected)) > 20
    differing = set(near(found)) ^ set(near(expected))
    assert len(differing) <= 0.02 * len(near(expected)) and found.count() == expected.count()
