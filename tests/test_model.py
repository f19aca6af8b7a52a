"""Delay model: parameters, in-sample fit, persistence and stream = batch."""
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roadflow.operators import model as M
from roadflow.plans import model as plans
from roadflow.streaming import runs


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def trained(spark, small, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "delay")
    training = plans.training_set(spark, small)
    fitted, predicted = plans.run_training_job(training, path)
    return fitted, predicted, path


def test_training_set_drops_incomplete_rows(spark, small):
    ts = plans.training_set(spark, small)
    assert len(ts.columns) == 9 and "road_closure_flag" not in ts.columns
    bad = ts.where(F.isnan("avg_congestion_10min") | F.col("avg_delay_10min").isNull()).count()
    assert bad == 0


def test_feature_vector_order(spark, small):
    v = plans.feature_vectors(spark, small).first()
    row = plans.training_set(spark, small).where(
        (F.col("point") == v.point) & (F.col("window_start") == v.window_start)).first()
    assert v.features == [row.avg_speed_10min, row.avg_congestion_10min, row.max_speed_10min,
                          row.min_speed_10min, float(row.traffic_events_10min)]
    assert v.label == row.avg_delay_10min


def test_model_parameters_and_fit(trained):
    fitted, predicted, _ = trained
    gbt = fitted.stages[-1]
    assert gbt.getNumTrees == 20
    assert all(t.depth <= 5 for t in gbt.trees)
    rows = predicted.collect()
    mean = sum(r.avg_delay_10min for r in rows) / len(rows)
    rmse = math.sqrt(sum((r.prediction - r.avg_delay_10min) ** 2 for r in rows) / len(rows))
    base = math.sqrt(sum((mean - r.avg_delay_10min) ** 2 for r in rows) / len(rows))
    assert rmse < base


def test_saved_model_predicts_the_same(spark, small, trained):
    fitted, predicted, path = trained
    reloaded = M.load_model(path)
    training = plans.training_set(spark, small)
    again = reloaded.transform(training).select("point", "window_start", F.col("prediction").alias("p2"))
    joined = predicted.join(again, ["point", "window_start"])
    assert joined.where(F.abs(F.col("prediction") - F.col("p2")) > 1e-9).count() == 0


def test_empty_training_set_fails_clearly(spark, small):
    empty = plans.training_set(spark, small).where(F.lit(False))
    with pytest.raises(ValueError, match="no complete feature windows"):
        M.train_delay_model(empty)


def test_equal_inputs_equal_predictions(spark, small, trained):
    fitted, _, _ = trained
    scored = M.score_features(fitted, plans.stored_features(spark, small))
    groups = scored.groupBy(*M.schemas.MODEL_INPUTS).agg(F.countDistinct(M.PREDICTION).alias("n"))
    assert groups.where(F.col("n") > 1).count() == 0


def test_prediction_stream_equals_batch(spark, small, trained):
    batch = plans.prediction_batch(spark, small, trained[2]).collect()
    stream = runs.prediction_job(spark, small, trained[2]).collect()
    assert sorted(map(tuple, batch)) == sorted(map(tuple, stream))


def test_model_from_messages_fits_every_complete_window(spark, small, scratch):
    from roadflow.plans import ingest
    predicted = plans.messages_to_model(spark, small, scratch).collect()
    windows = ingest.window_features_batch(spark, small).dropna(how="any")
    assert len(predicted) == windows.count()
    mean = sum(r.avg_delay_10min for r in predicted) / len(predicted)
    rmse = math.sqrt(sum((r.prediction - r.avg_delay_10min) ** 2 for r in predicted) / len(predicted))
    base = math.sqrt(sum((mean - r.avg_delay_10min) ** 2 for r in predicted) / len(predicted))
    assert rmse < base


def test_predictions_for_message_windows_cover_every_window(spark, small, trained):
    from roadflow.plans import ingest
    windows = ingest.window_features_batch(spark, small)
    report = plans.messages_to_predictions(spark, small, trained[2])
    assert report.count() == windows.count()
    assert report.select("location", "window_start").distinct().count() == windows.count()
    scored = M.predict_delay(M.load_model(trained[2]), windows)
    groups = scored.groupBy(*M.schemas.MODEL_INPUTS).agg(F.countDistinct(M.PREDICTION).alias("n"))
    assert groups.where(F.col("n") > 1).count() == 0


def test_held_out_error_beats_the_mean(spark, data_root):
    training = plans.training_set(spark, f"{data_root}/sf0.01")
    fit_rows, held_out = training.randomSplit([0.8, 0.2], seed=7)
    fitted = M.train_delay_model(fit_rows)
    mean = fit_rows.agg(F.avg(M.schemas.MODEL_LABEL)).first()[0]
    scored = fitted.transform(held_out)
    label = F.col(M.schemas.MODEL_LABEL)
    errors = scored.agg(F.sqrt(F.avg((F.col("prediction") - label) ** 2)).alias("model"),
                        F.sqrt(F.avg((F.lit(mean) - label) ** 2)).alias("mean")).first()
    assert errors.model < errors.mean


def test_scoring_uses_the_latest_saved_model_and_never_trains(spark, small, scratch):
    with pytest.raises(ValueError, match="run the training job"):
        plans.score_features(spark, small, scratch)
    plans.training_job(spark, small, scratch)
    first = plans.score_features(spark, small, scratch).agg(F.sum(M.PREDICTION)).first()[0]
    shifted = plans.training_set(spark, small).withColumn(M.schemas.MODEL_LABEL, F.col(M.schemas.MODEL_LABEL) + 1000)
    plans.run_training_job(shifted, scratch, max_iter=2)
    assert plans.score_features(spark, small, scratch).agg(F.sum(M.PREDICTION)).first()[0] > first


def test_evaluation_equals_a_plain_calculation(spark, data_root):
    training = plans.training_set(spark, f"{data_root}/sf0.01")
    found = M.evaluate_model(training.union(training), test_days=7, max_iter=3).first()
    rows = {tuple(row): row for row in training.collect()}.values()
    split = max(row.window_start for row in rows) - dt.timedelta(days=7)
    older = [row.avg_delay_10min for row in rows if row.window_start < split]
    fitted = M.train_delay_model(training.distinct().where(F.col("window_start") < F.lit(split)), max_iter=3)
    scored = fitted.transform(training.distinct().where(F.col("window_start") >= F.lit(split))).collect()
    errors = [row.prediction - row.avg_delay_10min for row in scored]
    labels = [row.avg_delay_10min for row in scored]
    mean, usual = sum(older) / len(older), sum(labels) / len(labels)
    assert (found.train_rows, found.test_rows) == (len(older), len(scored))
    assert math.isclose(found.rmse, math.sqrt(sum(e * e for e in errors) / len(errors)), rel_tol=1e-6)
    assert math.isclose(found.mae, sum(map(abs, errors)) / len(errors), rel_tol=1e-6)
    assert math.isclose(found.r2, 1 - sum(e * e for e in errors) / sum((x - usual) ** 2 for x in labels), rel_tol=1e-6)
    assert math.isclose(found.baseline_rmse, math.sqrt(sum((x - mean) ** 2 for x in labels) / len(labels)), rel_tol=1e-6)
    assert found.rmse < found.baseline_rmse
    with pytest.raises(ValueError, match="no complete feature windows"):
        M.evaluate_model(training.limit(0))


def test_forecasts_know_only_the_past_and_beat_the_mean(spark, data_root, scratch):
    from roadflow.operators import forecast
    from roadflow.plans import ingest
    tables = f"{data_root}/sf0.01"
    found = plans.delay_forecast(spark, tables, scratch).cache()
    windows = {(row.point, row.window_start): row.avg_delay_10min
               for row in ingest.window_features_batch(spark, tables).collect()}
    rows = found.collect()
    assert {(row.point, row.window_start) for row in rows} == windows.keys() and len(rows) == len(windows)
    for row in rows:
        actual = windows.get((row.point, row.forecast_start))
        assert row.forecast_delay_seconds is not None and not math.isnan(row.forecast_delay_seconds)
        assert actual is row.actual_delay_seconds or math.isclose(actual, row.actual_delay_seconds)
    # Later messages change no forecast.
    middle = sorted(row.forecast_start for row in rows)[len(rows) // 2]
    early = forecast.forecast_delay(M.load_model(scratch), ingest.window_features_batch(spark, tables, until=middle))
    assert ({tuple(row)[:3]: round(row[3], 6) for row in early.collect()}
            == {tuple(row)[:3]: round(row[3], 6) for row in rows if row.forecast_start <= middle})
    mean = plans.training_set(spark, tables).agg(F.avg(M.schemas.MODEL_LABEL)).first()[0]
    known = [row for row in rows if row.actual_delay_seconds is not None]
    assert (sum((row.forecast_delay_seconds - row.actual_delay_seconds) ** 2 for row in known)
            < sum((mean - row.actual_delay_seconds) ** 2 for row in known))
    with pytest.raises(ValueError, match="no successive windows"):
        forecast.train_forecast_model(plans.stored_features(spark, tables).limit(1))
