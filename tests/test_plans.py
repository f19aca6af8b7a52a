"""Plan shapes that matter at scale, and batch = stream equalities."""
from roadflow.plans import ingest, responses
from roadflow.streaming import runs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_payload_parsed_once_and_scan_pruned(spark, data_root):
    plan = _plan(ingest.window_features_batch(spark, f"{data_root}/sf0.001"))
    assert plan.count("from_json") == 1
    read_schema = plan.split("ReadSchema: ")[1].split()[0].rstrip(",")
    assert read_schema == "struct<value:binary,timestamp:timestamp>"


def test_response_body_parsed_once(spark, data_root):
    plan = _plan(responses.normalize_geometry_responses(spark, f"{data_root}/sf0.001"))
    assert plan.count("parseJson") == 1


def test_no_python_udfs_anywhere(spark, data_root):
    tables = f"{data_root}/sf0.001"
    for df in [ingest.window_features_batch(spark, tables), ingest.late_rows(spark, tables),
               responses.responses_to_graph_edges(spark, tables)]:
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_batch_clean_ingest_equals_stream(spark, data_root):
    tables = f"{data_root}/odd"
    cols = [c for c in ingest.clean_observations(spark, tables).columns if c != "processed_at"]
    batch = ingest.clean_observations(spark, tables).select(*cols)
    stream = runs.clean_ingest(spark, tables).select(*cols)
    key = ["message_key", "offset", "point"]
    assert batch.count() == stream.count()
    assert batch.select(*key).exceptAll(stream.select(*key)).count() == 0


def test_time_bounds_reach_the_scan_and_give_the_same_windows(spark, data_root):
    import datetime as dt

    from pyspark.sql import functions as F

    tables = f"{data_root}/sf0.001"
    since, until = dt.datetime(2026, 3, 3), dt.datetime(2026, 3, 4)
    bounded = ingest.window_features_batch(spark, tables, since=since, until=until)
    scan = _plan(bounded).split("FileScan parquet")[1].split("\n")[0]
    assert "PushedFilters" in scan and "GreaterThanOrEqual(timestamp" in scan and "LessThan(timestamp" in scan
    whole = ingest.window_features_batch(spark, tables).where(
        (F.col("window_start") >= F.lit(since)) & (F.col("window_end") <= F.lit(until)))
    assert bounded.count() == whole.count() > 0
    assert bounded.exceptAll(whole).count() == 0 and whole.exceptAll(bounded).count() == 0


def test_geometry_time_bounds_keep_only_records_in_range(spark, data_root):
    import datetime as dt

    from pyspark.sql import functions as F

    from roadflow.plans import graph

    tables = f"{data_root}/sf0.001"
    since = dt.datetime(2026, 3, 3)
    bounded = graph.parse_geometry_observations(spark, tables, since=since)
    assert "GreaterThanOrEqual(timestamp" in _plan(bounded)
    stored = spark.read.parquet(f"{tables}/graph_messages.parquet")
    assert bounded.count() == stored.where(F.col("timestamp") >= F.lit(since)).count() > 0
