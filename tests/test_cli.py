"""The command-line entry writes a job's whole result where it is told to."""
import pytest

from roadflow.__main__ import main
from roadflow.plans import ingest, model


def test_cli_writes_the_job_result(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    out = f"{scratch}/conditions"
    main(["window-conditions", "--tables", tables, "--out", out])
    written = spark.read.parquet(out)
    expected = model.window_conditions(spark, tables)
    assert written.columns == expected.columns
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0


def test_cli_passes_a_time_range(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    out = f"{scratch}/features"
    main(["features", "--tables", tables, "--out", out, "--since", "2026-03-03", "--until", "2026-03-04"])
    expected = ingest.window_features_batch(spark, tables, since="2026-03-03", until="2026-03-04")
    written = spark.read.parquet(out)
    assert written.count() == expected.count() > 0
    with pytest.raises(SystemExit):
        main(["train", "--tables", tables, "--since", "2026-03-03"])


def test_cli_reports_the_stored_schema(data_root, capsys):
    main(["inspect", "--tables", f"{data_root}/sf0.001", "--show", "2"])
    printed = capsys.readouterr().out
    assert "avg_delay_10min: double" in printed and "window_start: timestamp" in printed


def test_cli_trains_and_follows_a_topic_into_predictions(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    main(["train", "--tables", tables, "--model", f"{scratch}/model", "--out", f"{scratch}/fit"])
    for job, source, out in (("follow-observations", f"{tables}/flow_messages.parquet", "clean"),
                             ("follow-features", f"{tables}/flow_messages.parquet", "features"),
                             ("follow-conditions", f"{tables}/flow_messages.parquet", "now"),
                             ("follow-predictions", f"{scratch}/features", "report")):
        more = ["--model", f"{scratch}/model"] if job == "follow-predictions" else []
        main([job, "--topic", source, "--out", f"{scratch}/{out}", "--state", f"{scratch}/{out}-state",
              "--trigger", "available_now", *more])
        assert spark.read.parquet(f"{scratch}/{out}").count() > 0
    assert (spark.read.parquet(f"{scratch}/report").count() == spark.read.parquet(f"{scratch}/features").count())
    with pytest.raises(SystemExit):
        main(["follow-features", "--topic", tables])
