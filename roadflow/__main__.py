"""Command line: run one roadflow job over a folder of stored tables, or follow a live topic.

    python -m roadflow JOB --tables DIR [--out PATH] [--show N] [--checkpoint-dir DIR]
                           [--since TIME] [--until TIME] [--model PATH]
    python -m roadflow follow-JOB --topic NAME --servers HOST:PORT | --topic FOLDER
                           [--out PATH] [--state DIR] [--model PATH] [--trigger WHEN]

Batch jobs print their first rows, or write all rows as Parquet to --out.
``graph`` prints the graph size, a snapshot summary, sample edges and the
three rankings; ``inspect`` the feature table's schema and first rows. ``train``
saves the delay model in the folder --model, from which ``predict`` and
``follow-predictions`` load it.

The follow- jobs run until they are stopped, or with ``--trigger available_now``
until they have caught up. A topic is a Kafka topic, or a folder of its stored
records. ``follow-predictions`` follows the feature folder that ``follow-features`` writes.
"""

from __future__ import annotations

import argparse

from roadflow.plans import graph, history, ingest, model, responses
from roadflow.session import build_session
from roadflow.sources.features import feature_schema_report
from roadflow.sources.messages import KafkaTopic
from roadflow.streaming import jobs, runs

JOBS = {
    "observations": ingest.clean_observations,
    "features": ingest.window_features_batch,
    "late-readings": ingest.late_rows,
    "poll-features": responses.responses_to_features,
    "traffic-messages": responses.traffic_producer,
    "geometry-messages": responses.graph_producer,
    "edges": graph.graph_edges,
    "travel-times": graph.travel_times,
    "inspect": model.inspect_features,
    "train": model.training_job,
    "predict": model.prediction_batch,
    "evaluate": model.model_evaluation,
    "forecast": model.delay_forecast,
    "window-conditions": model.window_conditions,
    "episodes": history.congestion_episodes,
    "unusual-congestion": history.congestion_vs_usual,
    "clean-ingest-stream": runs.clean_ingest,
    "feature-stream": runs.feature_job,
    "prediction-stream": runs.prediction_job,
}

# Jobs that read a bounded record-time range of a log, or a model folder, when asked.
RANGED = {"observations", "features", "graph"}
MODELLED = {"train", "predict", "forecast", "prediction-stream"}


def follow(spark, args):
    """Starts a live job and returns its query."""
    source = KafkaTopic(args.servers, args.topic) if args.servers else args.topic
    if args.job == "follow-observations":
        return jobs.run_clean_ingest(spark, source, args.state, within=args.within, trigger=args.trigger, path=args.out)
    if args.job == "follow-predictions":
        return jobs.run_prediction_job(spark, args.topic, args.model, args.state, args.trigger, args.out)
    run = {"follow-features": jobs.run_feature_job, "follow-conditions": jobs.run_current_conditions}[args.job]
    return run(spark, source, args.out, args.state, trigger=args.trigger or jobs.FEATURE_TRIGGER)


FOLLOW = {"follow-observations": ["topic", "state"], "follow-features": ["topic", "out", "state"],
          "follow-conditions": ["topic", "out", "state"], "follow-predictions": ["topic", "model"]}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*JOBS, *FOLLOW, "graph"]))
    parser.add_argument("--tables", help="folder holding NAME.parquet tables")
    parser.add_argument("--out", help="write all result rows as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[*]")
    parser.add_argument("--checkpoint-dir",
                        help="shared folder for job state, used only when the session names none")
    parser.add_argument("--since", help="first record time to read, e.g. 2026-03-03 (batch log jobs)")
    parser.add_argument("--until", help="record time to stop before, e.g. 2026-03-04 (batch log jobs)")
    parser.add_argument("--model", help="folder of the saved model")
    parser.add_argument("--topic", help="live jobs: the topic's name, or a folder of stored records")
    parser.add_argument("--servers", help="live jobs: Kafka bootstrap servers")
    parser.add_argument("--state", help="live jobs: folder that lets the job go on after a stop")
    parser.add_argument("--trigger", help="live jobs: e.g. '30 seconds' or available_now")
    parser.add_argument("--within", help="follow-observations: forget messages after this time, e.g. '8 hours'")
    args = parser.parse_args(argv)
    missing = [name for name in FOLLOW.get(args.job, ["tables"]) if not getattr(args, name)]
    if missing:
        parser.error(f"{args.job} needs --{' --'.join(missing)}")
    options = {k: v for k, v in (("since", args.since), ("until", args.until)) if v}
    if options and args.job not in RANGED:
        parser.error(f"--since/--until apply to: {', '.join(sorted(RANGED))}")

    if args.model and args.job not in {*MODELLED, *FOLLOW}:
        parser.error(f"--model applies to: {', '.join(sorted(MODELLED))}")
    if args.model and args.job in MODELLED:
        options["model_path"] = args.model

    spark = build_session(f"roadflow-{args.job}", master=args.master)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir() \
            and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.job in FOLLOW:
        runs.drain(follow(spark, args))
        return
    if args.job == "inspect":
        for name, kind in feature_schema_report(model.stored_features(spark, args.tables)):
            print(f"{name}: {kind}")
    if args.job == "graph":
        report = graph.run_graph_job(spark, graph.parse_geometry_observations(spark, args.tables, **options))
        report.size.show()
        report.snapshot_summary.show(5, truncate=False)
        report.edge_sample.show(truncate=False)
        result = report.rankings
    else:
        result = JOBS[args.job](spark, args.tables, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
