"""Run one job and print its result as a line of JSON. Exit with status 1 on failure."""

import inspect
import json
import logging
import time
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from revisit import schedule
from revisit.jobs import backfill, model_release, retrain
from revisit.jobs.current_scores import merge_days
from revisit.jobs.daily_scoring import Scorer, score_day
from revisit.jobs.feature_load import load_features
from revisit.jobs.late_rows import repair_late_days
from revisit.jobs.retention import RetentionPolicy, list_expired_folders
from revisit.jobs.rollback import roll_back
from revisit.jobs.steps import StepFailed, log, step
from revisit.models.linear import LOGISTIC
from revisit.models.logistic import MAX_ITERATIONS, Penalty
from revisit.operators.sampling import SAMPLE_RATE
from revisit.plans.registry import QUERIES
from revisit.sources import scratch
from revisit.sources.locations import file_format
from revisit.sources.outputs import OUTPUTS, Outputs
from revisit.sources.warehouse import TABLES, Warehouse
from revisit.streaming.arrivals import count_arrivals
from revisit.streaming.propensity import follow_users
from revisit.streaming.runner import FeatureStream
from revisit.streaming.scoring import append_scores, publish_deciles

_STREAM_JOBS = {
    "scores": append_scores,
    "deciles": publish_deciles,
    "users": follow_users,
    "arrivals": count_arrivals,
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"revisit {options.job}").getOrCreate()
    warehouse = Warehouse(spark, options.warehouse, dict(options.location))
    outputs = Outputs(spark, options.outputs, dict(options.location))

    start_time = time.monotonic()
    report = {"job": options.job, "status": "completed"}
    try:
        with step(f"run {options.job}"):
            report |= options.run(warehouse, outputs, options)
    except StepFailed as exc:
        log.exception("%s failed", options.job)
        report |= {"status": "failed", "step": exc.step, "error": str(exc.__cause__)}
    report["seconds"] = round(time.monotonic() - start_time, 1)
    print(json.dumps(report, default=date.isoformat))
    return int(report["status"] == "failed")


def _retrain(warehouse: Warehouse, outputs: Outputs, options: Namespace) -> dict:
    """Train a new model, evaluate it on a holdout set and publish it as the live model."""
    result = retrain.retrain(
        warehouse,
        outputs,
        options.run_date,
        sample_rate=options.sample_rate,
        penalty=Penalty(options.strength, options.l1_share),
        min_sends=options.min_sends,
        max_iterations=options.max_iterations,
        kind=options.kind,
    )
    export = (
        {"export": outputs.models.export_path()} if options.kind == LOGISTIC else {}
    )
    return result.metrics() | export


def _tune(warehouse: Warehouse, outputs: Outputs, options: Namespace) -> dict:
    """Tune regularization by cross-validation and publish the best model as the live model."""
    result = retrain.tune(warehouse, outputs, options.run_date)
    return asdict(result.fit.penalty) | {
        "mean_roc": result.mean_roc[result.fit.penalty]
    }


def _score(warehouse: Warehouse, outputs: Outputs, options: Namespace) -> dict:
    """Score and rank the daily partition scheduled for the run date."""
    result = score_day(warehouse, outputs, options.run_date)
    return asdict(result) | {"status": "completed" if result.n_rows else "empty"}


def _merge_scores(_: Warehouse, outputs: Outputs, options: Namespace) -> dict:
    """Upsert published partitions into the table of each user's latest score."""
    days = [day.isoformat() for day in options.day] or [
        schedule.scoring_day(options.run_date)
    ]
    merge_days(outputs, days)
    return {"days": days}


def _backfill(warehouse: Warehouse, outputs: Outputs, options: Namespace) -> dict:
    """Backfill missing score partitions with the live model."""
    date_range = options.first_day, options.last_day
    return {
        "days": backfill.backfill(warehouse, outputs, *date_range, redo=options.redo)
    }


def _rebuild_history(
    warehouse: Warehouse, outputs: Outputs, options: Namespace
) -> dict:
    """Backfill the score history with the model that was live at each day's scheduled run."""
    with step("load the models"):
        models = outputs.models.history()
    days = backfill.rebuild_history(
        warehouse, outputs, models, options.first_day, options.last_day
    )
    return {"days": days}


def _repair_late_rows(
    warehouse: Warehouse, outputs: Outputs, options: Namespace
) -> dict:
    """Rescore and republish days with late-arriving rows."""
    report_df = repair_late_days(
        Scorer.load(warehouse, outputs), outputs, options.first_day
    )
    return {"days": [row.ds for row in report_df.filter("rewritten").collect()]}


def _rollback(warehouse: Warehouse, outputs: Outputs, options: Namespace) -> dict:
    """Roll back to the previous model and rescore the affected days."""
    return {"days": roll_back(warehouse, outputs, options.retrain_date)}


def _import_models(warehouse: Warehouse, outputs: Outputs, options: Namespace) -> dict:
    """Publish the models in the saved_models table, or a saved Spark ML model."""
    if options.spark_ml is None:
        return {"models": model_release.import_saved_models(warehouse, outputs)}
    model_release.import_spark_ml_model(outputs, options.spark_ml, options.run_date)
    return {"models": [options.run_date]}


def _load_features(warehouse: Warehouse, outputs: Outputs, options: Namespace) -> dict:
    """Load delivered feature rows into daily partitions and quarantine invalid rows."""
    return {"days": load_features(warehouse, outputs, options.delivery)}


def _stream(warehouse: Warehouse, outputs: Outputs, options: Namespace) -> dict:
    """Process incoming feature files as a stream, resuming from the checkpoint."""
    stream = FeatureStream(
        warehouse, outputs, options.interval, options.files_per_batch
    )
    with step("follow the feature files"):
        _STREAM_JOBS[options.stream](stream).awaitTermination()
    return {"stream": options.stream}


def _list_expired(_: Warehouse, outputs: Outputs, options: Namespace) -> dict:
    """List expired snapshots and unranked score partitions."""
    policy = RetentionPolicy(options.keep_snapshots, options.keep_days)
    return {"folders": list_expired_folders(outputs, options.run_date, policy)}


def _query(warehouse: Warehouse, outputs: Outputs, options: Namespace) -> dict:
    """Run a named query on the warehouse folder and write its result to a new folder."""
    if overridden_tables := sorted(TABLES.keys() & warehouse.locations):
        raise ValueError(
            f"named queries read from --warehouse only, so {overridden_tables} cannot move"
        )
    query = QUERIES[options.name]
    accepts_run_date = "run_date" in inspect.signature(query).parameters
    query_kwargs = {"run_date": options.run_date} if accepts_run_date else {}
    path = options.to or f"{outputs.path('reports')}/{options.name}/{options.run_date}"
    with scratch.scope(warehouse.spark):
        query(warehouse.spark, warehouse.folder, **query_kwargs).write.save(
            path, file_format(path)
        )
    return {"path": path}


def _build_parser() -> ArgumentParser:
    common_parser = ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--warehouse", metavar="FOLDER", help="holds the tables as <name>.parquet"
    )
    common_parser.add_argument(
        "--outputs", metavar="FOLDER", required=True, help="holds what jobs make"
    )
    common_parser.add_argument(
        "--location",
        metavar="NAME=WHERE",
        type=_parse_location,
        action="append",
        default=[],
        help="place one input or output elsewhere: a path, or table:db.name",
    )
    today = datetime.now(UTC).date()
    _add_date_argument(
        common_parser, "--run-date", default=today, help="today in UTC by default"
    )

    parser = ArgumentParser(prog="revisit", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_job(
        name: str, run: Callable[[Warehouse, Outputs, Namespace], dict]
    ) -> ArgumentParser:
        job = subparsers.add_parser(
            name, parents=[common_parser], help=run.__doc__, description=run.__doc__
        )
        job.set_defaults(run=run)
        return job

    job = add_job("retrain", _retrain)
    job.add_argument("--kind", choices=retrain.MODEL_TYPES, default=LOGISTIC)
    job.add_argument("--sample-rate", type=float, default=SAMPLE_RATE)
    job.add_argument("--strength", type=float, default=Penalty.strength)
    job.add_argument("--l1-share", type=float, default=Penalty.l1_share)
    job.add_argument("--max-iterations", type=int, default=MAX_ITERATIONS)
    job.add_argument(
        "--min-sends", type=int, help="learn only from users with more mails"
    )

    add_job("tune", _tune)
    add_job("score", _score)

    job = add_job("merge-scores", _merge_scores)
    _add_date_argument(
        job, "--day", action="append", default=[], help="the due day by default"
    )

    job = add_job("backfill", _backfill)
    _add_date_range_arguments(job)
    job.add_argument(
        "--redo", action="store_true", help="also replace the finished days"
    )

    _add_date_range_arguments(add_job("rebuild-history", _rebuild_history))
    _add_date_argument(
        add_job("repair-late-rows", _repair_late_rows), "--first-day", default=date.min
    )
    _add_date_argument(
        add_job("roll-back", _rollback), "retrain_date", help="of the model to withdraw"
    )

    job = add_job("import-models", _import_models)
    job.add_argument(
        "--spark-ml", metavar="FOLDER", help="is published under the run date"
    )

    job = add_job("load-features", _load_features)
    job.add_argument(
        "--delivery", default="full", help="names the quarantine's partition"
    )

    job = add_job("stream", _stream)
    job.add_argument("stream", choices=_STREAM_JOBS)
    job.add_argument(
        "--interval", help="keep looking for files this often, e.g. '5 minutes'"
    )
    job.add_argument("--files-per-batch", type=int)

    job = add_job("list-expired", _list_expired)
    job.add_argument("--keep-snapshots", type=int, default=RetentionPolicy.snapshots)
    job.add_argument("--keep-days", type=int, default=RetentionPolicy.unranked_days)

    job = add_job("query", _query)
    job.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="%(choices)s"
    )
    job.add_argument(
        "--to", metavar="FOLDER", help="reports/<name>/<run date> by default"
    )
    return parser


def _add_date_argument(parser: ArgumentParser, name: str, **kwargs) -> None:
    parser.add_argument(name, metavar="YYYY-MM-DD", type=date.fromisoformat, **kwargs)


def _add_date_range_arguments(parser: ArgumentParser) -> None:
    _add_date_argument(parser, "--first-day", default=date.min)
    _add_date_argument(parser, "--last-day", default=date.max)


def _parse_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    valid_names = (*TABLES, *OUTPUTS)
    if name not in valid_names or not location:
        raise ArgumentTypeError(
            f"expected NAME=WHERE with NAME among {', '.join(valid_names)}"
        )
    return name, location
