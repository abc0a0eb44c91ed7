"""Command-line interface. Each job is a subcommand whose options are derived from its function signature."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from riskweave import plans, streaming
from riskweave.plans.evaluation.release import gate_candidates
from riskweave.plans.ingestion.deliveries import (
    check_quality,
    check_schema,
    load_deliveries,
    receive_files,
)
from riskweave.plans.ingestion.inference import infer_feed
from riskweave.plans.ingestion.merge import merge_raw_files
from riskweave.plans.ingestion.validation import validate_table
from riskweave.plans.modelling.explanation import explain_model
from riskweave.plans.modelling.training import score_transactions, train_models
from riskweave.plans.preparation.matrices import engineer_splits, preprocess_table
from riskweave.plans.runs.analysis import run_analysis
from riskweave.plans.runs.monitoring import run_monitoring
from riskweave.plans.runs.training import evaluate_model, run_training
from riskweave.plans.serving.requests import score_batches
from riskweave.session import build_session
from riskweave.streaming.alerts import dispatch_alerts, notify_sparingly, watch_gauges
from riskweave.streaming.calls import relay_webhooks, score_stream
from riskweave.streaming.drift import track_frozen_drift
from riskweave.streaming.drift_gauges import publish_drift_gauges
from riskweave.streaming.exporter import export_gauges
from riskweave.streaming.input_metrics import (
    count_predictions,
    publish_histograms,
    track_amount_percentiles,
    track_card_velocity,
    track_input_metrics,
)
from riskweave.streaming.labels import maintain_ground_truth, match_labels, track_recall
from riskweave.streaming.quality import track_model_quality
from riskweave.streaming.retraining import apply_retrain_policy
from riskweave.streaming.runtime import StreamRun
from riskweave.streaming.service import run_serving

JobFunction = Callable[..., DataFrame]

# Jobs that take an explicit path for each input and output, for use with a scheduler.
BATCH_STEPS = (
    merge_raw_files,
    infer_feed,
    validate_table,
    receive_files,
    check_schema,
    check_quality,
    load_deliveries,
    preprocess_table,
    engineer_splits,
    train_models,
    evaluate_model,
    explain_model,
    gate_candidates,
    score_transactions,
    score_batches,
    run_training,
    run_analysis,
    run_monitoring,
)
STREAMS = (
    score_stream,
    run_serving,
    export_gauges,
    publish_drift_gauges,
    track_model_quality,
    track_amount_percentiles,
    track_input_metrics,
    count_predictions,
    publish_histograms,
    track_card_velocity,
    track_frozen_drift,
    maintain_ground_truth,
    match_labels,
    track_recall,
    watch_gauges,
    notify_sparingly,
    dispatch_alerts,
    relay_webhooks,
    apply_retrain_policy,
)
# A job listed here exits with a non-zero code if any result row matches its SQL predicate.
FAILURE_CONDITIONS = {
    "validate_table": "status = 'FAIL'",
    "validate_merged_dataset": "status = 'FAIL'",
    "check_schema": "true",
    "schema_contract_check": "true",
    "transaction_schema_check": "true",
    "check_quality": "not passed",
    "delivery_quality_checks": "not passed",
    "transaction_quality_check": "not passed",
    "run_training": "status = 'FAILED'",
}

_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
}


def get_batch_jobs() -> dict[str, JobFunction]:
    """Discover the jobs that read their input tables from ``data_dir``, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith(("_", "read_"))
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(jobs: Sequence[JobFunction] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job (default: all fraud jobs), using docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="riskweave", description="Transaction-risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in jobs or (*BATCH_STEPS, *STREAMS, *get_batch_jobs().values()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=description
        )
        command.set_defaults(job=job)
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            default_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            type_kwargs = _ARGPARSE_KWARGS_BY_TYPE[
                parameter.annotation.removesuffix(" | None")
            ]
            command.add_argument(
                f"--{name.replace('_', '-')}", **type_kwargs, **default_kwargs
            )
        if job in STREAMS:
            command.add_argument(
                "--output-dir",
                required=True,
                help="holds the job's tables and its checkpoint",
            )
            command.add_argument(
                "--files-per-batch",
                type=int,
                help="take at most this many new files at a time",
            )
            command.add_argument(
                "--every",
                help="keep running with a batch this often, such as '60 seconds'",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[JobFunction] | None = None
) -> int:
    """Run the selected job, print the first rows of its result, and return the exit code."""
    logging.basicConfig(level=logging.WARNING)
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    context = build_session(f"riskweave {job.__name__}")
    if job in STREAMS:
        context = StreamRun(
            context,
            options.pop("output_dir"),
            options.pop("files_per_batch"),
            options.pop("every"),
        )
    result_df = job(context, **options)
    result_df.show(truncate=False)
    failure_condition = FAILURE_CONDITIONS.get(job.__name__)
    return int(
        failure_condition is not None
        and not result_df.where(failure_condition).isEmpty()
    )
