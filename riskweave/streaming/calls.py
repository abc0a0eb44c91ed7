"""Exactly-once stream processing of raw API calls: scoring requests and webhook payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskweave.functions.clock import to_micros
from riskweave.operators.requests import (
    QUARANTINE_SCHEMA,
    SINGLE_ENDPOINT,
    validate_requests,
    rejected_requests,
)
from riskweave.operators.scoring import PREDICTION_SCHEMA, load_scorer
from riskweave.operators.webhooks import parse_webhooks, build_trigger_columns
from riskweave.sources.schemas import KEY_COLUMN
from riskweave.sources.storage import materialize
from riskweave.sources.tables import table_path
from riskweave.streaming.runtime import StreamRun

_CALL_SCHEMA = (
    "webhook_id bigint, received_at timestamp_ntz, environment string, outcome string"
)
_TRIGGER_SCHEMA = (
    f"{_CALL_SCHEMA}, n_firing int, alert_names string, trigger_reason string, current_recall double, "
    "drift_score double"
)


def drop_previously_seen(
    run: StreamRun, calls: DataFrame, key: str, batch_id: int
) -> DataFrame:
    """Deduplicate a materialized batch of calls against all earlier batches.

    Duplicates share a timestamp, so only the batch's time range is searched. Unlike a watermark, this detects a
    duplicate no matter how late it arrives.
    """
    seen_calls = run.journal("seen_calls", f"{key} bigint, t bigint", ranged_by="t")
    time_range = seen_calls.record(
        calls.withColumn("t", to_micros("received_at")), batch_id
    )
    return (
        calls.join(seen_calls.between(*time_range, before=batch_id), key, "left_anti")
        if time_range
        else calls
    )


def score_stream(
    run: StreamRun, requests_path: str, model_path: str, threshold: float | None = None
) -> DataFrame:
    """Score single transactions as they arrive, exactly as batch scoring would, and quarantine invalid requests."""
    model = load_scorer(run.spark, model_path, threshold)
    predictions = run.append_table("predictions", PREDICTION_SCHEMA)
    quarantine = run.append_table("quarantine", QUARANTINE_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        validated = drop_previously_seen(
            run,
            materialize(validate_requests(batch.distinct())),
            "request_id",
            batch_id,
        )
        predictions.write(model.score(validated), batch_id)
        quarantine.write(rejected_requests(validated), batch_id)

    single_requests = run.source(requests_path, "score_requests").where(
        col("endpoint") == SINGLE_ENDPOINT
    )
    run.process(scoring=(single_requests, process_batch))
    return predictions.read()


def relay_webhooks(run: StreamRun, webhooks_path: str) -> DataFrame:
    """Append a retraining trigger for every payload with a firing alert, and quarantine the invalid payloads."""
    tables = {
        "dispatch": run.append_table("triggers", _TRIGGER_SCHEMA),
        "skipped": run.append_table("skipped", _CALL_SCHEMA),
        "invalid": run.append_table("quarantine", f"{_CALL_SCHEMA}, payload string"),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        outcome = col("outcome")
        output_columns = {
            **build_trigger_columns(),
            "payload": when(outcome == "invalid", col("payload")),
        }
        parsed = materialize(
            parse_webhooks(batch.distinct()).withColumns(output_columns).drop("firing")
        )
        calls = drop_previously_seen(run, parsed, "webhook_id", batch_id)
        for name, table in tables.items():
            table.write(calls.where(outcome == name), batch_id)

    run.process(webhooks=(run.source(webhooks_path, "alert_webhooks"), process_batch))
    dispatched, skipped, invalid = (
        table.read().drop("payload") for table in tables.values()
    )
    return dispatched.unionByName(
        skipped.unionByName(invalid), allowMissingColumns=True
    )


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the requests in ``data_dir`` and return a prediction for each valid single-transaction request."""
    requests_path = table_path(data_dir, "score_requests")
    model_path = table_path(data_dir, "serving_weights")
    predictions = score_stream(
        StreamRun.catch_up(spark, output_dir), requests_path, model_path
    )
    return predictions.select(
        "request_id",
        "received_at",
        KEY_COLUMN,
        "fraud_probability",
        "is_fraud",
        "confidence",
    )


def stream_webhook_triggers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the webhook calls in ``data_dir`` and return each call's outcome and any trigger details."""
    calls = relay_webhooks(
        StreamRun.catch_up(spark, output_dir), table_path(data_dir, "alert_webhooks")
    )
    return calls.drop("received_at", "environment")
