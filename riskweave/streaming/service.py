"""End-to-end serving pipeline: score requests, log predictions and publish monitoring counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from riskweave.functions.clock import MINUTE, ceil_to_interval, from_micros, to_micros
from riskweave.operators.requests import (
    BATCH_ENDPOINT,
    QUARANTINE_SCHEMA,
    SINGLE_ENDPOINT,
    validate_requests,
    rejected_requests,
)
from riskweave.operators.scoring import load_scorer
from riskweave.operators.series import SERIES_KEYS
from riskweave.sources.schemas import FEED_SCHEMAS
from riskweave.sources.storage import materialize
from riskweave.sources.tables import table_path
from riskweave.streaming.calls import drop_previously_seen
from riskweave.streaming.counters import RunningCounters
from riskweave.streaming.input_metrics import HISTOGRAMS
from riskweave.streaming.runtime import StreamRun

ENDPOINTS = (SINGLE_ENDPOINT, BATCH_ENDPOINT)
SERVICE_JOB = "fraud-api"


def _counter_conditions(threshold: float) -> dict[tuple[str, str], Column]:
    """Map each counter's metric name and labels to the predicate for the requests or predictions it counts."""
    accepted = col("reject_reason").isNull()
    prob = col("prob")
    conditions = {}
    for endpoint in ENDPOINTS:
        for status, has_status in {200: accepted, 422: ~accepted}.items():
            labels = f"endpoint={endpoint},method=POST,status_code={status}"
            conditions["fraud_api_requests_total", labels] = (
                col("endpoint") == endpoint
            ) & has_status
    conditions["fraud_predictions_total", "prediction=fraud"] = prob >= threshold
    conditions["fraud_predictions_total", "prediction=non_fraud"] = prob < threshold
    for bound in HISTOGRAMS["probability"][1]:
        conditions["fraud_prediction_confidence_bucket", f"le={bound}"] = prob <= float(
            bound
        )
    return conditions


def _count_per_minute(
    validated_df: DataFrame, predictions_df: DataFrame, threshold: float
) -> DataFrame:
    counts = [
        struct(
            lit(metric).alias("metric"),
            lit(labels).alias("label_set"),
            count_if(condition).alias("n"),
        )
        for (metric, labels), condition in _counter_conditions(threshold).items()
    ]
    return (
        validated_df.select("received_at", "endpoint", "reject_reason")
        .unionByName(
            predictions_df.selectExpr("predicted_at as received_at", "prob"),
            allowMissingColumns=True,
        )
        .groupBy(
            from_micros(ceil_to_interval(to_micros("received_at"), MINUTE)).alias(
                "minute"
            )
        )
        .agg(array(*counts).alias("counts"))
        .select("minute", inline("counts"))
    )


def run_serving(
    run: StreamRun, requests_path: str, model_path: str, instance: str = "serving"
) -> DataFrame:
    """Validate and score single and batch requests, and maintain the service's counters and probability histogram.

    Writes ``prediction_log`` and ``metric_samples`` with the schemas of the corresponding feeds, so monitoring jobs
    can consume them. Rejected requests go to ``quarantine``. A late request updates all subsequent samples.
    """
    model = load_scorer(run.spark, model_path)
    log_table = run.append_table("prediction_log", FEED_SCHEMAS["prediction_log"])
    quarantine_table = run.append_table("quarantine", QUARANTINE_SCHEMA)
    counters = RunningCounters(run, "counters", metric="string", label_set="string")
    samples_table = run.upsert_table(
        "metric_samples", FEED_SCHEMAS["metric_samples"], [*SERIES_KEYS, "sampled_at"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = drop_previously_seen(
            run,
            materialize(validate_requests(batch_df.distinct())),
            "request_id",
            batch_id,
        )
        log_table.write(model.log_entries(validated_df), batch_id)
        quarantine_table.write(rejected_requests(validated_df), batch_id)
        updated_df = counters.add(
            _count_per_minute(
                validated_df, log_table.read_batch(batch_id), model.threshold
            ),
            batch_id,
        )
        samples_df = updated_df.withColumnsRenamed(
            {"minute": "sampled_at", "running_total": "reading"}
        )
        samples_table.write(
            samples_df.withColumns(
                {"job": lit(SERVICE_JOB), "instance": lit(instance)}
            ),
            batch_id,
        )

    run.process(
        serving=(
            run.source(requests_path, "score_requests").where(
                col("endpoint").isin(*ENDPOINTS)
            ),
            process_batch,
        )
    )
    return samples_table.read()


def serving_run_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the requests in ``data_dir`` and return the service's per-minute counters."""
    requests_path = table_path(data_dir, "score_requests")
    model_path = table_path(data_dir, "serving_weights")
    return run_serving(
        StreamRun.catch_up(spark, output_dir), requests_path, model_path
    ).drop("job", "instance")
