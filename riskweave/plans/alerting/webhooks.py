"""Batch jobs over the calls received by the retraining webhook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
)

from riskweave.functions.clock import DAY, floor_to_interval, from_micros, to_micros
from riskweave.functions.labels import join_reasons
from riskweave.operators.policies import MAX_PSI, MIN_RECALL
from riskweave.operators.webhooks import (
    DRIFT_ALERT,
    RECALL_DROP,
    last_alert_value,
    parse_webhooks,
)
from riskweave.sources.batch_tables import AppendTable
from riskweave.sources.storage import new_shared_path, materialize, write_json
from riskweave.sources.tables import read_table

# Alerts without a metric value are assumed to be valid, so both defaults breach their thresholds.
DEFAULT_RECALL = 0.5
DEFAULT_DRIFT = 0.3

_DECISION_SCHEMA = (
    "webhook_id bigint, environment string, received_at timestamp_ntz, recall_used double, drift_used double, "
    "should_retrain boolean, reasons string"
)


def _read_webhooks(spark: SparkSession, data_dir: str) -> DataFrame:
    # Deduplicate after parsing, when the rows are small because the raw payload has been dropped.
    return materialize(
        parse_webhooks(read_table(spark, data_dir, "alert_webhooks"))
        .drop("payload")
        .distinct()
    )


def webhook_alert_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count firing alerts by environment, day and name, and write the number of calls with and without any to JSON."""
    output_path = output_dir or new_shared_path(spark, "webhook-counts")
    webhooks_df = _read_webhooks(spark, data_dir)
    outcome = col("outcome")
    totals_df = webhooks_df.agg(
        count_if(outcome == "dispatch").alias("with_firing_alert"),
        count_if(outcome != "dispatch").alias("without_firing_alert"),
        count_if(outcome == "invalid").alias("invalid"),
    )
    write_json(spark, f"{output_path}/payload_counts.json", totals_df.first().asDict())
    day_start = from_micros(floor_to_interval(to_micros("received_at"), DAY))
    return (
        webhooks_df.withColumn("alertname", explode("firing.alertname"))
        .groupBy("environment", day_start.alias("day_start"), "alertname")
        .agg(
            count("*").alias("n_alerts"),
            count_distinct("webhook_id").alias("n_webhooks"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def retrain_trigger_decision(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decide whether to retrain for each call with a firing alert, appending idempotently to the request or audit table."""
    output_path = output_dir or new_shared_path(spark, "trigger-decisions")
    reasons = join_reasons(
        {"recall": col("recall_used") < MIN_RECALL, "psi": col("drift_used") > MAX_PSI}
    )
    decisions_df = (
        _read_webhooks(spark, data_dir)
        .where(col("outcome") == "dispatch")
        .select(
            "webhook_id",
            "environment",
            "received_at",
            coalesce(
                F.round(last_alert_value(RECALL_DROP), 4), lit(DEFAULT_RECALL)
            ).alias("recall_used"),
            coalesce(
                F.round(last_alert_value(DRIFT_ALERT), 4), lit(DEFAULT_DRIFT)
            ).alias("drift_used"),
        )
        .withColumns({"should_retrain": reasons != "", "reasons": reasons})
    )
    for table_name, condition in {
        "retraining_requests": "should_retrain",
        "audit": "not should_retrain",
    }.items():
        AppendTable(spark, f"{output_path}/{table_name}", _DECISION_SCHEMA).append_new(
            decisions_df.where(condition), ["webhook_id"]
        )
    return decisions_df
