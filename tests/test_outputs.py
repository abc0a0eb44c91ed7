"""Tests for job side outputs and idempotent reruns."""

import json
from importlib.resources import files

import pytest

from riskweave.cli import BATCH_STEPS, FAILURE_CONDITIONS, get_batch_jobs, main
from riskweave.plans.alerting.events import alert_group_batches, alert_routing
from riskweave.plans.alerting.webhooks import retrain_trigger_decision
from riskweave.plans.runs.monitoring import run_monitoring
from riskweave.plans.serving.requests import request_validation
from riskweave.plans.telemetry.conditions import gauge_alert_states
from riskweave.sources.tables import read_table, table_path
from tests.comparison import assert_same_rows


def write_edited_config(tmp_path, filename, old, new):
    (tmp_path / "edited.toml").write_text(
        (files("riskweave.config") / filename).read_text().replace(old, new)
    )
    return f"{tmp_path}/edited.toml"


def test_valid_requests_are_parsed_and_rejected_requests_are_quarantined(
    spark, odd_dir, tmp_path
):
    validation_df = request_validation(spark, odd_dir, str(tmp_path))
    items = {
        row.request_id: row for row in spark.read.parquet(f"{tmp_path}/items").collect()
    }
    assert (items[1].transaction_amt, items[1].transaction_dt) == (12.5, -90000)
    assert items[1].extras == {"v1": "2.5", "v2": "n/a"}
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    requests_df = read_table(spark, odd_dir, "score_requests")
    rejected_df = requests_df.join(
        validation_df.where("not accepted"), ["request_id", "endpoint"]
    )
    assert_same_rows(
        quarantine_df, rejected_df.select(*quarantine_df.columns).distinct()
    )


def test_retraining_request_and_audit_writes_are_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        decisions_df = retrain_trigger_decision(spark, odd_dir, str(tmp_path))
    for table, predicate in {
        "retraining_requests": "should_retrain",
        "audit": "not should_retrain",
    }.items():
        assert not decisions_df.where(predicate).isEmpty()
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{table}").drop("batch_id"),
            decisions_df.where(predicate),
        )


def test_monitoring_rerun_with_new_samples_writes_no_duplicates(
    spark, odd_dir, tmp_path
):
    samples_df = read_table(spark, odd_dir, "metric_samples")
    samples_df.where("sampled_at < timestamp_ntz'2026-03-04'").write.parquet(
        f"{tmp_path}/early"
    )
    n_first_run = run_monitoring(spark, f"{tmp_path}/early", f"{tmp_path}/out").count()
    decisions_df = run_monitoring(
        spark, table_path(odd_dir, "metric_samples"), f"{tmp_path}/out"
    )
    assert 0 < n_first_run < decisions_df.count()
    for table, df in {
        "notifications": decisions_df,
        "retraining_requests": decisions_df.where("retrain"),
    }.items():
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/out/{table}").drop("batch_id"),
            df.drop("retrain"),
        )


def test_routes_are_loaded_from_config_and_output_is_partitioned_by_receiver(
    spark, odd_dir, tmp_path
):
    routes_path = write_edited_config(
        tmp_path, "alert_routes.toml", "log_only", "pager"
    )
    routed_df = alert_routing(spark, odd_dir, f"{tmp_path}/out", routes_path)
    stored_df = spark.read.parquet(f"{tmp_path}/out/delivered/receiver=pager")
    assert_same_rows(
        stored_df.select("event_id"),
        routed_df.where("receiver = 'pager'").select("event_id"),
    )


def test_alert_rules_are_loaded_from_config(spark, odd_dir, tmp_path):
    rules_path = write_edited_config(
        tmp_path, "alert_rules.toml", "hold_seconds = 900", "hold_seconds = 0"
    )
    states_df = gauge_alert_states(spark, odd_dir, rules_path=rules_path).where(
        "alertname = 'FraudFalsePositiveRateHigh'"
    )
    assert {row.state for row in states_df.collect()} == {"firing"}


def test_message_payloads_are_truncated_to_size_limit(spark, odd_dir, tmp_path):
    messages_df = alert_group_batches(spark, odd_dir, str(tmp_path))
    payloads = spark.read.json(f"{tmp_path}/payloads").collect()
    assert len(payloads) == messages_df.count()
    truncated = {(row.receiver, len(row.alerts)) for row in payloads if row.n_truncated}
    assert truncated == {("retrain", 5), ("log_only", 10)}


def test_streaming_job_runs_from_cli(spark, odd_dir, tmp_path):
    requests_path = table_path(odd_dir, "score_requests")
    model_path = table_path(odd_dir, "serving_weights")
    args = [
        "--requests-path",
        requests_path,
        "--model-path",
        model_path,
        "--threshold",
        "0.9",
        "--output-dir",
        str(tmp_path),
    ]
    assert main(["score-stream", *args]) == 0
    predictions = spark.read.parquet(f"{tmp_path}/predictions").collect()
    assert (
        len(predictions) == 4 and len({row.model_version for row in predictions}) == 1
    )
    assert all(
        row.threshold == 0.9 and row.is_fraud == (row.fraud_probability >= 0.9)
        for row in predictions
    )


def test_failure_conditions_reference_existing_commands():
    assert FAILURE_CONDITIONS.keys() <= {
        *get_batch_jobs(),
        *(step.__name__ for step in BATCH_STEPS),
    }
