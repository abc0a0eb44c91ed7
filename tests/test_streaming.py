"""Check that streaming jobs produce the same final result across micro-batches, failures and restarts."""

import logging
import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskweave.sources.sql import load_reference_sql
from riskweave.sources.tables import table_path
from riskweave.streaming import (
    alerts,
    calls,
    drift,
    drift_gauges,
    exporter,
    input_metrics,
    labels,
    quality,
    retraining,
    service,
)
from riskweave.streaming.runtime import StreamRun
from tests.brute_force import dispatched_messages, live_retrains
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import at, write_rows

# Sort columns that define each feed's arrival order. Unlisted feeds arrive in random order.
ARRIVAL_ORDER_COLUMNS = {
    "prediction_log": ["logged_at"],
    "monitor_events": ["reported_at", "event_id"],
    "metric_samples": ["sampled_at"],
    "alert_events": ["sent_at", "event_id"],
}
STATIC_TABLES = ("card_transactions", "serving_weights")
# Maps each job that takes a data directory to its underlying streaming function and input tables.
STREAM_JOBS = {
    calls.stream_score_requests: (
        calls.score_stream,
        "score_requests",
        "serving_weights",
    ),
    calls.stream_webhook_triggers: (calls.relay_webhooks, "alert_webhooks"),
    input_metrics.stream_sliding_input_metrics: (
        input_metrics.track_input_metrics,
        "prediction_log",
    ),
    input_metrics.stream_prediction_counter: (
        input_metrics.count_predictions,
        "prediction_log",
    ),
    input_metrics.stream_histogram_buckets: (
        input_metrics.publish_histograms,
        "prediction_log",
    ),
    input_metrics.stream_card_velocity: (
        input_metrics.track_card_velocity,
        "prediction_log",
    ),
    drift.stream_drift_frozen: (
        drift.track_frozen_drift,
        "prediction_log",
        "card_transactions",
    ),
    drift_gauges.stream_drift_gauges: (
        drift_gauges.publish_drift_gauges,
        "prediction_log",
        "card_transactions",
    ),
    input_metrics.stream_amount_percentiles: (
        input_metrics.track_amount_percentiles,
        "prediction_log",
    ),
    quality.stream_model_quality: (
        quality.track_model_quality,
        "prediction_log",
        "label_feedback",
    ),
    service.serving_run_end_to_end: (
        service.run_serving,
        "score_requests",
        "serving_weights",
    ),
    labels.stream_label_upsert: (labels.maintain_ground_truth, "label_feedback"),
    labels.stream_label_matching: (
        labels.match_labels,
        "prediction_log",
        "label_feedback",
    ),
    labels.stream_recall_fpr: (labels.track_recall, "prediction_log", "label_feedback"),
    exporter.stream_metrics_exporter: (
        exporter.export_gauges,
        "prediction_log",
        "label_feedback",
        "card_transactions",
    ),
    alerts.stream_alert_transitions: (alerts.watch_gauges, "metric_samples"),
    alerts.stream_alert_repeats: (alerts.notify_sparingly, "alert_events"),
    alerts.stream_alert_dispatch: (alerts.dispatch_alerts, "alert_events"),
    retraining.stream_retrain_policy: (
        retraining.apply_retrain_policy,
        "monitor_events",
    ),
}
REFERENCE_IMPLEMENTATIONS = {
    alerts.stream_alert_dispatch: dispatched_messages,
    retraining.stream_retrain_policy: live_retrains,
}


class FailingRun(StreamRun):
    """Inject a failure after the second micro-batch writes its output but before Spark commits it."""

    def process(self, when_idle=None, **flows):
        def inject_failure(handler):
            def handle_batch(batch_df, batch_id):
                handler(batch_df, batch_id)
                assert batch_id != 1, "planned failure"

            return handle_batch

        super().process(
            when_idle,
            **{
                name: (stream_df, inject_failure(handler))
                for name, (stream_df, handler) in flows.items()
            },
        )


def write_feed_in_parts(
    data_dir: str, feed: str, output_dir: Path, num_parts: int = 3
) -> str:
    table = pq.read_table(table_path(data_dir, feed))
    if feed in ARRIVAL_ORDER_COLUMNS:
        table = table.sort_by(
            [(column, "ascending") for column in ARRIVAL_ORDER_COLUMNS[feed]]
        )
    (output_dir / feed).mkdir()
    rows_per_part = -(-table.num_rows // num_parts)
    for part_index in range(num_parts):
        part_path = output_dir / feed / f"{part_index}.parquet"
        pq.write_table(
            table.slice(part_index * rows_per_part, rows_per_part), part_path
        )
        os.utime(part_path, (1e9 + part_index, 1e9 + part_index))
    return str(output_dir / feed)


@pytest.fixture(scope="module")
def resumed(spark, odd_dir, tmp_path_factory, start_cases):
    root_dir = tmp_path_factory.mktemp("streams")

    def fail_and_resume(job):
        stream_fn, *feeds = STREAM_JOBS[job]
        job_dir = root_dir / job.__name__
        job_dir.mkdir()
        input_paths = [
            (
                table_path(odd_dir, feed)
                if feed in STATIC_TABLES
                else write_feed_in_parts(odd_dir, feed, job_dir)
            )
            for feed in feeds
        ]
        with pytest.raises(StreamingQueryException, match="planned failure"):
            stream_fn(
                FailingRun(spark, f"{job_dir}/out", files_per_batch=1), *input_paths
            )
        return stream_fn(
            StreamRun(spark, f"{job_dir}/out", files_per_batch=1), *input_paths
        )

    return start_cases(test_result_survives_batching_and_a_failure, fail_and_resume)


@pytest.mark.parametrize("job", STREAM_JOBS, ids=lambda job: job.__name__)
def test_result_survives_batching_and_a_failure(resumed, odd_dir, job):
    result_df = resumed[frozenset({job})].result()
    if job is retraining.stream_retrain_policy:
        result_df = result_df.select(
            "event_id", "model_id", "days_elapsed", "cause", "retrain_no"
        )
    if job in REFERENCE_IMPLEMENTATIONS:
        assert sorted(map(tuple, result_df.collect())) == sorted(
            REFERENCE_IMPLEMENTATIONS[job](odd_dir)
        )
    else:
        expected = run_sql(load_reference_sql(job), odd_dir)
        assert_same_rows(result_df.select(*expected.column_names), expected)


@pytest.mark.parametrize("job", REFERENCE_IMPLEMENTATIONS, ids=lambda job: job.__name__)
def test_stream_matches_reference_implementation(spark, sample_dir, job):
    expected = sorted(REFERENCE_IMPLEMENTATIONS[job](sample_dir))
    assert len(expected) > 100
    assert sorted(map(tuple, job(spark, sample_dir).collect())) == expected


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    run = StreamRun(spark, f"{tmp_path}/out", every="200 milliseconds")
    landing_dir.mkdir()
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(labels.maintain_ground_truth, run, str(landing_dir))
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for batch_id, label_row in enumerate(
                [(1, 7, at(60), 1, "bank"), (2, 7, at(30), 0, None)]
            ):
                write_rows(tmp_path, "label_feedback", [label_row])
                (tmp_path / "label_feedback.parquet").rename(
                    landing_dir / f"{batch_id}.parquet"
                )
                while not (
                    tmp_path
                    / "out"
                    / "ground_truth"
                    / f"batch_id={batch_id}"
                    / "_SUCCESS"
                ).exists():
                    query.processAllAvailable()
        finally:
            query.stop()
    assert future.result().collect() == [(7, 1, at(60), 1, "bank", at(30), True)]


def test_late_rows_are_quarantined_without_duplicates(spark, odd_dir, tmp_path):
    input_metrics.stream_card_velocity(spark, odd_dir, str(tmp_path))
    late_rows_sql = "SELECT DISTINCT prediction_id FROM prediction_log WHERE logged_at > predicted_at + INTERVAL 1 HOUR"
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/too_late").select("prediction_id"),
        run_sql(late_rows_sql, odd_dir),
    )


def test_exporter_warns_and_skips_drift_without_a_baseline(
    spark, odd_dir, tmp_path, caplog
):
    input_paths = [
        table_path(odd_dir, feed) for feed in ("prediction_log", "label_feedback")
    ]
    with caplog.at_level(logging.WARNING):
        gauges = exporter.export_gauges(
            StreamRun(spark, str(tmp_path)), *input_paths, f"{tmp_path}/absent", 24
        ).collect()
    assert "drift is not measured" in caplog.text
    assert {row.amount_psi for row in gauges} == {None}
    assert sum(row.n_predictions for row in gauges) == 1500
    assert spark.read.parquet(f"{tmp_path}/gauge_history").count() == len(gauges)


def test_reference_bins_are_computed_only_once(spark, odd_dir, tmp_path):
    initial_bins_df = drift.get_or_create_reference_bins(
        spark, table_path(odd_dir, "card_transactions"), f"{tmp_path}/bins"
    )
    assert_same_rows(
        drift.get_or_create_reference_bins(
            spark, f"{tmp_path}/absent", f"{tmp_path}/bins"
        ),
        initial_bins_df,
    )
