"""Test streaming jobs and the monitoring loop with late, early, out-of-order and missing rows. All data is synthetic."""

import json
import logging
import os
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest

from riskweave.plans.runs.monitoring import run_monitoring
from riskweave.session import run_concurrently
from riskweave.sources.batch_tables import RangeIndexedTable
from riskweave.sources.tables import table_path
from riskweave.streaming import (
    alerts,
    drift_gauges,
    exporter,
    input_metrics,
    labels,
    quality,
    retraining,
    runtime,
    service,
)
from riskweave.streaming.runtime import StreamRun
from tests.odd_tables import at, write_rows


@pytest.fixture
def land(tmp_path):
    """Return a function that writes one file to a feed's landing directory and returns that directory.

    Each file gets a later modification time than all previous files.
    """
    file_counter = count()

    def write_file(feed, *rows):
        file_index = next(file_counter)
        file_dir = tmp_path / feed / str(file_index)
        file_dir.mkdir(parents=True)
        write_rows(file_dir, feed, list(rows))
        os.utime(file_dir / f"{feed}.parquet", (1e9 + file_index, 1e9 + file_index))
        return str(file_dir.parent)

    return write_file


@pytest.fixture
def run(spark, tmp_path):
    return StreamRun(spark, f"{tmp_path}/out", files_per_batch=1)


def prediction(prediction_id, second, logged=None, model=1, prob=0.9):
    timestamps = {
        "predicted_at": at(second),
        "logged_at": at(second if logged is None else logged),
    }
    return {
        "prediction_id": prediction_id,
        "model_id": model,
        **timestamps,
        "prob": prob,
        "card1": 7,
        "transaction_amt": 10.0,
    }


def make_outage_event(event_id, second, instance="api-1"):
    return (
        event_id,
        at(second),
        "prod",
        "FraudAPIDown",
        instance,
        "critical",
        "ops",
        "firing",
    )


def recall_sample(second, reading=0.5):
    return "fraud_model_recall", "model-exporter", "m-1", "", at(second), reading


def test_future_dated_prediction_does_not_drop_subsequent_rows(run, land):
    land("prediction_log", prediction(1, 0), prediction(2, 86_400, logged=1))
    land("prediction_log", prediction(3, 2), prediction(9, -9000, logged=3))
    log_path = land(
        "prediction_log",
        prediction(4, 4),
        prediction(1, 0),
        prediction(9, -9000, logged=3),
    )
    counts_by_window = {
        row.window_start: row.tx_count
        for row in input_metrics.track_card_velocity(run, log_path).collect()
    }
    assert (
        len(counts_by_window),
        counts_by_window[at(0)],
        counts_by_window[at(86_400)],
    ) == (8, 3, 1)
    assert run.spark.read.parquet(f"{run.folder}/too_late").select(
        "prediction_id"
    ).collect() == [(9,)]


def test_unmatched_table_stays_consistent_with_join_result(run, land):
    log_path = land("prediction_log", prediction(1, 0), prediction(2, 0))

    def ingest_and_get_unmatched_ids(feedback_row):
        unmatched_df = labels.match_labels(
            run, log_path, land("label_feedback", feedback_row)
        ).where("not matched")
        stored_ids = {
            row.prediction_id
            for row in labels.LabelMatcher(run).unmatched.read().collect()
        }
        assert stored_ids == {row.prediction_id for row in unmatched_df.collect()}
        return stored_ids

    assert ingest_and_get_unmatched_ids((10, 99, at(90_000), 0, "bank")) == {1, 2}
    assert ingest_and_get_unmatched_ids((11, 1, at(3600), 1, "bank")) == {2}


def test_final_alert_is_flushed_and_restart_sends_no_duplicates(run, land):
    def ingest_and_get_notifications(*events):
        notifications_df = alerts.dispatch_alerts(run, land("alert_events", *events))
        return sorted(notifications_df.select("sent_at", "instances").collect())

    assert ingest_and_get_notifications(make_outage_event(1, 0)) == [(at(10), "api-1")]
    assert ingest_and_get_notifications(
        make_outage_event(1, 0), make_outage_event(2, 200)
    ) == [(at(10), "api-1")]
    late_events = make_outage_event(3, 5, "api-2"), make_outage_event(4, -5000, "api-3")
    assert ingest_and_get_notifications(*late_events) == [
        (at(10), "api-1"),
        (at(310), "api-1,api-2"),
    ]
    assert run.spark.read.parquet(f"{run.folder}/too_late").select(
        "event_id"
    ).collect() == [(4,)]


def test_running_dispatcher_fires_timers_while_source_is_idle(
    spark, land, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "IDLE_SECONDS", 1)
    run = StreamRun(spark, f"{tmp_path}/out", every="500 milliseconds")
    events_path = land(
        "alert_events", make_outage_event(1, 0), make_outage_event(2, 9.5)
    )
    deadline = time.monotonic() + 300
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(alerts.dispatch_alerts, run, events_path)
        while (
            not (tmp_path / "out/clock/batch_id=1/_SUCCESS").exists()
            and time.monotonic() < deadline
        ):
            assert not future.done(), future.exception()
            time.sleep(0.1)
        spark.streams.active[0].stop()
    assert future.result().select("sent_at", "instances").collect() == [
        (at(10), "api-1")
    ]


def test_out_of_order_sample_is_quarantined_but_duplicate_is_not(run, land):
    land("metric_samples", recall_sample(0), recall_sample(40))
    transitions_df = alerts.watch_gauges(
        run, land("metric_samples", recall_sample(20, 0.9), recall_sample(0))
    )
    assert (
        transitions_df.select("changed_at", "status").collect()
        == [(at(40), "firing")] * 2
    )
    assert run.spark.read.parquet(f"{run.folder}/out_of_order").select(
        "sampled_at"
    ).collect() == [(at(20),)]


def test_late_sample_does_not_duplicate_notification_or_retraining_request(
    spark, land, tmp_path
):
    def ingest_and_get_decisions(*seconds):
        samples_path = land("metric_samples", *map(recall_sample, seconds))
        decisions_df = run_monitoring(spark, f"{samples_path}/*", f"{tmp_path}/out")
        return sorted(decisions_df.select("notified_at", "retrain").collect())

    assert ingest_and_get_decisions(0, 40, 60) == [(at(40), True)]
    assert ingest_and_get_decisions(20, 1839, 1840, 43_240) == [
        (at(40), True),
        (at(1840), False),
        (at(43_240), True),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/retraining_requests").count() == 2


def test_breach_at_cooldown_boundary_triggers_retraining(run, land):
    events_path = land(
        "monitor_events",
        *((n, 1, day, at(n), 0.5, 0.9, 0.0) for n, day in enumerate([0.2, 0.69, 0.7])),
    )
    assert sorted(
        row.days_elapsed
        for row in retraining.apply_retrain_policy(run, events_path).collect()
    ) == [0.2, 0.7]


def test_exporter_reads_stay_bounded_with_idle_model(run, land, monkeypatch):
    batch_ids_per_read = []
    original_read_batches = RangeIndexedTable.read_batches
    monkeypatch.setattr(
        RangeIndexedTable,
        "read_batches",
        lambda table, ids: batch_ids_per_read.append(set(ids))
        or original_read_batches(table, ids),
    )
    for i in range(1, 5):
        idle_model_rows = [prediction(0, 0, model=2)] if i == 1 else []
        log_path = land("prediction_log", prediction(i, 7200 * i), *idle_model_rows)
        feedback_path = land("label_feedback", (i, i, at(7200 * i), 1, "bank"))
    gauges_df = exporter.export_gauges(run, log_path, feedback_path).select(
        "model_id", "as_of", "n_predictions", "n_labelled"
    )
    assert sorted(gauges_df.collect()) == [(1, at(28_800), 1, 1), (2, at(0), 1, 0)]
    assert max(map(len, batch_ids_per_read)) == 2


def test_window_is_retracted_when_its_only_fraud_label_is_corrected(run, land):
    log_path = land(
        "prediction_log",
        *(prediction(i, 0, prob=0.5 if i < 2 else 0.1) for i in range(50)),
    )
    land("label_feedback", *((i, i, at(-1), int(i == 0), "bank") for i in range(50)))
    windows_df = quality.track_model_quality(
        run, log_path, land("label_feedback", (99, 0, at(61), 0, "bank"))
    )
    expected_metrics = (50, 1, 0.5, 2 / 3, 48.5 / 49, "red", "green")
    assert sorted(windows_df.collect()) == [
        (1, at(0), *expected_metrics),
        (1, at(60), *expected_metrics),
    ]


def test_scored_requests_trigger_drift_alert(spark, odd_dir, land, tmp_path, caplog):
    def make_stream_run(name):
        return StreamRun(spark, f"{tmp_path}/{name}")

    body = json.dumps({"transactions": [{"transaction_amt": 900_000}] * 100})
    requests_path = land(
        "score_requests",
        *((minute, at(60 * minute), "/predict/batch", body) for minute in (0, 4, 5)),
    )
    service.run_serving(
        make_stream_run("serving"),
        requests_path,
        table_path(odd_dir, "serving_weights"),
    )
    log_path = f"{tmp_path}/serving/prediction_log"
    reference_path = table_path(odd_dir, "card_transactions")
    with caplog.at_level(logging.WARNING):
        with_reference_df, without_reference_df = run_concurrently(
            spark,
            [
                lambda: drift_gauges.publish_drift_gauges(
                    make_stream_run("gauges"), log_path, reference_path, n_recent=250
                ),
                lambda: drift_gauges.publish_drift_gauges(
                    make_stream_run("blind"), log_path
                ),
            ],
        )
    assert sorted(with_reference_df.select("n_recent", "drift_firing").collect()) == [
        (100, False),
        (200, False),
        (250, True),
    ]
    assert set(without_reference_df.select("max_psi", "drift_firing").collect()) == {
        (None, False)
    }
    assert "drift is not measured" in caplog.text
    transitions_df = alerts.watch_gauges(
        make_stream_run("alerts"), f"{tmp_path}/gauges/metric_samples"
    )
    expected = [("DataDriftCritical", at(240)), ("DataDriftDetected", at(300))]
    assert (
        sorted(transitions_df.select("alertname", "changed_at").collect()) == expected
    )
