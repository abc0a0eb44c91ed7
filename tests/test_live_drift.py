"""Tests that streaming drift gauges are exact while shuffling few rows. All data is synthetic."""

import math
from shutil import copytree

import pytest
from riskweave.sources.batch_tables import UpsertTable
from riskweave.sources.sql import load_reference_sql
from riskweave.streaming import drift_gauges
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import at, write_rows


def prediction(prediction_id, second, amount=10.0, model=1):
    timestamps = {"predicted_at": at(second), "logged_at": at(second)}
    return {
        "prediction_id": prediction_id,
        "model_id": model,
        **timestamps,
        "prob": 0.5,
        "transaction_amt": amount,
    }


@pytest.fixture
def publish(spark, odd_dir, tmp_path):
    def write_and_stream(predictions):
        copytree(odd_dir, tmp_path, dirs_exist_ok=True)
        write_rows(tmp_path, "prediction_log", predictions)
        return drift_gauges.stream_drift_gauges(spark, str(tmp_path))

    return write_and_stream


@pytest.fixture
def rows_given(monkeypatch):
    """Return a function that spies on an operator and returns a list recording each call's input row count."""

    def spy_on(module, name):
        operator, row_counts = getattr(module, name), []

        def count_and_call(df, *args, **kwargs):
            row_counts.append(df.count())
            return operator(df, *args, **kwargs)

        monkeypatch.setattr(module, name, count_and_call)
        return row_counts

    return spy_on


def test_only_high_volume_minutes_are_pruned_and_ranges_track_outliers(
    publish, rows_given, tmp_path
):
    input_row_counts = rows_given(drift_gauges, "first_per_key")
    outliers = {
        150: 1e7,
        900: -1e6,
        1000: math.inf,
        1001: math.nan,
        1002: None,
        2100: 2e6,
        5000: 1e9,
        24_999: 3e6,
    }
    seconds = [key // 5 if key < 4500 else 1000 for key in range(25_000)]
    gauges_df = publish(
        [
            prediction(key, t, outliers.get(key, key % 700 + 1.0))
            for key, t in enumerate(seconds)
        ]
    )
    assert_same_rows(
        gauges_df,
        run_sql(load_reference_sql(drift_gauges.stream_drift_gauges), str(tmp_path)),
    )
    assert input_row_counts == [20_500]


def test_retains_latest_inputs_per_model_without_join(publish, monkeypatch, capsys):
    original_write = UpsertTable.write
    retained_ids = {}

    def explain_and_write(table, rows, batch_id):
        if table.path.endswith("/recent_inputs"):
            rows.explain()
            retained_ids.update(
                rows.selectExpr(
                    "model_id", "sort_array(inputs.prediction_id)"
                ).collect()
            )
        original_write(table, rows, batch_id)

    monkeypatch.setattr(UpsertTable, "write", explain_and_write)
    publish([prediction(key, key, model=1 if key < 2100 else 2) for key in range(2103)])
    assert retained_ids == {1: list(range(100, 2100)), 2: [2100, 2101, 2102]}
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Join" not in plan


def test_deduplicates_and_drops_rows_with_null_model_or_timestamp(publish):
    valid = [prediction(key, 0, 10.0 if key < 50 else None) for key in range(100)]
    null_model = [prediction(key, 0, model=None) for key in range(100, 200)]
    null_timestamp = [
        {**prediction(key, 0, model=2), "logged_at": None} for key in range(200, 300)
    ]
    gauges_df = publish(
        [*valid, *valid, prediction(None, 0, None), *null_model, *null_timestamp]
    )
    assert gauges_df.collect() == [(1, at(0), 101, None, 0, None, False)]


def test_empty_prediction_log_produces_no_gauges(publish):
    assert publish([]).collect() == []
