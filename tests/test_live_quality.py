"""Tests that streaming model quality metrics are exact while ranking few rows. All data is synthetic."""

from random import Random
from shutil import copytree

import pytest

from riskweave.operators.evaluation import ranking_quality
from riskweave.sources.sql import load_reference_sql
from riskweave.streaming import quality
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import at, write_rows


def prediction(key, prob, second=0, model=1):
    return {
        "prediction_id": key,
        "model_id": model,
        "predicted_at": at(second),
        "logged_at": at(second),
        "prob": prob,
    }


def verdict(key, is_fraud, second=0):
    return key, key, at(second), int(is_fraud), "bank"


@pytest.fixture
def track(spark, tmp_path):
    def write_and_stream(predictions, labels):
        write_rows(tmp_path, "prediction_log", predictions)
        write_rows(tmp_path, "label_feedback", labels)
        return quality.stream_model_quality(spark, str(tmp_path))

    return write_and_stream


def test_ranks_only_reported_windows_and_aggregates_scores_between_frauds(
    track, monkeypatch
):
    ranked_row_counts = []

    def count_and_rank(counts, keys):
        ranked_row_counts.extend(counts.groupBy(*keys).count().drop("as_of").collect())
        return ranking_quality(counts, keys)

    monkeypatch.setattr(quality, "ranking_quality", count_and_rank)
    high_volume = [
        *(prediction(key, key / 200) for key in range(200)),
        prediction(200, 0.75),
    ]
    low_volume = [prediction(key, key / 300, model=2) for key in range(201, 250)]
    windows_df = track(
        high_volume + low_volume,
        [verdict(key, key in (150, 249)) for key in range(250)],
    )
    assert (
        windows_df.select("model_id", "n_labelled", "auc_roc").collect()
        == [(1, 201, 150.5 / 200)] * 60
    )
    assert ranked_row_counts == [(1, 3)] * 60


def test_matches_reference_sql_with_ties_and_label_corrections_across_hours(
    track, odd_dir, tmp_path
):
    rng = Random(5)
    scores = [0.0, -0.0, 0.5, 1.0, *(rng.random() for _ in range(60))]
    seconds = [rng.randrange(4 * 3600) for _ in range(700)]
    predictions = [
        prediction(key, rng.choice(scores), second, key % 2)
        for key, second in enumerate(seconds)
    ]
    labelled_ids = [rng.randrange(700) for _ in range(1400)]
    labels = [
        (
            feedback_id,
            key,
            at(seconds[key] + rng.randrange(-900, 1500)),
            int(rng.random() < 0.05),
            "bank",
        )
        for feedback_id, key in enumerate(labelled_ids)
    ]
    copytree(odd_dir, tmp_path, dirs_exist_ok=True)
    windows_df = track(predictions, labels)
    assert 100 < windows_df.count() < 400
    assert_same_rows(
        windows_df,
        run_sql(load_reference_sql(quality.stream_model_quality), str(tmp_path)),
    )


def test_deduplicates_and_drops_rows_with_null_keys_or_timestamps(track):
    valid = [prediction(key, key / 50) for key in range(50)]
    null_model = [prediction(key, 0.9, model=None) for key in range(50, 100)]
    invalid = [
        prediction(None, 0.9),
        prediction(100, None),
        {**prediction(101, 0.9), "predicted_at": None},
    ]
    labels = [verdict(key, key % 50 == 49) for key in range(102)]
    invalid_labels = [
        (200, None, at(0), 1, None),
        (201, 0, None, 1, None),
        (None, 1, at(0), 1, None),
    ]
    windows_df = track(valid * 2 + null_model + invalid, labels * 2 + invalid_labels)
    assert sorted(windows_df.collect()) == [
        (1, at(60 * n), 50, 1, 1 / 25, 2 / 26, 1.0, "red", "green") for n in range(60)
    ]


@pytest.mark.parametrize(
    ("n_predictions", "n_verdicts", "n_windows"), [(0, 0, 0), (50, 0, 0), (50, 50, 60)]
)
def test_no_windows_for_empty_input_and_null_auc_for_single_class(
    track, n_predictions, n_verdicts, n_windows
):
    predictions = [prediction(key, 0.9) for key in range(n_predictions)]
    windows_df = track(predictions, [verdict(key, True) for key in range(n_verdicts)])
    assert (
        windows_df.select("n_fraud", "auc_roc", "auc_band").collect()
        == [(50, None, None)] * n_windows
    )
