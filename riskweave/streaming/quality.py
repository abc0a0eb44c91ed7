"""Streaming precision, F1 and ROC AUC per model, computed from the ground truth known as of each minute."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    sequence,
    stack,
    struct,
)

from riskweave.functions.clock import (
    HOUR,
    MINUTE,
    ceil_to_interval,
    floor_to_interval,
    from_micros,
    to_micros,
)
from riskweave.functions.confusion import DEFAULT_THRESHOLD, MIN_LIVE_LABELS, quality
from riskweave.functions.labels import band
from riskweave.operators.evaluation import (
    with_class_indicators,
    ranking_quality,
    count_by_score,
)
from riskweave.operators.running import with_running_totals
from riskweave.session import get_shuffle_parallelism
from riskweave.sources.schemas import LABEL_COLUMN
from riskweave.sources.storage import materialize
from riskweave.sources.tables import table_path
from riskweave.streaming.labels import is_feedback, verdicts
from riskweave.streaming.runtime import StreamRun

# Source metric and thresholds for each band column. Values below the first threshold are red.
BANDS = {
    "precision_band": ("precision_score", [(0.70, "yellow"), (0.85, "green")]),
    "auc_band": ("auc_roc", [(0.85, "yellow"), (0.90, "green")]),
}

_WINDOW_KEYS = ["model_id", "as_of"]
_MODEL_HOUR_KEYS = ["model_id", "hour"]
_QUALITY_SCHEMA = (
    "model_id bigint, as_of timestamp_ntz, n_labelled bigint, n_fraud bigint, precision_score double, f1 double, "
    "auc_roc double, precision_band string, auc_band string"
)
_PREDICTION_SCHEMA = (
    "prediction_id bigint, model_id bigint, score double, first_minute bigint"
)
_FEEDBACK_SCHEMA = "prediction_id bigint, t bigint, feedback_id bigint, is_fraud int"


def _last_minute() -> Column:
    return col("first_minute") + (HOUR - MINUTE)


def _explode_minutes(first: Column | str, last: Column | str) -> Column:
    return explode(sequence(first, last, lit(MINUTE))).alias("as_of")


def build_label_intervals(
    predictions_df: DataFrame, feedback_df: DataFrame
) -> DataFrame:
    """Return each label's validity interval (``since`` to ``until``), clipped to its prediction's windows.

    Only the latest label per minute is kept, so a prediction has at most 60 intervals however often it is relabelled.
    """
    since = greatest(ceil_to_interval(col("t"), MINUTE), "first_minute").alias("since")
    next_since = lead("since").over(
        Window.partitionBy("prediction_id").orderBy("since")
    )
    return (
        predictions_df.join(feedback_df, "prediction_id")
        .where(col("t") <= _last_minute())
        .groupBy(*predictions_df.columns, since)
        .agg(max_by(LABEL_COLUMN, struct("t", "feedback_id")).alias(LABEL_COLUMN))
        .withColumn("until", coalesce(next_since - MINUTE, _last_minute()))
    )


def _split_intervals_by_hour(intervals_df: DataFrame) -> DataFrame:
    """Split each interval into one segment per clock ``hour`` that it overlaps."""
    segments_df = intervals_df.withColumn(
        "hour",
        explode(sequence(floor_to_interval(col("since"), HOUR), "until", lit(HOUR))),
    )
    hour_end = col("hour") + (HOUR - MINUTE)
    return segments_df.withColumns(
        {"since": greatest("since", "hour"), "until": least("until", hour_end)}
    )


def _sum_by_minute(
    segments_df: DataFrame, keys: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Sum ``count_columns`` per key over the segments active at each ``as_of`` minute, omitting all-zero rows.

    Each segment emits a positive delta at its first minute and a negative delta after its last. Only these deltas are
    shuffled, and a key has at most one per minute of its hour, regardless of data volume.
    """
    boundaries = stack(lit(2), "since", lit(1), col("until") + MINUTE, lit(-1)).alias(
        "minute", "sign"
    )
    window_spec = Window.partitionBy(*keys).orderBy("minute")
    running_totals = {name: F.sum(name).over(window_spec) for name in count_columns}
    return (
        segments_df.select(*keys, *count_columns, boundaries)
        .groupBy(*keys, "minute")
        .agg(*[F.sum(col("sign") * col(name)).alias(name) for name in count_columns])
        # The deltas explode into one row per minute, so don't let their small input size determine the task count.
        .repartition(get_shuffle_parallelism(segments_df.sparkSession), *keys)
        .withColumns(
            {**running_totals, "until": lead("minute").over(window_spec) - MINUTE}
        )
        .where(greatest(*count_columns) > 0)
        .select(*keys, *count_columns, _explode_minutes("minute", "until"))
    )


def compute_window_counts(intervals_df: DataFrame, affected_df: DataFrame) -> DataFrame:
    """Compute label and confusion counts for each labelled window that ends in an affected interval of its model."""
    flagged = (col("score") >= DEFAULT_THRESHOLD).cast("int")
    positives = col("frauds")
    negatives = col("honest")
    count_exprs = {
        "n_labelled": positives + negatives,
        "n_fraud": positives,
        "tp": positives * flagged,
        "fp": negatives * flagged,
    }
    count_columns = [*count_exprs, "touches"]
    markers_df = affected_df.withColumn("touches", lit(1))
    combined_df = (
        with_class_indicators(intervals_df)
        .withColumns(count_exprs)
        .unionByName(markers_df, allowMissingColumns=True)
        .fillna(0, count_columns)
    )
    return (
        _sum_by_minute(
            _split_intervals_by_hour(combined_df), _MODEL_HOUR_KEYS, count_columns
        )
        .where(
            col("model_id").isNotNull() & (col("touches") > 0) & (col("n_labelled") > 0)
        )
        .select(*_WINDOW_KEYS, *count_exprs, (col("n_fraud") - col("tp")).alias("fn"))
    )


def compute_rank_counts(intervals_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Return materialized ``frauds`` and ``honest`` counts per window and score rank (as ``score``).

    The result may also include windows that fall between the requested ones.

    AUC depends only on how scores are ordered relative to the fraud scores. Each score is therefore replaced by its
    rank among the model's fraud scores in that clock hour's windows, which collapses all non-fraud scores between two
    consecutive fraud scores into one row.
    """
    hour = floor_to_interval(col("as_of"), HOUR).alias("hour")
    bounds_df = windows_df.groupBy("model_id", hour).agg(
        F.min("as_of").alias("first"), F.max("as_of").alias("last")
    )
    segments_df = materialize(
        _split_intervals_by_hour(intervals_df)
        .join(materialize(bounds_df), _MODEL_HOUR_KEYS)
        .withColumns(
            {"since": greatest("since", "first"), "until": least("until", "last")}
        )
        .where(col("since") <= col("until"))
        .drop("first", "last")
    )
    # Count lower fraud scores twice and equal ones once, so ties get a rank distinct from the adjacent scores.
    rank = (2 * col("running_frauds") - col("frauds")).alias("rank")
    totals_df = with_running_totals(
        count_by_score(segments_df, _MODEL_HOUR_KEYS),
        _MODEL_HOUR_KEYS,
        "score",
        ["frauds"],
    )
    ranked_df = segments_df.join(
        totals_df.select(*_MODEL_HOUR_KEYS, "score", rank), [*_MODEL_HOUR_KEYS, "score"]
    )
    counts_df = _sum_by_minute(
        with_class_indicators(ranked_df),
        [*_MODEL_HOUR_KEYS, "rank"],
        ["frauds", "honest"],
    )
    return materialize(
        counts_df.select(*_WINDOW_KEYS, col("rank").alias("score"), "frauds", "honest")
    )


def compute_window_quality(intervals_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Compute quality metrics and bands from the materialized output of ``compute_window_counts``.

    Windows with too few labels or no fraud are marked ``retracted``.
    """
    insufficient_labels = (col("n_labelled") < MIN_LIVE_LABELS) | (col("n_fraud") == 0)
    eligible_df = windows_df.where(~insufficient_labels)
    auc_df = ranking_quality(
        compute_rank_counts(intervals_df, eligible_df), _WINDOW_KEYS
    ).select(*_WINDOW_KEYS, "auc_roc")
    metrics_df = eligible_df.join(auc_df, _WINDOW_KEYS).unionByName(
        windows_df.where(insufficient_labels), allowMissingColumns=True
    )
    bands = {
        name: band(F.round(metric, 6), "red", thresholds)
        for name, (metric, thresholds) in BANDS.items()
    }
    return metrics_df.withColumns(quality()).withColumns(
        {**bands, "retracted": insufficient_labels}
    )


class QualityTracker:
    """Journals predictions by time and labels by prediction ID, and recomputes the windows each batch affects."""

    def __init__(self, run: StreamRun):
        self._predictions = run.journal(
            "predictions", _PREDICTION_SCHEMA, ranged_by="first_minute"
        )
        self._verdicts = run.journal(
            "verdicts", _FEEDBACK_SCHEMA, ranged_by="prediction_id"
        )
        self.table = run.retractable_table(
            "model_quality", _QUALITY_SCHEMA, _WINDOW_KEYS
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of predictions and feedback, retracting windows that relabelling leaves without fraud."""
        self._predictions.record(batch_df.where(~is_feedback()), batch_id)
        self._verdicts.record(batch_df.where(is_feedback()), batch_id)
        affected_df = materialize(self._touched_windows(batch_id))
        first, last = affected_df.agg(
            F.min("since") - (HOUR - MINUTE), F.max("until")
        ).first()
        if first is None:
            return
        predictions_df = materialize(self._predicted_between(first, last, batch_id))
        id_range = predictions_df.agg(
            F.min("prediction_id"), F.max("prediction_id")
        ).first()
        intervals_df = build_label_intervals(
            predictions_df, self._verdicts.between(*id_range, before=batch_id + 1)
        )
        intervals_df = materialize(
            intervals_df.select("model_id", "score", LABEL_COLUMN, "since", "until")
        )
        metrics_df = compute_window_quality(
            intervals_df, materialize(compute_window_counts(intervals_df, affected_df))
        )
        self.table.write(metrics_df.withColumn("as_of", from_micros("as_of")), batch_id)

    def _predicted_between(self, first: int, last: int, batch_id: int) -> DataFrame:
        return (
            self._predictions.between(first, last, batch_id + 1)
            .select(*self._predictions.columns)
            .distinct()
        )

    def _touched_windows(self, batch_id: int) -> DataFrame:
        """Return the windows affected by a batch, as possibly overlapping ``since`` to ``until`` minute intervals.

        These are the windows of new predictions, and of earlier predictions that receive a label timestamped before
        their last window ends.
        """
        affected_df = self._predictions.read_batch(batch_id)
        feedback_df = self._verdicts.read_batch(batch_id)
        (min_label_time,) = feedback_df.agg(F.min("t")).first()
        if min_label_time is not None:
            candidates_df = self._predictions.between(
                min_label_time - HOUR, sys.maxsize, before=batch_id
            )
            affected_df = affected_df.unionByName(
                candidates_df.join(feedback_df, "prediction_id", "left_semi").select(
                    *affected_df.columns
                )
            )
        minutes_df = affected_df.select("model_id", "first_minute").distinct()
        return minutes_df.select(
            "model_id",
            col("first_minute").alias("since"),
            _last_minute().alias("until"),
        )


def track_model_quality(
    run: StreamRun, predictions_path: str, feedback_path: str
) -> DataFrame:
    """Maintain each model's per-minute precision, F1 and AUC over the trailing hour. Late data updates past windows."""
    tracker = QualityTracker(run)
    predictions_df = run.source(predictions_path, "prediction_log").where(
        col("prob").between(0.0, 1.0)
    )
    first_minute = ceil_to_interval(to_micros("predicted_at"), MINUTE).alias(
        "first_minute"
    )
    predictions_df = predictions_df.select(
        "prediction_id", "model_id", col("prob").alias("score"), first_minute
    )
    feedback_df = (
        verdicts(run, feedback_path)
        .withColumn("t", to_micros("labelled_at"))
        .drop("labelled_at", "channel")
    )
    run.process(
        quality=(
            predictions_df.unionByName(feedback_df, allowMissingColumns=True),
            tracker.absorb,
        )
    )
    return tracker.table.read()


def stream_model_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the predictions and feedback in ``data_dir`` and return each model's per-minute precision, F1 and AUC."""
    predictions_path = table_path(data_dir, "prediction_log")
    feedback_path = table_path(data_dir, "label_feedback")
    return track_model_quality(
        StreamRun.catch_up(spark, output_dir), predictions_path, feedback_path
    )
