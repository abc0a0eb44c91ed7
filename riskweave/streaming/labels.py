"""Streaming ground truth: the latest label per prediction, time-bounded label matching, and live recall."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from riskweave.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    floor_to_interval,
    from_micros,
    to_micros,
)
from riskweave.functions.confusion import (
    CONFUSION_COLUMNS,
    DEFAULT_THRESHOLD,
    confusion_counts,
    live_quality_metrics,
)
from riskweave.session import run_concurrently
from riskweave.sources.batch_tables import BATCH_ID_COLUMN
from riskweave.sources.schemas import LABEL_COLUMN
from riskweave.sources.storage import materialize
from riskweave.sources.tables import table_path
from riskweave.streaming.predictions import explode_sliding_windows, is_logged_on_time
from riskweave.streaming.runtime import StreamRun

# Maximum event-time delay between a prediction and a matching label.
MATCH_HORIZON = HOUR

_GROUND_TRUTH_SCHEMA = (
    "prediction_id bigint, feedback_id bigint, labelled_at timestamp_ntz, is_fraud int, channel string, "
    "first_labelled_at timestamp_ntz, disputed boolean"
)
_JOURNAL_SCHEMA = "prediction_id bigint, t bigint, model_id bigint, prob double, feedback_id bigint, is_fraud int"
_UNMATCHED_SCHEMA = (
    "prediction_id bigint, predicted_at timestamp_ntz, model_id bigint, prob double"
)
_LABELLED_SCHEMA = (
    f"{_UNMATCHED_SCHEMA}, feedback_id bigint, is_fraud int, delay_seconds double"
)
_RECALL_SCHEMA = (
    "model_id bigint, window_start timestamp_ntz, n_labelled bigint, tp bigint, fp bigint, tn bigint, fn bigint, "
    "recall double, fpr double"
)


def verdicts(run: StreamRun, feedback_path: str) -> DataFrame:
    """Read the feedback stream, keeping only rows with a valid label (0 or 1)."""
    return run.source(feedback_path, "label_feedback").where(
        col(LABEL_COLUMN).isin(0, 1)
    )


def is_feedback() -> Column:
    """Return a predicate that selects the feedback rows from a union of predictions and feedback."""
    return col("feedback_id").isNotNull()


def maintain_ground_truth(run: StreamRun, feedback_path: str) -> DataFrame:
    """Upsert each prediction's latest label, the time it was first labelled, and whether its labels conflict."""
    table = run.upsert_table("ground_truth", _GROUND_TRUTH_SCHEMA, ["prediction_id"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.withColumns(
            {"first_labelled_at": col("labelled_at"), "disputed": lit(False)}
        )
        merged_df = (
            updates_df.unionByName(table.lookup(batch_df, before=batch_id))
            .groupBy("prediction_id")
            .agg(
                F.max(
                    struct("labelled_at", "feedback_id", LABEL_COLUMN, "channel")
                ).alias("latest"),
                F.min("first_labelled_at").alias("first_labelled_at"),
                (
                    bool_or("disputed") | (F.min(LABEL_COLUMN) != F.max(LABEL_COLUMN))
                ).alias("disputed"),
            )
        )
        table.write(merged_df.select("*", "latest.*"), batch_id)

    run.process(ground_truth=(verdicts(run, feedback_path), upsert_batch))
    return table.read()


class LabelMatcher:
    """Matches each prediction to its earliest label within ``MATCH_HORIZON``.

    Both streams are appended to one journal, and each batch recomputes the matches for the time range it affects. A
    watermarked stream-stream join would drop late labels and never emit the final unmatched predictions. With the
    journal, either stream can lag by any amount.

    After every batch, each prediction is in exactly one of ``labelled`` and ``unmatched``. It moves from
    ``unmatched`` to ``labelled`` when its label arrives.
    """

    def __init__(self, run: StreamRun):
        self._run = run
        self._journal = run.journal("journal", _JOURNAL_SCHEMA, ranged_by="t")
        self.labelled = run.upsert_table(
            "labelled", _LABELLED_SCHEMA, ["prediction_id", "predicted_at"]
        )
        self.unmatched = run.retractable_table(
            "unmatched", _UNMATCHED_SCHEMA, ["prediction_id"]
        )

    def arrivals(self, predictions_path: str, feedback_path: str) -> DataFrame:
        """Return the union of the on-time prediction stream and the feedback stream, in the journal's schema."""
        predictions_df = self._run.source(predictions_path, "prediction_log").where(
            is_logged_on_time()
        )
        feedback_df = verdicts(self._run, feedback_path).withColumn(
            "t", to_micros("labelled_at")
        )
        events_df = predictions_df.withColumn(
            "t", to_micros("predicted_at")
        ).unionByName(feedback_df, allowMissingColumns=True)
        return events_df.select(*self._journal.columns)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the journal and update the ``labelled`` and ``unmatched`` tables."""
        time_range = self._journal.record(batch_df, batch_id)
        if time_range is None:
            return
        start, end = time_range
        pairs_df = materialize(self._pairs(start - MATCH_HORIZON, end, batch_id))
        is_new = col(BATCH_ID_COLUMN) == batch_id
        match = col("match")
        delay = (match["t"] - col("t")) / SECOND
        matched_df = pairs_df.where(
            match.isNotNull() & (is_new | (match[BATCH_ID_COLUMN] == batch_id))
        ).withColumns(
            {
                "feedback_id": match["feedback_id"],
                LABEL_COLUMN: match[LABEL_COLUMN],
                "delay_seconds": delay,
            }
        )
        unmatched_changes_df = pairs_df.where(
            when(is_new, match.isNull()).otherwise(match[BATCH_ID_COLUMN] == batch_id)
        )
        run_concurrently(
            self._run.spark,
            [
                lambda: self.labelled.write(matched_df, batch_id),
                lambda: self.unmatched.write(
                    unmatched_changes_df.withColumn("retracted", match.isNotNull()),
                    batch_id,
                ),
            ],
        )

    def outcomes(self) -> DataFrame:
        """Return every prediction in the journal with its matched label, if any."""
        predictions_df = (
            self._journal.read()
            .where(~is_feedback())
            .select("prediction_id", "model_id")
            .distinct()
        )
        match_columns = ["feedback_id", LABEL_COLUMN, "delay_seconds"]
        joined_df = predictions_df.join(
            self.labelled.read().select("prediction_id", *match_columns),
            "prediction_id",
            "left",
        )
        return joined_df.select(
            "prediction_id",
            "model_id",
            col("feedback_id").isNotNull().alias("matched"),
            *match_columns,
        )

    def _pairs(self, start: int, end: int, batch_id: int) -> DataFrame:
        """Return the predictions in a time range, with the earliest label within the horizon as ``match``.

        Both the prediction and its match carry the ID of the batch in which they first appeared.
        """
        events_df = (
            self._journal.between(start, end + MATCH_HORIZON, before=batch_id + 1)
            .groupBy(*self._journal.columns)
            .agg(F.min(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN))
        )
        predictions_df = events_df.where(~is_feedback() & (col("t") <= end)).drop(
            "feedback_id", LABEL_COLUMN
        )
        label_struct = struct("t", "feedback_id", LABEL_COLUMN, BATCH_ID_COLUMN).alias(
            "verdict"
        )
        within_horizon = col("verdict.t").between(col("t"), col("t") + MATCH_HORIZON)
        return (
            predictions_df.join(
                events_df.where(is_feedback()).select("prediction_id", label_struct),
                "prediction_id",
                "inner",
            )
            .where(within_horizon)
            .unionByName(predictions_df, allowMissingColumns=True)
            .groupBy(*predictions_df.columns)
            .agg(F.min("verdict").alias("match"))
            .withColumn("predicted_at", from_micros("t"))
        )


def match_labels(
    run: StreamRun, predictions_path: str, feedback_path: str
) -> DataFrame:
    """Match each prediction to its earliest label within one hour, and track unmatched predictions separately."""
    matcher = LabelMatcher(run)
    run.process(
        label_matching=(
            matcher.arrivals(predictions_path, feedback_path),
            matcher.absorb,
        )
    )
    return matcher.outcomes()


def track_recall(
    run: StreamRun, predictions_path: str, feedback_path: str
) -> DataFrame:
    """Maintain each model's recall and false-positive rate over one-hour windows that slide every minute."""
    matcher = LabelMatcher(run)
    table = run.upsert_table(
        "recall_windows", _RECALL_SCHEMA, ["model_id", "window_start"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        matcher.absorb(batch_df, batch_id)
        if batch_id not in matcher.labelled.batch_ids():
            return
        t = to_micros("predicted_at")
        start, end = (
            matcher.labelled.read_batch(batch_id).agg(F.min(t), F.max(t)).first()
        )
        if start is None:
            return
        in_affected_range = col("predicted_at").between(
            from_micros(lit(start - HOUR)), from_micros(lit(end + HOUR))
        )
        windows_df = (
            matcher.labelled.read(where_key=in_affected_range)
            .groupBy("model_id", floor_to_interval(t, MINUTE).alias("minute"))
            .agg(*confusion_counts(col("prob") >= DEFAULT_THRESHOLD))
            .select("*", explode_sliding_windows(col("minute")))
            .where(col("window_start").between(start - HOUR, end))
            .groupBy("model_id", "window_start")
            .agg(*[F.sum(name).alias(name) for name in CONFUSION_COLUMNS])
        )
        table.write(
            windows_df.withColumns(
                {"window_start": from_micros("window_start"), **live_quality_metrics()}
            ),
            batch_id,
        )

    run.process(
        recall=(matcher.arrivals(predictions_path, feedback_path), process_batch)
    )
    return table.read().where(col("recall").isNotNull())


def stream_label_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feedback in ``data_dir`` and return the ground truth for each labelled prediction."""
    return maintain_ground_truth(
        StreamRun.catch_up(spark, output_dir), table_path(data_dir, "label_feedback")
    )


def stream_label_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the predictions and feedback in ``data_dir`` and return each prediction's matched label, if any."""
    predictions_path = table_path(data_dir, "prediction_log")
    feedback_path = table_path(data_dir, "label_feedback")
    return match_labels(
        StreamRun.catch_up(spark, output_dir), predictions_path, feedback_path
    )


def stream_recall_fpr(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the predictions and feedback in ``data_dir`` and return each model's sliding-window recall and FPR."""
    predictions_path = table_path(data_dir, "prediction_log")
    feedback_path = table_path(data_dir, "label_feedback")
    return track_recall(
        StreamRun.catch_up(spark, output_dir), predictions_path, feedback_path
    )
