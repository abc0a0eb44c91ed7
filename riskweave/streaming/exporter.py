"""Live gauges for each model, updated incrementally from its predictions and label feedback."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from riskweave.functions.clock import HOUR, from_micros, to_micros
from riskweave.functions.confusion import (
    CONFUSION_COLUMNS,
    DEFAULT_THRESHOLD,
    confusion_counts,
    live_quality_metrics,
)
from riskweave.functions.numbers import EPSILON, finite_or_null
from riskweave.operators.cells import unpivot_numeric
from riskweave.operators.drift import MIN_LIVE_ROWS, Baseline
from riskweave.operators.profiles import missing_cells
from riskweave.sources.batch_tables import BATCH_ID_COLUMN
from riskweave.sources.schemas import AMOUNT_COLUMN, LABEL_COLUMN, REQUEST_FIELDS
from riskweave.sources.storage import exists, materialize
from riskweave.sources.tables import table_path
from riskweave.streaming.labels import is_feedback, verdicts
from riskweave.streaming.runtime import StreamRun

logger = logging.getLogger(__name__)

_JOURNAL_SCHEMA = (
    "prediction_id bigint, t bigint, model_id bigint, prob double, transaction_amt double, n_missing int, "
    "feedback_id bigint, is_fraud int"
)
_WINDOW_SCHEMA = "model_id bigint, window_end bigint, journal_batches array<bigint>"
_GAUGE_SCHEMA = (
    "model_id bigint, as_of timestamp_ntz, n_predictions bigint, amount_mean double, missing_rate double, "
    "n_labelled bigint, recall double, fpr double, amount_psi double"
)


class GaugeExporter:
    """Journals predictions and feedback, and recomputes the gauges of the models affected by each batch.

    A model's window ends at its latest prediction and never moves backwards. The journal batches that overlap the
    window are tracked per model, and its predictions are read from those only. Inactive models are not recomputed,
    since labels timestamped after the window's end cannot change their gauges.
    """

    def __init__(self, run: StreamRun, baseline: Baseline | None, window_micros: int):
        self._baseline = baseline
        self._window = window_micros
        self.journal = run.journal(
            "journal", _JOURNAL_SCHEMA, ranged_by="prediction_id"
        )
        self._windows = run.upsert_table("model_windows", _WINDOW_SCHEMA, ["model_id"])
        self.current = run.upsert_table("gauges", _GAUGE_SCHEMA, ["model_id"])
        self.history = run.append_table(
            "gauge_history", f"{_GAUGE_SCHEMA}, update_no bigint"
        )

    def refresh(self, batch: DataFrame, batch_id: int) -> None:
        """Process one batch and publish the gauges that changed."""
        self.journal.record(batch, batch_id)
        predictions = materialize(self._recent_predictions(batch_id))
        journal_batches = collect_set(BATCH_ID_COLUMN).alias("journal_batches")
        self._windows.write(
            predictions.groupBy("model_id", "window_end").agg(journal_batches), batch_id
        )
        min_id, max_id = predictions.agg(
            F.min("prediction_id"), F.max("prediction_id")
        ).first()
        if min_id is None:
            return
        # A label can arrive arbitrarily long before its prediction, so look up labels by ID rather than by time.
        confusion = self._errors(
            predictions,
            self.journal.between(min_id, max_id, before=batch_id + 1).where(
                is_feedback()
            ),
        )
        gauges = self._with_drift(self._inputs(predictions), predictions).join(
            confusion, "model_id", "left"
        )
        gauges = (
            gauges.fillna(0, list(CONFUSION_COLUMNS))
            .withColumns(live_quality_metrics())
            .select(*self.current.columns)
        )
        self.current.write(gauges.subtract(self.current.read(batch_id)), batch_id)
        self.history.write(
            self.current.read_batch(batch_id).withColumn("update_no", lit(batch_id)),
            batch_id,
        )

    def _recent_predictions(self, batch_id: int) -> DataFrame:
        new_entries = self.journal.read_batch(batch_id)
        prior_windows = self._windows.read(batch_id)
        (min_label_time,) = new_entries.where(is_feedback()).agg(F.min("t")).first()
        relabelled_models = prior_windows.where(
            col("window_end") >= min_label_time
        ).select("model_id")
        affected_models = materialize(
            new_entries.select("model_id").union(relabelled_models).distinct()
        )
        prior_batches = (
            prior_windows.join(affected_models, "model_id")
            .select(explode("journal_batches"))
            .distinct()
            .collect()
        )
        entries = self.journal.read_batches(
            [*(prior_id for (prior_id,) in prior_batches), batch_id]
        )
        predictions = (
            entries.where(~is_feedback())
            .drop("feedback_id", LABEL_COLUMN)
            .join(affected_models, "model_id", "left_semi")
        )
        window_ends = materialize(
            predictions.groupBy("model_id").agg(F.max("t").alias("window_end"))
        )
        in_window = predictions.join(window_ends, "model_id").where(
            col("t") > col("window_end") - self._window
        )
        return in_window.groupBy(*in_window.drop(BATCH_ID_COLUMN).columns).agg(
            F.min(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN)
        )

    @staticmethod
    def _inputs(predictions: DataFrame) -> DataFrame:
        return predictions.groupBy("model_id").agg(
            from_micros(F.max("t")).alias("as_of"),
            count("*").alias("n_predictions"),
            avg(AMOUNT_COLUMN).alias("amount_mean"),
            (avg("n_missing") / len(REQUEST_FIELDS)).alias("missing_rate"),
        )

    @staticmethod
    def _errors(predictions: DataFrame, feedback: DataFrame) -> DataFrame:
        return (
            feedback.select("prediction_id", "t", "feedback_id", LABEL_COLUMN)
            .join(predictions.drop("t"), "prediction_id")
            .where(col("t") <= col("window_end"))
            .groupBy("prediction_id", "model_id", "prob")
            .agg(max_by(LABEL_COLUMN, struct("t", "feedback_id")).alias(LABEL_COLUMN))
            .groupBy("model_id")
            .agg(*confusion_counts(col("prob") >= DEFAULT_THRESHOLD))
        )

    def _with_drift(self, input_stats: DataFrame, predictions: DataFrame) -> DataFrame:
        if self._baseline is None:
            return input_stats.withColumn("amount_psi", lit(None).cast("double"))
        drift = self._baseline.psi(
            unpivot_numeric(predictions, [AMOUNT_COLUMN], "model_id"),
            ["model_id"],
            headroom=EPSILON,
        )
        has_min_rows = col("n_predictions") >= MIN_LIVE_ROWS
        return input_stats.join(drift, "model_id", "left").withColumn(
            "amount_psi", when(has_min_rows, col("psi"))
        )


def export_gauges(
    run: StreamRun,
    predictions_path: str,
    feedback_path: str,
    reference_path: str | None = None,
    window_hours: float = 1.0,
) -> DataFrame:
    """Maintain each model's prediction count, mean amount, missing rate, recall, false positive rate and amount PSI."""
    baseline = None
    if reference_path and exists(run.spark, reference_path):
        baseline = Baseline.of(
            unpivot_numeric(run.spark.read.parquet(reference_path), [AMOUNT_COLUMN]),
            ["column_no"],
        )
    else:
        logger.warning(
            "No reference transactions at %s, so drift is not measured", reference_path
        )
    exporter = GaugeExporter(run, baseline, round(window_hours * HOUR))

    predictions = run.source(predictions_path, "prediction_log").withColumns(
        {
            "t": to_micros("predicted_at"),
            "n_missing": missing_cells(REQUEST_FIELDS),
            AMOUNT_COLUMN: finite_or_null(AMOUNT_COLUMN),
        }
    )
    feedback = verdicts(run, feedback_path).withColumn("t", to_micros("labelled_at"))
    events = predictions.unionByName(feedback, allowMissingColumns=True).select(
        *exporter.journal.columns
    )
    run.process(gauges=(events, exporter.refresh))
    return exporter.current.read()


def stream_metrics_exporter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the predictions and feedback in ``data_dir`` and return each model's live gauges."""
    source_paths = (
        table_path(data_dir, name)
        for name in ("prediction_log", "label_feedback", "card_transactions")
    )
    return export_gauges(StreamRun.catch_up(spark, output_dir), *source_paths)
