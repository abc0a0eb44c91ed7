"""Per-minute drift gauges over a sliding window of each model's latest inputs, and the associated drift alert."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from riskweave.functions.clock import MINUTE, ceil_to_interval, from_micros
from riskweave.functions.labels import name_at_index
from riskweave.functions.numbers import EPSILON, bin_index, is_finite
from riskweave.functions.wide import to_double_array
from riskweave.operators.cells import unpivot_numeric
from riskweave.operators.drift import (
    ALERT_LIMIT,
    BINS,
    MIN_LIVE_ROWS,
    RECENT_INPUTS,
    Baseline,
    drift_gauges,
)
from riskweave.operators.ranks import first_per_key
from riskweave.session import get_shuffle_parallelism
from riskweave.sources.schemas import FEED_SCHEMAS, NUMERIC_REQUEST_FIELDS
from riskweave.sources.storage import exists, materialize
from riskweave.sources.tables import table_path
from riskweave.streaming.predictions import build_deduplicated_flow
from riskweave.streaming.runtime import StreamRun

logger = logging.getLogger(__name__)

# The alert fires once the maximum PSI has exceeded its threshold for this long.
ALERT_HOLD_DURATION = 5 * MINUTE
GAUGE_METRIC_NAMES = {
    "max_psi": "fraud_feature_psi_score",
    "n_drifted": "fraud_drifted_features_count",
    "card_psi": "fraud_card_features_psi",
}

# If a model's inputs in one minute exceed this multiple of the window size, prune them before the single-task sort.
_DENSE_THRESHOLD = 10

_WINDOW_KEYS = ["model_id", "minute"]
# Like the minute, the sequence number of a window's last input uniquely identifies it within a model.
_WINDOW_END_KEYS = ["model_id", "end"]
_INPUT_FIELDS = ("logged", "prediction_id", "features")
_GAUGE_SCHEMA = (
    "model_id bigint, as_of timestamp_ntz, n_recent bigint, max_psi double, n_drifted int, card_psi double, "
    "drift_firing boolean"
)
_RECENT_SCHEMA = (
    "model_id bigint, minute bigint, "
    "inputs array<struct<logged: bigint, prediction_id: bigint, features: array<double>>>"
)
_ALERT_SCHEMA = (
    "model_id bigint, last_minute bigint, last_since bigint, since_before_last bigint"
)


class DriftGaugeTracker:
    """Stores each model's latest inputs and alert state between batches, and computes all minutes of a batch at once.

    A model's inputs get sequence numbers in log order, so each minute's window is a range of numbers. That range spans
    at most two window-sized blocks and is joined only with those, so no task needs more than a block of a model's
    inputs at a time.
    """

    def __init__(self, run: StreamRun, baseline: Baseline | None, size: int):
        self._baseline, self._size = baseline, size
        self._recent = run.upsert_table("recent_inputs", _RECENT_SCHEMA, ["model_id"])
        self._alerts = run.upsert_table("drift_alerts", _ALERT_SCHEMA, ["model_id"])
        self.gauges = run.upsert_table(
            "drift_gauges", _GAUGE_SCHEMA, ["model_id", "as_of"]
        )
        sample_keys = ["metric", "instance", "label_set", "sampled_at"]
        self.samples = run.upsert_table(
            "metric_samples", FEED_SCHEMAS["metric_samples"], sample_keys
        )

    def absorb(self, predictions: DataFrame, batch_id: int) -> None:
        """Publish gauges for each minute in the batch. Late predictions count toward the model's latest minute."""
        prior_state = self._recent.lookup(predictions, before=batch_id)
        minute = greatest(ceil_to_interval(col("logged"), MINUTE), "minute").alias(
            "minute"
        )
        new_inputs = predictions.join(
            prior_state.drop("inputs"), "model_id", "left"
        ).select("model_id", minute, *_INPUT_FIELDS)
        prior_inputs = prior_state.select(
            *_WINDOW_KEYS, inline("inputs"), lit(False).alias("is_new")
        )
        all_inputs = new_inputs.withColumn("is_new", lit(True)).unionByName(
            prior_inputs
        )
        window_ends = self._ends(all_inputs)
        inputs = self._numbered(all_inputs, window_ends)

        latest_inputs = inputs.withColumnsRenamed(
            {"last_minute": "minute", "last_end": "end"}
        ).where(self._in_window())
        self._recent.write(
            latest_inputs.groupBy(*_WINDOW_KEYS).agg(
                collect_list(struct(*_INPUT_FIELDS)).alias("inputs")
            ),
            batch_id,
        )

        eligible = (
            window_ends.where(col("is_new") & (col("end") >= MIN_LIVE_ROWS))
            .select(*_WINDOW_KEYS, "end")
            .dropna()
        )
        windows = materialize(
            eligible.withColumn("n_recent", least("end", lit(self._size)))
        )
        evaluated = materialize(
            self._with_alert(self._with_drift(windows, inputs), batch_id)
        )
        latest_state = F.max(struct("minute", "since", "since_before")).alias("state")
        alert_states = (
            evaluated.groupBy("model_id")
            .agg(latest_state)
            .select("model_id", "state.*")
        )
        self._alerts.write(alert_states.toDF(*self._alerts.columns), batch_id)
        self.gauges.write(
            evaluated.withColumn("as_of", from_micros("minute")), batch_id
        )
        self.samples.write(
            _gauges_to_samples(self.gauges.read_batch(batch_id)), batch_id
        )

    def _ends(self, inputs: DataFrame) -> DataFrame:
        """Materialize each minute's input ``count``, whether any input ``is_new``, and its ``end`` sequence number.

        ``last_minute`` and ``last_end`` refer to the model's latest minute.
        """
        minutes = inputs.groupBy(*_WINDOW_KEYS).agg(
            count("*").alias("count"), bool_or("is_new").alias("is_new")
        )
        model_window = Window.partitionBy("model_id")
        n_retained = F.sum(least("count", lit(self._size)))
        last_columns = {
            "last_minute": F.max("minute").over(model_window),
            "last_end": n_retained.over(model_window),
        }
        return materialize(
            minutes.withColumn(
                "end", n_retained.over(model_window.orderBy("minute"))
            ).withColumns(last_columns)
        )

    def _numbered(self, inputs: DataFrame, window_ends: DataFrame) -> DataFrame:
        """Materialize the inputs that fall in any window, with their ``number``, ``last_minute`` and ``last_end``."""
        latest_first = [desc("logged"), desc("prediction_id")]
        hot_keys = materialize(
            window_ends.where(col("count") > _DENSE_THRESHOLD * self._size).select(
                *_WINDOW_KEYS
            )
        )
        regular, skewed = (
            inputs.join(hot_keys, _WINDOW_KEYS, how)
            for how in ("left_anti", "left_semi")
        )
        pruned = regular.unionByName(
            first_per_key(
                skewed, _WINDOW_KEYS, latest_first, self._size, "prediction_id"
            )
        )
        offset_from_end = (
            row_number().over(Window.partitionBy(*_WINDOW_KEYS).orderBy(*latest_first))
            - 1
        )
        retained = pruned.withColumn("back", offset_from_end).where(
            col("back") < self._size
        )
        numbered = retained.join(window_ends, _WINDOW_KEYS).withColumn(
            "number", col("end") - col("back")
        )
        return materialize(
            numbered.select(
                "model_id", *_INPUT_FIELDS, "number", "last_minute", "last_end"
            )
        )

    def _in_window(self) -> Column:
        return col("number").between(col("end") - self._size + 1, col("end"))

    def _with_inputs(self, windows: DataFrame, inputs: DataFrame) -> DataFrame:
        end_block = floor(col("end") / self._size)
        window_blocks = windows.withColumn(
            "block", explode(array(end_block - 1, end_block))
        ).where(col("block") >= 0)
        input_blocks = inputs.withColumn("block", floor(col("number") / self._size))
        # The join fans out, so repartition explicitly rather than let Spark size tasks from the small input.
        repartitioned = input_blocks.repartition(
            get_shuffle_parallelism(inputs.sparkSession), "model_id", "block"
        )
        # Force a sort-merge join: materialized windows compress so well that Spark would broadcast millions of them.
        return (
            window_blocks.hint("merge")
            .join(repartitioned, ["model_id", "block"])
            .where(self._in_window())
        )

    def _ranges(self, windows: DataFrame, inputs: DataFrame) -> DataFrame:
        """Compute the ``low`` edge and ``width`` of the bins for each window and feature.

        Only values outside the reference bounds widen a range, so the lower bound is a placeholder for all the others.
        """
        # The bounds have one row per feature, so they are safe to broadcast.
        bounds = broadcast(self._baseline.bounds)
        value = col("value")
        out_of_bounds = (
            inputs.select(
                "model_id", "number", posexplode("features").alias("column_no", "value")
            )
            .join(bounds, "column_no")
            .where(is_finite(value) & ~value.between(col("floor"), col("ceiling")))
        )
        repartitioned = windows.repartition(
            get_shuffle_parallelism(windows.sparkSession), *_WINDOW_END_KEYS
        )
        placeholders = repartitioned.crossJoin(bounds).withColumn("value", col("floor"))
        cells = self._with_inputs(windows, out_of_bounds).unionByName(
            placeholders, allowMissingColumns=True
        )
        return self._baseline.joint_ranges(cells, _WINDOW_END_KEYS, EPSILON).drop(
            "n_values"
        )

    def _with_drift(self, windows: DataFrame, inputs: DataFrame) -> DataFrame:
        if self._baseline is None:
            null_psi = lit(None).cast("double")
            return windows.withColumns(
                {"max_psi": null_psi, "n_drifted": lit(0), "card_psi": null_psi}
            )
        ranges = self._ranges(windows, inputs)
        value = get("features", "column_no")
        binned = (
            self._with_inputs(ranges, inputs)
            .where(is_finite(value))
            .withColumns(
                {
                    "bin_no": bin_index(value, col("low"), col("width"), BINS),
                    "n_current": lit(1),
                }
            )
        )
        drift = self._baseline.psi_of_bins(binned, ranges, _WINDOW_END_KEYS)
        metrics = drift.groupBy(*_WINDOW_END_KEYS).agg(
            *drift_gauges(name_at_index(NUMERIC_REQUEST_FIELDS, "column_no"))
        )
        return windows.join(metrics, _WINDOW_END_KEYS, "left").fillna(0, ["n_drifted"])

    def _with_alert(self, gauges: DataFrame, batch_id: int) -> DataFrame:
        """Add ``since``, the start of the current streak of threshold breaches, and ``drift_firing``.

        A batch may recompute the model's last minute, so the state before that minute is stored as well.
        """
        model_window = Window.partitionBy("model_id").orderBy("minute")
        minute = col("minute")
        is_breach = coalesce(col("max_psi") > ALERT_LIMIT, lit(False))
        is_recomputed = F.min(minute).over(model_window) == col("last_minute")
        breach_start = when(
            is_breach
            & ~coalesce(lag(is_breach).over(model_window), col("carried").isNotNull()),
            minute,
        )
        previous_since = when(
            row_number().over(model_window) == 1, col("carried")
        ).otherwise(lag("since").over(model_window))
        return (
            gauges.join(self._alerts.read(batch_id), "model_id", "left")
            .withColumn(
                "carried",
                when(is_recomputed, col("since_before_last")).otherwise(
                    col("last_since")
                ),
            )
            .withColumn("begins", breach_start)
            .withColumn(
                "since",
                when(
                    is_breach, coalesce(F.max("begins").over(model_window), "carried")
                ),
            )
            .withColumns(
                {
                    "since_before": previous_since,
                    "drift_firing": is_breach
                    & (minute - col("since") >= ALERT_HOLD_DURATION),
                }
            )
        )


def _gauges_to_samples(gauges: DataFrame) -> DataFrame:
    readings = [
        col(name).cast("double").alias(metric)
        for name, metric in GAUGE_METRIC_NAMES.items()
    ]
    samples = gauges.select("model_id", "as_of", *readings).unpivot(
        ["model_id", "as_of"], None, "metric", "reading"
    )
    series_exprs = (
        "'model-exporter' as job",
        "'model-' || model_id as instance",
        "'' as label_set",
    )
    return samples.selectExpr("metric", *series_exprs, "as_of as sampled_at", "reading")


def publish_drift_gauges(
    run: StreamRun,
    predictions_path: str,
    reference_path: str | None = None,
    n_recent: int = RECENT_INPUTS,
) -> DataFrame:
    """Publish each model's maximum PSI, drifted feature count and card PSI per minute, also as metric samples."""
    baseline = None
    if reference_path and exists(run.spark, reference_path):
        cells = unpivot_numeric(
            run.spark.read.parquet(reference_path), NUMERIC_REQUEST_FIELDS
        )
        baseline = Baseline.of(cells, ["column_no"])
    else:
        logger.warning(
            "No reference transactions at %s, so drift is not measured", reference_path
        )
    tracker = DriftGaugeTracker(run, baseline, n_recent)
    predictions = run.source(predictions_path, "prediction_log")
    features = to_double_array(NUMERIC_REQUEST_FIELDS).alias("features")
    run.process(
        drift_gauges=build_deduplicated_flow(
            run, "seen", predictions, tracker.absorb, "model_id", features
        )
    )
    return tracker.gauges.read()


def stream_drift_gauges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the prediction log in ``data_dir`` and return each model's per-minute drift gauges and alert state."""
    predictions_path = table_path(data_dir, "prediction_log")
    reference_path = table_path(data_dir, "card_transactions")
    return publish_drift_gauges(
        StreamRun.catch_up(spark, output_dir), predictions_path, reference_path
    )
