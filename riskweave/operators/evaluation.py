"""Classifier evaluation metrics from ``is_fraud`` and ``score`` columns, for any number of models or segments at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from riskweave.functions.confusion import (
    CONFUSION_COLUMNS,
    DEFAULT_THRESHOLD,
    confusion_counts,
    false_positive_rate,
    quality,
)
from riskweave.functions.labels import join_reasons
from riskweave.operators.histograms import histograms
from riskweave.operators.running import with_running_totals
from riskweave.operators.sketches import MAX_RANK_ERROR, QuantileGrid, certain_quantiles
from riskweave.sources.schemas import LABEL_COLUMN
from riskweave.sources.storage import materialize

# Threshold search range, in percent. Only thresholds that meet the target recall are eligible.
LOWEST_PCT, HIGHEST_PCT = 10, 89
TUNING_TARGET_RECALL = 0.80
# Minimum test-set metrics required to deploy a model.
RELEASE_MIN_AUC = 0.85
RELEASE_MIN_RECALL = 0.75

_AUC_GRID = QuantileGrid(points=2000, quantiles=certain_quantiles)


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Return the rows with a label of 0 or 1 and a score in [0, 1]."""
    return scores_df.where(
        col(LABEL_COLUMN).isin(0, 1) & col("score").between(0.0, 1.0)
    )


def compute_confusion_matrix(
    scores_df: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute confusion counts and any extra aggregates per key. Scores at or above the threshold predict fraud."""
    return scores_df.groupBy(*keys).agg(
        *confusion_counts(col("score") >= threshold), *extra_aggs
    )


def with_class_indicators(scores_df: DataFrame) -> DataFrame:
    """Add the 0/1 class indicators ``frauds`` and ``honest`` (non-fraud) to validated scores."""
    return scores_df.withColumns(
        {"frauds": col(LABEL_COLUMN), "honest": 1 - col(LABEL_COLUMN)}
    )


def _class_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("frauds", "honest")]


def count_by_score(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize ``frauds`` and ``honest`` counts per key and distinct score. All ranking metrics derive from these."""
    return materialize(
        with_class_indicators(scores_df).groupBy(*keys, "score").agg(*_class_sums())
    )


def _with_cumulative_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cumulative_df = with_running_totals(
        counts_df, keys, "score", ["frauds", "honest"], descending=True
    )
    return cumulative_df.withColumnsRenamed(
        {"running_frauds": "tp", "running_honest": "fp"}
    )


def compute_curve_points(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall curve points, using each distinct score as a threshold."""
    return _with_cumulative_counts(counts_df, keys).select(
        *keys,
        col("score").alias("threshold"),
        "tp",
        "fp",
        try_divide("tp", "total_frauds").alias("recall"),
        try_divide("fp", "total_honest").alias("fpr"),
        expr("tp / (tp + fp)").alias("precision_score"),
    )


def ranking_quality(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact ``auc_roc`` (ties count half) and ``average_precision`` (no interpolation) per key.

    Concordant pairs are summed as integer decimals: the sum can overflow 64 bits, and identical rankings must give
    identical metrics.
    """
    doubled_concordant_pairs = F.sum(
        expr("cast(honest as decimal(18, 0)) * cast(2 * tp - frauds as decimal(18, 0))")
    )
    n_fraud = F.sum("frauds")
    n_non_fraud = F.sum("honest")
    return (
        _with_cumulative_counts(counts_df, keys)
        .groupBy(*keys)
        .agg(
            (n_fraud + n_non_fraud).alias("n_rows"),
            n_fraud.alias("n_fraud"),
            try_divide(
                doubled_concordant_pairs.cast("double"), 2.0 * n_fraud * n_non_fraud
            ).alias("auc_roc"),
            try_divide(F.sum(expr("frauds * (tp / (tp + fp))")), n_fraud).alias(
                "average_precision"
            ),
        )
    )


def approx_auc(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC to within 0.001 in a single pass that shuffles quantile sketches instead of scores.

    Approximating either class by its quantile grid changes the AUC by at most the grid's error, even with ties.
    """
    area = F.sum(expr("first * (running_second - second / 2)"))
    estimate = col("auc_estimate")
    margin = 2 * (0.5 / _AUC_GRID.points + MAX_RANK_ERROR)
    return (
        _AUC_GRID.compare(scores_df, keys, "score", in_first=col(LABEL_COLUMN) == 1)
        .groupBy(
            *keys, col("n_first").alias("n_fraud"), col("n_second").alias("n_non_fraud")
        )
        .agg(least(area, lit(1.0)).alias("auc_estimate"))
        .withColumn("auc_estimate", when(least("n_fraud", "n_non_fraud") > 0, estimate))
        .withColumn(
            "auc_low", when(estimate < margin, 0.0).otherwise(estimate - margin)
        )
        .withColumn(
            "auc_high", when(estimate > 1 - margin, 1.0).otherwise(estimate + margin)
        )
    )


def sweep_thresholds(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts and metrics at every candidate threshold, marking each key's best as ``is_best``.

    A single pass buckets rows by score, rounded down to a whole percent; each threshold is evaluated on those buckets.
    """
    rounded_pct = floor(col("score") * 100 + 0.5)
    score_bucket = rounded_pct - (col("score") < rounded_pct / 100).cast("int")
    flagged = col("reached") >= col("threshold_pct")
    confusion_cells = zip(
        CONFUSION_COLUMNS,
        ("frauds", "honest", "honest", "frauds"),
        (flagged, flagged, ~flagged, ~flagged),
    )
    eligible = col("recall") >= TUNING_TARGET_RECALL
    ranking_window = Window.partitionBy(*keys).orderBy(
        eligible.desc(), desc("f1"), "threshold_pct"
    )
    return (
        counts_df.groupBy(*keys, score_bucket.alias("reached"))
        .agg(*_class_sums())
        .repartition(*keys)
        .withColumn(
            "threshold_pct", explode(sequence(lit(LOWEST_PCT), lit(HIGHEST_PCT)))
        )
        .groupBy(*keys, "threshold_pct")
        .agg(
            *[
                F.sum(when(condition, col(count_col)).otherwise(0)).alias(name)
                for name, count_col, condition in confusion_cells
            ]
        )
        .withColumns(quality())
        .withColumn("is_best", eligible & (row_number().over(ranking_window) == 1))
    )


def build_scorecards(scores_df: DataFrame) -> DataFrame:
    """Return ranking metrics per ``model_name`` and ``fold``, with confusion metrics at the threshold tuned on ``val``."""
    keys = ["model_name", "fold"]
    counts_df = count_by_score(scores_df, keys)
    tuned_pct = F.max(
        when(col("is_best") & (col("fold") == "val"), col("threshold_pct"))
    )
    chosen_pct = coalesce(
        tuned_pct.over(Window.partitionBy("model_name")),
        lit(round(100 * DEFAULT_THRESHOLD)),
    )
    return (
        sweep_thresholds(counts_df, keys)
        .withColumn("chosen_pct", chosen_pct)
        .where(col("threshold_pct") == col("chosen_pct"))
        .select(
            *keys,
            (col("threshold_pct") / 100).alias("threshold"),
            *CONFUSION_COLUMNS,
            *quality(),
        )
        .withColumn("fpr", false_positive_rate())
        .join(ranking_quality(counts_df, keys), keys)
    )


def select_best_scorecard(scorecards_df: DataFrame) -> DataFrame:
    """Return the ``val`` scorecard with the highest AUC, breaking ties by model name. Empty if none has an AUC."""
    candidates_df = scorecards_df.where(
        (col("fold") == "val") & col("auc_roc").isNotNull()
    )
    return candidates_df.orderBy(desc("auc_roc"), "model_name").limit(1)


def with_release_decision(scorecards_df: DataFrame) -> DataFrame:
    """Add ``decision`` (DEPLOY or NO_DEPLOY) and ``reasons``, the release checks that failed."""
    reasons = join_reasons(
        {
            "low_auc": coalesce("auc_roc", lit(0.0)) < RELEASE_MIN_AUC,
            "low_recall": col("recall") < RELEASE_MIN_RECALL,
        }
    )
    return scorecards_df.withColumns(
        {
            "decision": when(reasons == "", "DEPLOY").otherwise("NO_DEPLOY"),
            "reasons": reasons,
        }
    )


def classification_report(confusion_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-class metrics and support from confusion counts, with macro and weighted averages."""
    non_fraud_metrics = quality(hits="tn", false_alarms="fn", misses="fp")
    fraud_metrics = quality()
    n_non_fraud = col("tn") + col("fp")
    n_fraud = col("tp") + col("fn")
    n_rows = n_non_fraud + n_fraud
    entries = {
        "non_fraud": (non_fraud_metrics, n_non_fraud),
        "fraud": (fraud_metrics, n_fraud),
        "macro_avg": (
            {
                name: (non_fraud_metrics[name] + fraud_metrics[name]) / 2
                for name in fraud_metrics
            },
            n_rows,
        ),
        "weighted_avg": (
            {
                name: (
                    non_fraud_metrics[name] * n_non_fraud
                    + fraud_metrics[name] * n_fraud
                )
                / n_rows
                for name in fraud_metrics
            },
            n_rows,
        ),
    }
    report_rows = [
        struct(
            lit(entry).alias("entry"),
            *[metrics[name].alias(name) for name in metrics],
            support.alias("support"),
        )
        for entry, (metrics, support) in entries.items()
    ]
    return confusion_df.select(*keys, inline(array(*report_rows)))


def compute_score_histograms(
    scores_df: DataFrame, keys: Sequence[str], bins: int = 50
) -> DataFrame:
    """Compute an equal-width density histogram over each key's score range, including empty bins."""
    padding = when(F.min("score") == F.max("score"), 0.5).otherwise(0.0)
    low = F.min("score") - padding
    high = F.max("score") + padding
    ranges_df = materialize(
        scores_df.groupBy(*keys).agg(
            low.alias("low"),
            ((high - low) / bins).alias("width"),
            count("*").alias("total"),
        )
    )
    return (
        histograms(
            scores_df.withColumnRenamed("score", "value"),
            ranges_df,
            keys,
            bins,
            n_rows=count("*"),
        )
        .withColumn("density", try_divide("n_rows", expr("total * width")))
        .select(*keys, "bin_no", "bin_start", "n_rows", "density")
    )
