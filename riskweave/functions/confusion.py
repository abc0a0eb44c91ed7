"""Confusion matrix counts, plus quality and cost metrics derived from the ``tp``, ``fp``, ``tn`` and ``fn`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, when

from riskweave.functions.numbers import EPSILON, ratio_or_zero
from riskweave.sources.schemas import LABEL_COLUMN

CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")
DEFAULT_THRESHOLD = 0.5
MIN_LIVE_LABELS = 50
# Cost in dollars of a missed fraud (false negative) and of reviewing a legitimate transaction (false positive).
FRAUD_COST = 500.0
REVIEW_COST = 10.0


def confusion_counts(is_flagged: Column) -> list[Column]:
    """Return aggregate expressions for the confusion matrix. All four are defined even when a class is absent."""
    is_fraud = col(LABEL_COLUMN) == 1
    conditions = (
        is_fraud & is_flagged,
        ~is_fraud & is_flagged,
        ~is_fraud & ~is_flagged,
        is_fraud & ~is_flagged,
    )
    return [
        count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_COLUMNS, conditions)
    ]


def quality(
    hits: str = "tp", false_alarms: str = "fp", misses: str = "fn"
) -> dict[str, Column]:
    """Return precision, recall and F1, each 0 if undefined. Override the count columns to score the negative class."""
    tp = col(hits)
    fp = col(false_alarms)
    fn = col(misses)
    return {
        "precision_score": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def false_positive_rate() -> Column:
    """Return the fraction of legitimate transactions that were flagged."""
    return col("fp") / (col("fp") + col("tn") + EPSILON)


def live_quality_metrics() -> dict[str, Column]:
    """Return ``n_labelled``, ``recall`` and ``fpr``. The rates are null without enough labels and at least one fraud."""
    n_frauds = col("tp") + col("fn")
    n_labelled = n_frauds + col("fp") + col("tn")
    has_enough_labels = (n_labelled >= MIN_LIVE_LABELS) & (n_frauds > 0)
    return {
        "n_labelled": n_labelled,
        "recall": when(has_enough_labels, col("tp") / (n_frauds + EPSILON)),
        "fpr": when(has_enough_labels, false_positive_rate()),
    }


def business_impact(
    fraud_cost: float = FRAUD_COST, review_cost: float = REVIEW_COST
) -> dict[str, Column]:
    """Return the cost of false negatives and false positives, and the savings from true positives."""
    fn_cost = col("fn") * fraud_cost
    fp_cost = col("fp") * review_cost
    savings = col("tp") * fraud_cost
    return {
        "missed_loss": fn_cost,
        "review_cost": fp_cost,
        "total_cost": fn_cost + fp_cost,
        "at_risk": savings + fn_cost,
        "savings": savings,
        "net_value": savings - fp_cost,
    }
