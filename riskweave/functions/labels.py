"""Expressions that map values to string labels: bands, names and reason lists."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, get, lit, when

from riskweave.functions.wide import array_literal


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first true condition, or ``default``."""
    case_expr = when(lit(False), default)
    for condition, value in cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def join_reasons(reasons: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string if there are none."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in reasons.items()]
    )


def band(
    value: Column, base_label: str, thresholds: Sequence[tuple[float, str]]
) -> Column:
    """Return the label of the highest threshold reached, or ``base_label`` if below all of them. Null stays null."""
    cases = [
        (value >= threshold, label)
        for threshold, label in sorted(thresholds, reverse=True)
    ]
    return first_match([*cases, (value.isNotNull(), base_label)])


def severity_band(
    value: Column, yellow_threshold: float, red_threshold: float
) -> Column:
    """Classify a metric as green, yellow or red, where higher is worse."""
    return band(value, "green", [(yellow_threshold, "yellow"), (red_threshold, "red")])


def confidence(probability: Column, threshold: float) -> Column:
    """Classify confidence as HIGH, MEDIUM or LOW by the probability's distance from the decision threshold."""
    margin = F.abs(probability - threshold)
    return when(margin > 0.3, "HIGH").when(margin > 0.1, "MEDIUM").otherwise("LOW")


def psi_band(psi: Column) -> Column:
    """Classify a population stability index (PSI) by the standard cutoffs. Both 0.10 and 0.20 map to ``monitor``."""
    return first_match(
        [
            (psi > 0.50, "severe"),
            (psi > 0.20, "significant"),
            (psi >= 0.10, "monitor"),
            (psi.isNotNull(), "stable"),
        ]
    )


def name_at_index(names: Sequence[str], index: Column | str) -> Column:
    """Look up a name by zero-based index. Used to restore names after shuffling only their indices."""
    return get(array_literal(names, "string"), index)
