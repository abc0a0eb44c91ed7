"""Threshold alert rules with a hold duration, evaluated together over gauges or derived signals."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from riskweave.config import load_config
from riskweave.functions.clock import SECOND, from_micros
from riskweave.functions.labels import first_match
from riskweave.operators.series import clean_samples
from riskweave.operators.timeline import Timeline
from riskweave.sources.storage import materialize

ALERT_KEYS = ("alertname", "instance", "label_set")

_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
    ">=": operator.ge,
    ">": operator.gt,
}


@dataclass(frozen=True)
class AlertRule:
    """One entry of ``config/alert_rules.toml``."""

    alertname: str
    metric: str
    comparison: str
    threshold: float
    hold_seconds: int
    severity: str
    team: str
    job: str | None = None

    @property
    def applies(self) -> Column:
        """Whether a sample matches the rule's metric and, if set, its job."""
        matches_metric = col("metric") == self.metric
        return (
            matches_metric
            if self.job is None
            else matches_metric & (col("job") == self.job)
        )

    @property
    def met(self) -> Column:
        """Whether a sample's reading meets the threshold condition. False for null readings."""
        return coalesce(
            _COMPARISONS[self.comparison](col("reading"), self.threshold), lit(False)
        )


def load_rules(
    spark: SparkSession, section: str, path: str | None = None
) -> list[AlertRule]:
    """Load the ``gauge`` or ``derived`` section of a rules file, defaulting to the packaged file."""
    return [
        AlertRule(**entry) for entry in load_config(spark, "alert_rules", path)[section]
    ]


def get_rule_setting(rules: Sequence[AlertRule], setting: str) -> Column:
    """Look up a rule setting, such as the severity, by the row's ``alertname``."""
    return first_match(
        (col("alertname") == rule.alertname, getattr(rule, setting)) for rule in rules
    )


def evaluate_rules(samples_df: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Return one row per cleaned sample and applicable rule, with ``alertname`` and ``met``."""
    rule_results = [
        when(
            rule.applies,
            struct(lit(rule.alertname).alias("alertname"), rule.met.alias("met")),
        )
        for rule in rules
    ]
    return (
        samples_df.select("*", inline(array(*rule_results)))
        .where(col("alertname").isNotNull())
        .drop("metric", "job")
    )


def evaluate_gauge_rules(
    samples_df: DataFrame, rules: Sequence[AlertRule]
) -> DataFrame:
    """Clean raw samples and apply ``evaluate_rules``. Only metrics referenced by the rules are read."""
    filtered_df = samples_df.where(col("metric").isin([rule.metric for rule in rules]))
    return evaluate_rules(clean_samples(filtered_df, "job"), rules)


def with_alert_state(evaluated_df: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Add ``active_at``, the start of the current run of samples that meet the rule, and the resulting alert ``state``."""
    timeline = Timeline(ALERT_KEYS)
    runs_df = timeline.merge(
        timeline.with_run_start(timeline.slice(evaluated_df), "active_at", "met")
    )
    hold_elapsed = (
        col("t") - col("active_at")
        >= get_rule_setting(rules, "hold_seconds").cast("bigint") * SECOND
    )
    return runs_df.withColumn(
        "state",
        first_match([(hold_elapsed, "firing"), (col("met"), "pending")], "inactive"),
    )


def build_alert_episodes(
    signals_df: DataFrame, rules: Sequence[AlertRule]
) -> DataFrame:
    """Return one row per run of consecutive samples that meet a rule, with its start, last-seen and firing (if any) times."""
    return (
        with_alert_state(
            materialize(
                evaluate_rules(signals_df, rules).select(*ALERT_KEYS, "t", "met")
            ),
            rules,
        )
        .where("met")
        .groupBy(*ALERT_KEYS, "active_at")
        .agg(
            F.max("t").alias("last_at"),
            F.min(when(col("state") == "firing", col("t"))).alias("fired_at"),
        )
        .withColumns(
            {name: from_micros(name) for name in ("active_at", "last_at", "fired_at")}
        )
    )
