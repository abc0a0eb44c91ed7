"""Evaluate alert rules to determine when each was pending or firing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskweave.functions.clock import from_micros
from riskweave.operators.rules import (
    ALERT_KEYS,
    AlertRule,
    build_alert_episodes,
    evaluate_rules,
    evaluate_gauge_rules,
    load_rules,
    get_rule_setting,
    with_alert_state,
)
from riskweave.operators.signals import (
    amount_anomaly_signals,
    container_signals,
    quantile_signals,
    traffic_signals,
)
from riskweave.plans.telemetry.dashboards import read_samples
from riskweave.sources.storage import new_shared_path, materialize, write_table


def active_gauge_alerts(samples_df: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Return one row per rule and matching sample, with its pending or firing state."""
    active_df = with_alert_state(evaluate_gauge_rules(samples_df, rules), rules).where(
        "met"
    )
    return active_df.select(
        *ALERT_KEYS,
        from_micros("t").alias("sampled_at"),
        "reading",
        get_rule_setting(rules, "severity").alias("severity"),
        from_micros("active_at").alias("active_at"),
        "state",
    )


def gauge_alert_states(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules_path: str | None = None,
) -> DataFrame:
    """Evaluate all rules on model, drift and uptime gauges, and write the alert state of each matching sample."""
    output_path = output_dir or new_shared_path(spark, "alert-states")
    states_df = active_gauge_alerts(
        read_samples(spark, data_dir), load_rules(spark, "gauge", rules_path)
    )
    return write_table(states_df, f"{output_path}/alert_states")


def amount_anomaly_alerts(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Return per-sample alert states for sustained deviation of the last hour's mean amount from the previous day's."""
    rules = load_rules(spark, "derived", rules_path)
    evaluated_df = materialize(
        evaluate_rules(amount_anomaly_signals(read_samples(spark, data_dir)), rules)
    )
    return with_alert_state(evaluated_df, rules).select(
        "instance",
        "label_set",
        from_micros("t").alias("sampled_at"),
        "mean_1h",
        "mean_before",
        "level_ratio",
        "state",
    )


def container_resource_alerts(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Return alert episodes for CPU pressure, memory pressure and OOM kills in production containers."""
    return build_alert_episodes(
        container_signals(read_samples(spark, data_dir)),
        load_rules(spark, "derived", rules_path),
    )


def traffic_alert_states(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Return alert episodes for drops in prediction volume and high per-instance server error rates."""
    return build_alert_episodes(
        traffic_signals(read_samples(spark, data_dir)),
        load_rules(spark, "derived", rules_path),
    )


def quantile_alert_states(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Return alert episodes for high p95 or p99 latency and low median fraud probability."""
    signals_df = quantile_signals(read_samples(spark, data_dir))
    return build_alert_episodes(
        signals_df, load_rules(spark, "derived", rules_path)
    ).drop("label_set")
