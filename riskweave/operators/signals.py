"""Signals derived from raw metric samples for alert rule evaluation.

Signals share the schema of cleaned samples, with the signal name in ``metric``, so rules evaluate gauges and signals
the same way. A null ``reading`` means the signal is undefined at that time and never satisfies a rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, try_divide, when

from riskweave.functions.clock import DAY, HOUR, MINUTE, SECOND
from riskweave.operators.series import (
    SERIES_KEYS,
    is_server_error,
    label,
    select_metric_samples,
    bucket_upper_bound,
    with_counter_deltas,
    with_trailing_sums,
)
from riskweave.operators.timeline import Timeline, TrailingSum

PRODUCTION_NAMESPACE = "risk-prod"
RATE_WINDOW = 5 * MINUTE


def _unpivot_signals(df: DataFrame, **readings: Column) -> DataFrame:
    label_set = col("label_set") if "label_set" in df.columns else lit("")
    signal_structs = [
        struct(lit(name).alias("metric"), value.alias("reading"))
        for name, value in readings.items()
    ]
    return df.select(
        "instance", label_set.alias("label_set"), "t", inline(array(*signal_structs))
    )


def _compute_instance_ratios(
    counters_df: DataFrame,
    window_length: int,
    denominator_filter: Column,
    **numerator_filters: Column,
) -> DataFrame:
    """Divide each numerator's trailing counter increase by the denominator's, per instance and sample time."""
    filters = {"whole": denominator_filter, **numerator_filters}
    increases = [
        F.sum(when(condition, col("step"))).alias(name)
        for name, condition in filters.items()
    ]
    increases_df = (
        with_counter_deltas(counters_df).groupBy("instance", "t").agg(*increases)
    )
    trailing_df = with_trailing_sums(
        increases_df,
        ["instance"],
        **{name: TrailingSum(name, window_length) for name in filters},
    )
    return _unpivot_signals(
        trailing_df, **{name: try_divide(name, "whole") for name in numerator_filters}
    )


def amount_anomaly_signals(samples_df: DataFrame) -> DataFrame:
    """Compute the relative shift of the last hour's mean amount from the previous day's, with both means and their ratio."""
    windows = {"1h": (HOUR, 0), "before": (DAY, DAY)}
    sums = {
        f"sum_{name}": TrailingSum("reading", *window)
        for name, window in windows.items()
    }
    counts = {
        f"n_{name}": TrailingSum(lit(1), *window) for name, window in windows.items()
    }
    return (
        Timeline(SERIES_KEYS)
        .with_long_sums(
            select_metric_samples(samples_df, "fraud_transaction_amount_mean"),
            sums | counts,
        )
        .select(
            *SERIES_KEYS,
            "t",
            *[
                try_divide(f"sum_{name}", f"n_{name}").alias(f"mean_{name}")
                for name in windows
            ],
        )
        .withColumn(
            "level_ratio",
            when(col("mean_before") > 0, try_divide("mean_1h", "mean_before")),
        )
        .withColumns(
            {
                "metric": lit("amount_level_shift"),
                "reading": F.round(F.abs(col("level_ratio") - 1), 6),
            }
        )
    )


def traffic_signals(samples_df: DataFrame) -> DataFrame:
    """Compute the per-second rate of each prediction counter and the server error ratio of each instance."""
    volume_df = with_counter_deltas(
        select_metric_samples(samples_df, "fraud_predictions_total"),
        increase=TrailingSum("step", RATE_WINDOW),
    )
    requests_df = select_metric_samples(samples_df, "fraud_api_requests_total")
    return _unpivot_signals(
        volume_df, predictions_per_second=col("increase") / (RATE_WINDOW / SECOND)
    ).unionByName(
        _compute_instance_ratios(
            requests_df, RATE_WINDOW, lit(True), server_error_share=is_server_error()
        )
    )


def quantile_signals(samples_df: DataFrame) -> DataFrame:
    """Compute each instance's fraction of observations at or below selected histogram bucket bounds.

    A percentile exceeds a bound exactly when the fraction within that bound is too small, so no interpolation is needed.
    """
    predict_endpoint_df = samples_df.where(label("endpoint") == "/predict")
    latencies_df = select_metric_samples(
        predict_endpoint_df, "fraud_api_request_latency_seconds_bucket"
    )
    probabilities_df = select_metric_samples(
        samples_df, "fraud_prediction_confidence_bucket"
    )
    bound = bucket_upper_bound()
    is_inf_bucket = bound == float("inf")
    return _compute_instance_ratios(
        latencies_df,
        RATE_WINDOW,
        is_inf_bucket,
        share_within_half_second=bound == 0.5,
        share_within_two_seconds=bound == 2.0,
    ).unionByName(
        _compute_instance_ratios(
            probabilities_df,
            10 * MINUTE,
            is_inf_bucket,
            share_of_low_probabilities=bound == 0.3,
        )
    )


def container_signals(
    samples_df: DataFrame, namespace: str = PRODUCTION_NAMESPACE
) -> DataFrame:
    """Compute each container's CPU quota and memory limit utilization, and whether it was OOM-killed."""
    containers_df = samples_df.where(label("namespace") == namespace)

    def compute_utilization(
        name: str, usage_df: DataFrame, limit_metric: str, scale: float = 1.0
    ) -> DataFrame:
        limits_df = select_metric_samples(containers_df, limit_metric).selectExpr(
            "instance", "label_set", "t", "reading as allowed"
        )
        utilization = F.round(try_divide("reading", scale * col("allowed")), 6)
        return _unpivot_signals(
            usage_df.join(limits_df, ["instance", "label_set", "t"]),
            **{name: utilization},
        )

    cpu_df = with_counter_deltas(
        select_metric_samples(containers_df, "container_cpu_usage_seconds_total"),
        reading=TrailingSum("step", RATE_WINDOW),
    )
    memory_df = select_metric_samples(containers_df, "container_memory_usage_bytes")
    oom_killed_df = select_metric_samples(
        containers_df.where(label("reason") == "OOMKilled"),
        "kube_pod_container_status_last_terminated_reason",
    )
    return (
        compute_utilization(
            "container_cpu_share",
            cpu_df,
            "container_spec_cpu_quota",
            RATE_WINDOW / SECOND,
        )
        .unionByName(
            compute_utilization(
                "container_memory_share", memory_df, "container_spec_memory_limit_bytes"
            )
        )
        .unionByName(
            _unpivot_signals(oom_killed_df, container_out_of_memory=col("reading"))
        )
    )
