"""The monitoring loop, from metric samples through alerts and notifications to retraining requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
)

from riskweave.functions.clock import DAY, MINUTE, to_micros
from riskweave.operators.alerts import RoutingConfig
from riskweave.operators.firings import throttle_rule, compute_firings
from riskweave.operators.policies import HYBRID
from riskweave.operators.rules import ALERT_KEYS, load_rules
from riskweave.operators.webhooks import DEGRADATION, trigger_reason
from riskweave.plans.telemetry.conditions import active_gauge_alerts
from riskweave.sources.batch_tables import AppendTable
from riskweave.sources.storage import new_shared_path, write_table
from riskweave.sources.tables import read_feed, table_path

RETRAINING_RECEIVER = "retrain"

_NOTIFICATION_KEYS = [*ALERT_KEYS, "notified_at"]
_NOTIFICATION_SCHEMA = (
    "alertname string, instance string, label_set string, notified_at timestamp_ntz, reading double, "
    "trigger_reason string"
)


def _throttle(
    candidates_df: DataFrame,
    sent_df: DataFrame,
    keys: list[str],
    order_by: list[str],
    min_gap: Column,
) -> DataFrame:
    """Return the candidates to send, at least ``min_gap`` from each other and from ``sent_df`` rows with the same key.

    Sent rows may precede or follow a candidate, since late-arriving samples can move a candidate earlier. They are
    already ``min_gap`` apart, so a candidate joins to at most three: those in its own and the adjacent time buckets.
    """
    min_gap = greatest(min_gap, lit(1))
    time_bucket = floor(col("t") / min_gap).alias("period")
    sent_buckets_df = sent_df.withColumn(
        "period", explode(sequence(time_bucket - 1, time_bucket + 1))
    )
    sent_buckets_df = sent_buckets_df.select(
        struct(*keys, "period").alias("sent_in"), col("t").alias("sent_t")
    )
    is_within_gap = (struct(*keys, time_bucket) == col("sent_in")) & (
        F.abs(col("t") - col("sent_t")) < min_gap
    )
    return compute_firings(
        candidates_df.join(sent_buckets_df, is_within_gap, "left_anti"),
        keys,
        order_by,
        throttle_rule(min_gap),
    )


def _read_with_event_time(table: AppendTable) -> DataFrame:
    return table.read().withColumn("t", to_micros("notified_at"))


def _select_new_notifications(
    states_df: DataFrame, sent_df: DataFrame, routing: RoutingConfig
) -> DataFrame:
    """Select unsent notifications: each episode's first firing sample, then the first after each repeat interval."""
    routed_df = states_df.where(
        routing.setting("receiver") == RETRAINING_RECEIVER
    ).withColumn("t", to_micros("sampled_at"))
    firing_df = routed_df.where("state = 'firing'").drop("state")
    notified_df = routed_df.join(sent_df, [*ALERT_KEYS, "t"], "left_semi")
    repeat_interval = routing.setting("repeat_minutes").cast("bigint") * MINUTE
    reason = coalesce(trigger_reason(col("alertname")), lit(DEGRADATION))
    due_df = _throttle(
        firing_df, notified_df, [*ALERT_KEYS, "active_at"], ["t"], repeat_interval
    )
    return due_df.withColumns(
        {"notified_at": col("sampled_at"), "trigger_reason": reason}
    )


def run_monitoring(
    spark: SparkSession,
    samples_path: str,
    output_dir: str,
    rules_path: str | None = None,
    routes_path: str | None = None,
) -> DataFrame:
    """Evaluate the gauge rules, notify the retraining receiver, and request retraining outside the cooldown period.

    Alert states are recomputed from the samples. Notifications and requests are sent externally, so they are
    append-only. Those from earlier runs count towards the repeat interval and cooldown, even after late samples arrive.
    """
    rules = load_rules(spark, "gauge", rules_path)
    routing = RoutingConfig.load(spark, routes_path)
    samples_df = read_feed(spark, samples_path, "metric_samples")
    states_df = write_table(
        active_gauge_alerts(samples_df, rules), f"{output_dir}/alert_states"
    )
    notifications, requests = (
        AppendTable(spark, f"{output_dir}/{name}", _NOTIFICATION_SCHEMA)
        for name in ("notifications", "retraining_requests")
    )
    notifications.write(
        _select_new_notifications(
            states_df, _read_with_event_time(notifications), routing
        ),
        notifications.next_batch_id(),
    )

    order_by = ["t", "alertname", "label_set"]
    cooldown = lit(int(HYBRID.cooldown_days * DAY))
    new_requests_df = _throttle(
        _read_with_event_time(notifications),
        _read_with_event_time(requests),
        ["instance"],
        order_by,
        cooldown,
    )
    requests.write(new_requests_df, requests.next_batch_id())
    retrain_flags_df = requests.read().select(
        *_NOTIFICATION_KEYS, lit(True).alias("retrain")
    )
    decisions_df = (
        notifications.read()
        .join(retrain_flags_df, _NOTIFICATION_KEYS, "left")
        .fillna(False, ["retrain"])
    )
    return write_table(decisions_df, f"{output_dir}/decisions")


def monitoring_loop_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the monitoring loop and return each notification with whether it triggered retraining."""
    output_path = output_dir or new_shared_path(spark, "monitoring")
    return run_monitoring(spark, table_path(data_dir, "metric_samples"), output_path)
