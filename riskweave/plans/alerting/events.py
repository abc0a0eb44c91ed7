"""Batch jobs over the alert events received by each environment's router."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from riskweave.functions.clock import floor_to_interval, from_micros, to_micros
from riskweave.operators.alerts import (
    GROUP_KEYS,
    RoutingConfig,
    build_notifications,
    sessionize_firing_events,
    is_firing,
    prepare_alert_events,
    with_inhibited_flag,
)
from riskweave.sources.storage import export, new_shared_path, materialize, write_table
from riskweave.sources.tables import read_table


def _read_alert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_events")


def alert_history(
    spark: SparkSession, data_dir: str, routes_path: str | None = None
) -> DataFrame:
    """Sessionize drift and recall alerts into firing episodes, each with a start time, end time and end reason."""
    alertname = col("alertname")
    events_df = _read_alert_events(spark, data_dir).drop("severity", "team")
    model_events_df = events_df.where(
        col("status").isin("firing", "resolved")
        & (alertname.startswith("DataDrift") | alertname.startswith("FraudRecall"))
    )
    return sessionize_firing_events(
        prepare_alert_events(model_events_df),
        RoutingConfig.load(spark, routes_path).timeout,
    )


def alert_inhibition(
    spark: SparkSession, data_dir: str, routes_path: str | None = None
) -> DataFrame:
    """Return firing events, excluding warnings inhibited by a critical alert with the same name and environment."""
    events_df = prepare_alert_events(_read_alert_events(spark, data_dir).drop("team"))
    flagged_df = with_inhibited_flag(
        events_df.where(is_firing()), events_df, RoutingConfig.load(spark, routes_path)
    )
    return flagged_df.where("not inhibited").drop("status", "t", "inhibited")


def alert_routing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    routes_path: str | None = None,
) -> DataFrame:
    """Return each event's route, receiver and timing settings, and write delivered events partitioned by receiver."""
    output_path = output_dir or new_shared_path(spark, "routed-alerts")
    routing = RoutingConfig.load(spark, routes_path)
    route_cols = {
        "route_name": routing.setting("name"),
        **{
            name: routing.setting(name)
            for name in ("receiver", "wait_seconds", "repeat_minutes")
        },
        "delivered": (col("status") != "resolved") | routing.setting("send_resolved"),
    }
    events_df = _read_alert_events(spark, data_dir)
    write_table(
        events_df.distinct().withColumns(route_cols).where("delivered"),
        f"{output_path}/delivered",
        ["receiver"],
    )
    routing_inputs_df = events_df.select(
        "event_id", "alertname", "severity", "status"
    ).distinct()
    return routing_inputs_df.withColumns(route_cols).select("event_id", *route_cols)


def alert_group_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    routes_path: str | None = None,
) -> DataFrame:
    """Build one notification per alert group and five-minute window, capped at the receiver's size limit, and export as JSON."""
    output_path = output_dir or new_shared_path(spark, "alert-messages")
    routing = RoutingConfig.load(spark, routes_path)
    keys = [*GROUP_KEYS, "window_start"]
    latest_status_df = (
        _read_alert_events(spark, data_dir)
        .fillna("", list(GROUP_KEYS))
        .withColumn(
            "window_start",
            from_micros(floor_to_interval(to_micros("sent_at"), routing.interval)),
        )
        .groupBy(*keys, "instance")
        .agg(max_by("status", struct("sent_at", "event_id")).alias("status"))
    )
    notifications_df = materialize(build_notifications(latest_status_df, keys, routing))
    payloads_df = notifications_df.select(
        "receiver",
        struct(*GROUP_KEYS).alias("group"),
        "window_start",
        "alerts",
        "n_truncated",
    )
    export(payloads_df, f"{output_path}/payloads", "json")
    return notifications_df.select(
        *keys, "receiver", "n_firing", "n_resolved", "instances", "n_truncated"
    )
