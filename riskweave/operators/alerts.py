"""Alert event processing: routing, inhibition, sessionization and grouping into notifications."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count_if,
    lag,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from riskweave.config import load_config
from riskweave.functions.clock import SECOND, from_micros, to_micros
from riskweave.functions.labels import first_match
from riskweave.operators.timeline import Timeline

# Alerts with the same values in these columns are grouped into the same notifications.
GROUP_KEYS = ("environment", "alertname", "severity", "team")


@dataclass(frozen=True)
class Route:
    """One route of ``config/alert_routes.toml`` together with its receiver's settings."""

    name: str
    receiver: str
    wait_seconds: int
    repeat_minutes: int
    send_resolved: bool
    max_alerts: int
    alertnames: Sequence[str] | None = None
    severity: str | None = None

    @property
    def matches(self) -> Column:
        """Whether an alert matches the route's alert names and severity. An unset filter matches any alert."""
        name_matches = (
            lit(True)
            if self.alertnames is None
            else col("alertname").isin(list(self.alertnames))
        )
        return (
            name_matches
            if self.severity is None
            else name_matches & (col("severity") == self.severity)
        )


@dataclass(frozen=True)
class RoutingConfig:
    """Alert routing configuration parsed from a routes file."""

    routes: list[Route]
    resolve_timeout_seconds: int
    group_interval_seconds: int
    inhibiting_severity: str
    inhibited_severity: str

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> RoutingConfig:
        """Load the routes file at ``path``, defaulting to the packaged one."""
        config = load_config(spark, "alert_routes", path)
        receivers = config.pop("receivers")
        return cls(
            [
                Route(**route, **receivers[route["receiver"]])
                for route in config.pop("routes")
            ],
            **config,
        )

    @property
    def timeout(self) -> int:
        """The resolve timeout in microseconds."""
        return self.resolve_timeout_seconds * SECOND

    @property
    def interval(self) -> int:
        """The group interval in microseconds."""
        return self.group_interval_seconds * SECOND

    def setting(self, name: str) -> Column:
        """Return the named setting from the first route that matches the row."""
        return first_match(
            (route.matches, getattr(route, name)) for route in self.routes
        )


def is_firing() -> Column:
    """Return whether the row's ``status`` is exactly ``firing``."""
    return col("status") == "firing"


def prepare_alert_events(events: DataFrame) -> DataFrame:
    """Deduplicate alert events and add ``t``, the ``sent_at`` timestamp in microseconds."""
    return events.distinct().withColumn("t", to_micros("sent_at"))


def build_firing_spans(
    events: DataFrame, alert_keys: Sequence[str], timeout: int
) -> DataFrame:
    """Return the firing events with ``until``, the earlier of the alert's next event and its timeout."""
    # In reverse time order the next event is the previous row, which the overlap includes in the slice.
    reversed_timeline = Timeline(alert_keys, "_ago", ["_rank"], overlap=timeout)
    sliced = reversed_timeline.slice(
        events.withColumns({"_ago": -col("t"), "_rank": bitwise_not("event_id")})
    )
    spans = sliced.withColumn(
        "until", least(lag("t").over(reversed_timeline.window), col("t") + timeout)
    )
    return reversed_timeline.merge(spans).where(is_firing()).drop("_ago", "_rank")


def with_inhibited_flag(
    alerts: DataFrame, events: DataFrame, routing: RoutingConfig
) -> DataFrame:
    """Add ``inhibited``: whether a higher-severity alert in ``events`` suppresses the alert at its time ``t``.

    Alerts and spans are deduplicated by timestamp across instances. A timestamp is inhibited if the running maximum
    of the span end times is later than it. Joining alerts and spans directly would pair every warning with every
    critical alert of the same name.
    """
    scope_keys = ["environment", "alertname"]
    inhibiting_events = events.where(col("severity") == routing.inhibiting_severity)
    spans = build_firing_spans(
        inhibiting_events, [*scope_keys, "instance"], routing.timeout
    ).select(*scope_keys, "t", "until")
    target_alerts = alerts.where(col("severity") == routing.inhibited_severity)
    timestamps = (
        spans.unionByName(
            target_alerts.select(*scope_keys, "t"), allowMissingColumns=True
        )
        .groupBy(*scope_keys, "t")
        .agg(F.max("until").alias("until"))
    )
    timeline = Timeline(
        scope_keys, slice_length=4 * routing.timeout, overlap=routing.timeout
    )
    flags = timeline.slice(timestamps).withColumn(
        "inhibited", F.max("until").over(timeline.window) > col("t")
    )
    flagged_alerts = target_alerts.join(
        timeline.merge(flags).where("inhibited").drop("until"),
        [*scope_keys, "t"],
        "left",
    )
    other_alerts = alerts.where(~col("severity").eqNullSafe(routing.inhibited_severity))
    return other_alerts.unionByName(flagged_alerts, allowMissingColumns=True).fillna(
        False, ["inhibited"]
    )


def sessionize_firing_events(events: DataFrame, timeout: int) -> DataFrame:
    """Return one row per session: an alert's consecutive firing events with gaps shorter than ``timeout``."""
    alert_keys = ["environment", "alertname", "instance"]
    lookback_timeline = Timeline(alert_keys, ties=["event_id"], overlap=timeout)
    continues_session = (
        col("t") - lag(when(is_firing(), col("t"))).over(lookback_timeline.window)
        < timeout
    )
    flagged_events = lookback_timeline.slice(events).withColumn(
        "follows", coalesce(continues_session, lit(False))
    )
    start_event_id = when(~col("follows"), col("event_id"))

    # A resolved event that follows a firing one closes its session; any other resolved event is ignored.
    full_timeline = Timeline(alert_keys, ties=["event_id"])
    session_events = full_timeline.slice(
        lookback_timeline.merge(flagged_events).where(is_firing() | col("follows"))
    )
    resolved_at = F.max(when(~is_firing(), col("t")))
    return (
        full_timeline.with_previous(session_events, opened_by=start_event_id)
        .groupBy(
            coalesce(start_event_id, "opened_by").alias("first_event_id"), *alert_keys
        )
        .agg(
            from_micros(F.min("t")).alias("started_at"),
            from_micros(coalesce(resolved_at, F.max("t") + timeout)).alias("ended_at"),
            count_if(is_firing()).alias("n_events"),
            when(resolved_at.isNull(), "timeout").otherwise("resolved").alias("ending"),
        )
    )


def build_notifications(
    alerts: DataFrame, keys: Sequence[str], routing: RoutingConfig, *extra_aggs: Column
) -> DataFrame:
    """Build one notification per key from rows with one ``status`` per ``instance``.

    Resolved alerts are included only if the receiver sets ``send_resolved``. A notification counts all included
    alerts and lists the first ``max_alerts`` of them in ``alerts``. Each task emits only its own top N rows, so a
    group with many instances is never collected in a single task.
    """
    notifiable = alerts.where(
        is_firing() | ((col("status") == "resolved") & routing.setting("send_resolved"))
    )
    row_num = col("place")
    alert_lists = (
        notifiable.withColumn(
            "place", row_number().over(Window.partitionBy(*keys).orderBy("instance"))
        )
        .where(
            (row_num <= max(route.max_alerts for route in routing.routes))
            & (row_num <= routing.setting("max_alerts"))
        )
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("instance", "status"))).alias("alerts"))
    )
    return (
        notifiable.groupBy(*keys)
        .agg(
            count_if(is_firing()).alias("n_firing"),
            count_if(~is_firing()).alias("n_resolved"),
            *extra_aggs,
        )
        .join(alert_lists, list(keys))
        .withColumns(
            {
                "receiver": routing.setting("receiver"),
                "instances": array_join("alerts.instance", ","),
                "n_truncated": col("n_firing") + col("n_resolved") - size("alerts"),
            }
        )
    )
