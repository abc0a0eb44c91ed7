"""Notification scheduling for alert groups: when each group sends a notification and what it contains.

A group opens with a firing event. It is first evaluated after its route's wait period and then at every group
interval, until it has been inactive long enough for all its alerts to time out and be reported. An evaluation sends a
notification if an alert has started firing, if one has resolved and the receiver sets ``send_resolved``, or if the
repeat interval has elapsed.

A group's open time determines all its evaluation times. The timers can therefore be computed arithmetically per
event, and no group has to be replayed sequentially in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    last,
    lit,
    sequence,
    when,
)

from riskweave.functions.clock import (
    MINUTE,
    SECOND,
    ceil_to_interval,
    floor_to_interval,
)
from riskweave.functions.labels import first_match
from riskweave.operators.alerts import (
    GROUP_KEYS,
    RoutingConfig,
    build_notifications,
    build_firing_spans,
    is_firing,
    with_inhibited_flag,
)
from riskweave.operators.timeline import Timeline
from riskweave.sources.storage import materialize

OPEN_GROUP_SCHEMA = (
    "environment string, alertname string, severity string, team string, opened_at bigint, last_firing bigint, "
    "last_sent bigint"
)


def get_state_retention(routing: RoutingConfig) -> int:
    """Return how long an event can still affect an evaluation, in microseconds."""
    return routing.timeout + routing.interval


def _spans_with_group_open_time(
    events: DataFrame, open_groups: DataFrame, routing: RoutingConfig
) -> DataFrame:
    """Return the firing spans with ``opened_at``, the time at which each span's group opened."""
    # A group cannot close and reopen within one retention period, so each period's first and last firing times suffice.
    retention = get_state_retention(routing)
    first_firing = col("first")
    events = events.withColumn("period", floor_to_interval(col("t"), retention))
    period_window = Window.partitionBy(*GROUP_KEYS).orderBy("period")
    stays_open = first_firing - lag("last").over(period_window) < retention
    was_open = first_firing - col("last_firing") < retention
    open_times = (
        events.where(is_firing())
        .groupBy(*GROUP_KEYS, "period")
        .agg(F.min("t").alias("first"), F.max("t").alias("last"))
        .join(open_groups, list(GROUP_KEYS), "left")
        .withColumn(
            "opening",
            first_match(
                [(stays_open, None), (was_open, col("opened_at"))], first_firing
            ),
        )
        .select(
            *GROUP_KEYS,
            "period",
            last("opening", True).over(period_window).alias("opened_at"),
        )
    )
    spans = build_firing_spans(events, [*GROUP_KEYS, "instance"], routing.timeout).join(
        open_times, [*GROUP_KEYS, "period"]
    )
    return spans.select(*GROUP_KEYS, "instance", "t", "until", "opened_at")


def _alerts_at_evaluation_times(
    spans: DataFrame, events: DataFrame, routing: RoutingConfig
) -> DataFrame:
    """Return each instance's ``status`` per evaluation time ``t``, and whether it changed since the previous one."""
    first_eval_time = (
        col("opened_at") + routing.setting("wait_seconds").cast("bigint") * SECOND
    )
    next_eval_time = first_eval_time + ceil_to_interval(
        greatest(col("t") - first_eval_time, lit(0)), routing.interval
    )
    active_alerts = (
        spans.withColumn("t", next_eval_time)
        .where(col("t") < col("until"))
        .select(
            *GROUP_KEYS,
            "instance",
            explode(sequence("t", col("until") - 1, lit(routing.interval))).alias("t"),
        )
    )
    is_current = col("delay") == 0
    not_inhibited = ~col("inhibited")
    firing = col("is_audible")
    resolved = col("was_audible") & ~col("is_active")
    return (
        with_inhibited_flag(active_alerts, events, routing)
        .withColumn("delay", explode(lit([0, routing.interval])))
        .groupBy(*GROUP_KEYS, "instance", (col("t") + col("delay")).alias("t"))
        .agg(
            bool_or(is_current).alias("is_active"),
            bool_or(is_current & not_inhibited).alias("is_audible"),
            bool_or(~is_current & not_inhibited).alias("was_audible"),
        )
        .withColumn("status", first_match([(firing, "firing"), (resolved, "resolved")]))
        .withColumn("is_news", firing != col("was_audible"))
    )


def dispatch(
    events: DataFrame,
    open_groups: DataFrame,
    routing: RoutingConfig,
    since: int,
    until: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the notifications for evaluations in ``[since, until)`` and the groups still open afterwards.

    ``events`` must have a ``t`` column and non-null group keys, and include a lookback of ``get_state_retention``
    before ``since``. ``open_groups`` is the state returned by the call for the previous time range.
    """
    keys, t = [*GROUP_KEYS, "t"], col("t")
    spans = materialize(_spans_with_group_open_time(events, open_groups, routing))
    alerts = materialize(
        _alerts_at_evaluation_times(spans, events, routing).where(
            (t >= since) & (t < until)
        )
    )
    evaluations = materialize(
        build_notifications(alerts, keys, routing, bool_or("is_news").alias("has_news"))
    )

    # Between two status changes, repeat notifications fall on whole multiples of the repeat interval.
    timeline = Timeline(GROUP_KEYS)
    repeat_interval = ceil_to_interval(
        routing.setting("repeat_minutes").cast("bigint") * MINUTE, routing.interval
    )
    repeat_due = (t - coalesce("last_news", "last_sent")) % repeat_interval == 0
    notifications = materialize(
        timeline.with_previous(
            timeline.slice(evaluations), last_news=when(col("has_news"), t)
        )
        .join(open_groups, list(GROUP_KEYS), "left")
        .withColumn(
            "cause", first_match([(col("has_news"), "change"), (repeat_due, "repeat")])
        )
        .where(col("cause").isNotNull())
        .select(
            *keys,
            "receiver",
            "cause",
            "n_firing",
            "n_resolved",
            "instances",
            "n_truncated",
        )
    )

    group_state = open_groups.unionByName(
        spans.select(*GROUP_KEYS, "opened_at", t.alias("last_firing")),
        allowMissingColumns=True,
    )
    next_open_groups = (
        group_state.unionByName(
            notifications.select(*GROUP_KEYS, t.alias("last_sent")),
            allowMissingColumns=True,
        )
        .groupBy(*GROUP_KEYS)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("opened_at", "last_firing", "last_sent")
            ]
        )
        .where(col("last_firing") > until - get_state_retention(routing))
    )
    return notifications, next_open_groups
