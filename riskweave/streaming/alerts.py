"""Streaming alerts: gauge rule transitions, notification throttling, and timer-based dispatch to receivers.

State between batches is stored in tables and updated by the batch operators. A per-key state function would send all
of a hot key's rows in a batch to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from riskweave.functions.clock import MINUTE, SECOND, from_micros, to_micros
from riskweave.operators.alerts import (
    GROUP_KEYS,
    RoutingConfig,
    build_firing_spans,
    is_firing,
)
from riskweave.operators.dispatch import (
    OPEN_GROUP_SCHEMA,
    dispatch,
    get_state_retention,
)
from riskweave.operators.firings import throttle_rule, compute_firings
from riskweave.operators.rules import (
    ALERT_KEYS,
    evaluate_gauge_rules,
    load_rules,
    get_rule_setting,
    with_alert_state,
)
from riskweave.operators.series import SERIES_KEYS
from riskweave.operators.timeline import Timeline
from riskweave.sources.storage import materialize
from riskweave.sources.tables import records_to_df, table_path
from riskweave.streaming.runtime import StreamRun

# The gauges whose rules are evaluated continuously.
MONITORED_GAUGES = ("fraud_model_recall", "fraud_feature_psi_score")

_SAMPLE_SCHEMA = "metric string, instance string, label_set string, sampled_at timestamp_ntz, reading double"
_ALERT_SCHEMA = "alertname string, instance string, label_set string"
_TRANSITION_SCHEMA = f"{_ALERT_SCHEMA}, changed_at timestamp_ntz, status string, active_at timestamp_ntz, reading double"
_GROUP_SCHEMA = "environment string, alertname string, severity string, team string"
_EVENT_SCHEMA = (
    f"event_id bigint, t bigint, {_GROUP_SCHEMA}, instance string, status string"
)
_NOTIFICATION_SCHEMA = f"event_id bigint, {_GROUP_SCHEMA}, sent_at timestamp_ntz, repeat_minutes int, notification_no bigint"
_MESSAGE_SCHEMA = (
    f"receiver string, {_GROUP_SCHEMA}, sent_at timestamp_ntz, cause string, n_firing bigint, n_resolved bigint, "
    "instances string, n_truncated bigint"
)
_STEPS_PER_BATCH = 1_000_000


def watch_gauges(
    run: StreamRun, samples_path: str, rules_path: str | None = None
) -> DataFrame:
    """Append an event whenever a recall or drift alert starts firing or resolves.

    A sample that arrives after newer ones in its series cannot retract emitted events, so it goes to ``out_of_order``.
    """
    rules = [
        rule
        for rule in load_rules(run.spark, "gauge", rules_path)
        if rule.metric in MONITORED_GAUGES
    ]
    transitions = run.append_table("transitions", _TRANSITION_SCHEMA)
    state_table = run.upsert_table(
        "alert_positions",
        f"{_ALERT_SCHEMA}, last_seen bigint, active_since bigint",
        ALERT_KEYS,
    )
    out_of_order = run.append_table("out_of_order", _SAMPLE_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        evaluated = evaluate_gauge_rules(batch, rules)
        t = col("t")
        prior_state = state_table.lookup(evaluated, before=batch_id)
        joined = evaluated.join(prior_state, list(ALERT_KEYS), "left")
        sample_columns = {
            "metric": get_rule_setting(rules, "metric"),
            "sampled_at": from_micros(t),
        }
        late_samples = (
            joined.where("t <= last_seen")
            .withColumns(sample_columns)
            .select(*out_of_order.columns)
        )
        out_of_order.write(late_samples.distinct(), batch_id)
        new_samples = joined.where("last_seen is null or t > last_seen")
        # Represent each ongoing breach by placeholders for its first and latest samples. Their reading is null.
        placeholders = prior_state.where(col("active_since").isNotNull()).select(
            *ALERT_KEYS,
            explode(array_distinct(array("active_since", "last_seen"))).alias("t"),
            lit(True).alias("met"),
        )
        samples = new_samples.select(*ALERT_KEYS, t, "met", "reading").unionByName(
            placeholders, allowMissingColumns=True
        )
        states = materialize(
            with_alert_state(samples, rules).withColumn(
                "fires", col("state") == "firing"
            )
        )

        timeline = Timeline(ALERT_KEYS)
        changes = (
            timeline.with_previous(
                timeline.slice(states),
                fired=col("fires"),
                was_active_at=col("active_at"),
            )
            .where(
                col("reading").isNotNull()
                & (col("fires") != coalesce("fired", lit(False)))
            )
            .withColumns(
                {
                    "changed_at": from_micros(t),
                    "status": when(col("fires"), "firing").otherwise("resolved"),
                    "active_at": from_micros(coalesce("active_at", "was_active_at")),
                }
            )
        )
        transitions.write(changes, batch_id)
        state_aggs = (
            F.max(t).alias("last_seen"),
            max_by("active_at", t).alias("active_since"),
        )
        state_table.write(states.groupBy(*ALERT_KEYS).agg(*state_aggs), batch_id)

    monitored = run.source(samples_path, "metric_samples").where(
        col("metric").isin(*MONITORED_GAUGES)
    )
    timestamped = monitored.withColumn("t", to_micros("sampled_at"))
    run.process(
        transitions=run.once(
            "seen", timestamped, [*SERIES_KEYS, "t"], "t", process_batch
        )
    )
    return transitions.read()


def notify_sparingly(
    run: StreamRun, events_path: str, routes_path: str | None = None
) -> DataFrame:
    """Append notifications for firing groups, throttled to one per repeat interval of the group's route."""
    repeat_minutes = RoutingConfig.load(run.spark, routes_path).setting(
        "repeat_minutes"
    )
    notifications = run.append_table("notifications", _NOTIFICATION_SCHEMA)
    state_table = run.upsert_table(
        "notified_groups",
        f"{_GROUP_SCHEMA}, last_sent bigint, n_sent bigint",
        GROUP_KEYS,
    )

    def process_batch(firing: DataFrame, batch_id: int) -> None:
        # Use a struct as a null-safe join key, since null is a valid severity or team here.
        prior_state = state_table.read(batch_id).select(
            struct(*GROUP_KEYS).alias("group"), "last_sent", "n_sent"
        )
        candidates = (
            firing.groupBy(*GROUP_KEYS, to_micros("sent_at").alias("t"))
            .agg(F.min("event_id").alias("event_id"))
            .join(prior_state, struct(*GROUP_KEYS) == col("group"), "left")
            .drop("group")
        )
        rule = throttle_rule(
            repeat_minutes.cast("bigint") * MINUTE, last_time=col("last_sent")
        )
        notification_no = coalesce("n_sent", lit(0)) + col("firing_no")
        sent = compute_firings(candidates, GROUP_KEYS, ["t"], rule).withColumns(
            {
                "sent_at": from_micros("t"),
                "repeat_minutes": repeat_minutes,
                "notification_no": notification_no,
            }
        )
        notifications.write(sent, batch_id)
        state_aggs = (
            F.max(to_micros("sent_at")).alias("last_sent"),
            F.max("notification_no").alias("n_sent"),
        )
        state_table.write(
            notifications.read_batch(batch_id).groupBy(*GROUP_KEYS).agg(*state_aggs),
            batch_id,
        )

    run.process(
        notifications=(
            run.source(events_path, "alert_events").where(is_firing()),
            process_batch,
        )
    )
    return notifications.read()


class AlertDispatcher:
    """Runs the alert timers on a logical clock that advances with event time and with idle time.

    Tables are versioned by step. Each batch is one step; idle periods and flushes use the step numbers after it.
    """

    def __init__(self, run: StreamRun, routing: RoutingConfig):
        self._spark, self._routing = run.spark, routing
        self.messages = run.append_table("messages", _MESSAGE_SCHEMA)
        self.too_late = run.append_table("too_late", _EVENT_SCHEMA)
        self._flushed = run.journal(
            "flushed", f"{_MESSAGE_SCHEMA}, t bigint", ranged_by="t"
        )
        self._recent = run.append_table("recent_events", _EVENT_SCHEMA)
        self._open_groups = run.append_table("open_groups", OPEN_GROUP_SCHEMA)
        self._clock = run.append_table("clock", "t bigint")

    def absorb(self, events: DataFrame, batch_id: int) -> None:
        """Process deduplicated events and send the messages due up to the latest event time.

        A late event takes effect at the current clock time. If it is older than the state retention period, or its
        alert already has a newer event, it goes to ``too_late``.
        """
        step, t = batch_id * _STEPS_PER_BATCH, col("t")
        min_time, max_time = events.agg(F.min(t), F.max(t)).first()
        if max_time is None:
            return
        (since,), retained = self._clock.read_last(step).first() or (
            min_time,
        ), self._recent.read_last(step)
        latest_times = retained.groupBy(*GROUP_KEYS, "instance").agg(
            F.max(t).alias("latest")
        )
        events = events.join(latest_times, [*GROUP_KEYS, "instance"], "left")
        is_stale = t < greatest(
            "latest", lit(since - get_state_retention(self._routing))
        )
        self.too_late.write(events.where(is_stale), step)
        accepted = (
            events.where(~is_stale)
            .withColumn("t", greatest(t, lit(since)))
            .drop("latest")
        )
        self._advance(
            materialize(retained.unionByName(accepted)),
            since,
            max(since, max_time),
            step,
        )

    def wait(self, seconds: float) -> None:
        """Advance the clock by ``seconds`` of idle time, as long as any timer is still running."""
        step = self._next_step()
        retained = self._recent.read_last(step)
        if self._clock.batch_ids() and not retained.isEmpty():
            (since,) = self._clock.read_last().first()
            self._advance(retained, since, since + round(seconds * SECOND), step)

    def flush(self) -> None:
        """Fire every group's pending timer using the current alert state, without advancing the clock.

        When the clock reaches a flushed timer, its message is resent only if later events have changed it.
        """
        if not self._clock.batch_ids():
            return
        step, (now,) = self._next_step(), self._clock.read_last().first()
        retained = self._recent.read_last(step)
        # The end of the input does not mean an alert has resolved, so re-emit firing alerts to avoid a timeout.
        firing = build_firing_spans(
            retained, [*GROUP_KEYS, "instance"], self._routing.timeout
        ).where(col("until") > now)
        events = materialize(
            retained.unionByName(
                firing.drop("until").withColumn("t", lit(now))
            ).distinct()
        )
        due_messages, _ = dispatch(
            events,
            self._open_groups.read_last(step),
            self._routing,
            now,
            now + self._routing.interval,
        )
        self._flushed.record(self._unsent(due_messages, now, step), step)
        self.messages.write(self._flushed.read_batch(step), step)

    def _next_step(self) -> int:
        """Return the step after the last completed one, so that a partially written step is overwritten."""
        completed_flushes = set(self._flushed.batch_ids()) & set(
            self.messages.batch_ids()
        )
        return max([*self._clock.batch_ids(), *completed_flushes], default=0) + 1

    def _advance(self, events: DataFrame, since: int, until: int, step: int) -> None:
        due_messages, open_groups = dispatch(
            events, self._open_groups.read_last(step), self._routing, since, until
        )
        self.messages.write(self._unsent(due_messages, since, step), step)
        self._open_groups.write(open_groups, step)
        self._recent.write(
            events.where(col("t") > until - get_state_retention(self._routing)), step
        )
        self._clock.write(records_to_df(self._spark, [{"t": until}], "t bigint"), step)

    def _unsent(self, due_messages: DataFrame, since: int, step: int) -> DataFrame:
        flushed = self._flushed.between(
            since, since + self._routing.interval, before=step
        )
        return due_messages.withColumn("sent_at", from_micros("t")).join(
            flushed, self.messages.columns, "left_anti"
        )


def dispatch_alerts(
    run: StreamRun, events_path: str, routes_path: str | None = None
) -> DataFrame:
    """Append each receiver's messages, applying inhibition, routing, grouping and all three timers.

    Delivery never depends on a later event arriving: a continuous job advances its clock while idle, and a catch-up
    job flushes the pending timers when it ends.
    """
    dispatcher = AlertDispatcher(run, RoutingConfig.load(run.spark, routes_path))
    events = (
        run.source(events_path, "alert_events")
        .fillna("", list(GROUP_KEYS))
        .withColumn("t", to_micros("sent_at"))
    )
    flow = run.once(
        "seen",
        events.select(*dispatcher.too_late.columns),
        ["event_id"],
        "t",
        dispatcher.absorb,
    )
    run.process(when_idle=dispatcher.wait, messages=flow)
    if not run.every:
        dispatcher.flush()
    return dispatcher.messages.read()


def stream_alert_transitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the metric samples in ``data_dir`` and return all recall and drift alert transitions."""
    return watch_gauges(
        StreamRun.catch_up(spark, output_dir), table_path(data_dir, "metric_samples")
    )


def stream_alert_repeats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the alert events in ``data_dir`` and return those that triggered a notification."""
    return notify_sparingly(
        StreamRun.catch_up(spark, output_dir), table_path(data_dir, "alert_events")
    )


def stream_alert_dispatch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the alert events in ``data_dir`` and return the messages dispatched to each receiver."""
    return dispatch_alerts(
        StreamRun.catch_up(spark, output_dir), table_path(data_dir, "alert_events")
    )
