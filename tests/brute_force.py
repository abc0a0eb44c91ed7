"""Event-by-event versions of the stateful jobs, in plain Python, to compare the distributed ones with."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import timedelta

import pyarrow.parquet as pq

FIVE_MINUTES = timedelta(minutes=5)
NAMED_ALERTS = {
    "FraudRecallCritical",
    "DataDriftCritical",
    "DataDriftDetected",
    "APILatencyCritical",
    "FraudAPIDown",
}


def read_events(data_dir: str, table: str, time: str) -> list[dict]:
    """A feed's rows, each once, by time and id."""
    rows = {
        row["event_id"]: row
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }
    return sorted(rows.values(), key=lambda row: (row[time], row["event_id"]))


def is_breach(check: dict) -> bool:
    recall, auc, psi = (
        float("nan") if check[name] is None else check[name]
        for name in ("recall", "auc", "max_psi")
    )
    return recall < 0.75 or auc < 0.82 or psi > 0.2


def simulate_retrain_policy(
    checks: list[dict], interval: float, limits: bool, cooldown: float
) -> Iterator[tuple]:
    """Event id, model, day, decision, whether the schedule was due, and the retrains so far, for every check."""
    clock = defaultdict(float)
    last = {}
    count = Counter()
    for check in checks:
        model = check["model_id"]
        day = check["days_elapsed"]
        decision, due = "cooldown", False
        if model not in last or day >= last[model] + cooldown:
            due = day - clock[model] >= interval
            decision = (
                "threshold"
                if limits and is_breach(check)
                else "periodic" if due else "none"
            )
        if due:
            clock[model] = day
        if decision in ("threshold", "periodic"):
            last[model] = day
            count[model] += 1
        yield check["event_id"], model, day, decision, due, count[model]


def live_retrains(data_dir: str) -> list[tuple]:
    trace = simulate_retrain_policy(
        read_events(data_dir, "monitor_events", "reported_at"), 14, True, 0.5
    )
    return [
        (*head, decision, count)
        for *head, decision, _, count in trace
        if decision in ("threshold", "periodic")
    ]


def _resolve_route(alertname: str, severity: str) -> tuple[str, int, int]:
    if alertname in NAMED_ALERTS:
        return "retrain", 10, 30
    return {"critical": ("retrain", 15, 60), "warning": ("log_only", 30, 120)}.get(
        severity, ("log_only", 30, 240)
    )


def _active_instances(events: list[dict], now) -> set[str]:
    latest = {event["instance"]: event for event in events if event["sent_at"] <= now}
    return {
        name
        for name, e in latest.items()
        if e["status"] == "firing" and now - e["sent_at"] < FIVE_MINUTES
    }


def _flush_times(events: list[dict], wait_seconds: int) -> Iterator:
    sessions = []
    for time in (event["sent_at"] for event in events if event["status"] == "firing"):
        if sessions and time - sessions[-1][-1] < 2 * FIVE_MINUTES:
            sessions[-1].append(time)
        else:
            sessions.append([time])
    for session in sessions:
        now = session[0] + timedelta(seconds=wait_seconds)
        while now < session[-1] + 2 * FIVE_MINUTES:
            yield now
            now += FIVE_MINUTES


def dispatched_messages(data_dir: str) -> Iterator[tuple]:
    events, groups, critical = (
        read_events(data_dir, "alert_events", "sent_at"),
        defaultdict(list),
        defaultdict(list),
    )
    # At the end of the input, the alerts that still fire stay as they are for one more look.
    end = events[-1]["sent_at"]
    alert = ("environment", "alertname", "severity", "team", "instance")
    last = {tuple(e[name] or "" for name in alert): e for e in events}
    events += [
        {**e, "sent_at": end} for e in last.values() if _active_instances([e], end)
    ]
    for event in events:
        groups[
            event["environment"],
            event["alertname"],
            event["severity"] or "",
            event["team"] or "",
        ].append(event)
        if event["severity"] == "critical":
            critical[event["environment"], event["alertname"]].append(event)

    for group, own in groups.items():
        receiver, wait_seconds, repeat_minutes = _resolve_route(*group[1:3])
        room = 5 if receiver == "retrain" else 10
        reported = set()
        last_sent = None
        for now in _flush_times(own, wait_seconds):
            active = _active_instances(own, now)
            firing = (
                set()
                if group[2] == "warning" and _active_instances(critical[group[:2]], now)
                else active
            )
            resolved = reported - active if receiver == "log_only" else set()
            changed = bool(firing - reported or resolved)
            reported = firing
            if changed or (
                firing and now - last_sent >= timedelta(minutes=repeat_minutes)
            ):
                last_sent, names = now, sorted(firing | resolved)
                counts = (
                    len(firing),
                    len(resolved),
                    ",".join(names[:room]),
                    len(names[room:]),
                )
                if now < end + FIVE_MINUTES:
                    yield receiver, *group, now, (
                        "change" if changed else "repeat"
                    ), *counts
