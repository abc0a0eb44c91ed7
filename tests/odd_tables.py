"""Generate a small synthetic version of every input table, with a high proportion of edge cases."""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from riskweave.sources.schemas import FEED_SCHEMAS, get_declared_type

START = datetime(2026, 3, 2, 8)
NULL_OR_NON_FINITE = [None, math.nan, math.inf, -math.inf]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def write_rows(folder: Path, name: str, rows: list) -> None:
    """Write rows (dicts, or tuples in feed schema order) to a Parquet table in the given directory."""
    if name in FEED_SCHEMAS:
        columns = [column.split() for column in FEED_SCHEMAS[name].split(",")]
    else:
        columns = [(column, get_declared_type(column)) for column in rows[0]]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / f"{name}.parquet")


def _maybe_corrupt(
    random: Random, value: float, probability: float = 0.1
) -> float | None:
    return random.choice(NULL_OR_NON_FINITE) if random.random() < probability else value


def _request_fields(random: Random) -> dict:
    domains = [
        "anon.example",
        "ANON.Example",
        "anon.example ",
        "post.example.",
        "nodot",
        "",
        "почта.TEST",
        None,
    ]
    amounts = [
        19.99,
        -0.25,
        -1.0,
        0.0,
        5.0,
        100.0,
        60000.0,
        round(random.uniform(1, 900), 2),
    ]
    return {
        "transaction_amt": _maybe_corrupt(random, random.choice(amounts)),
        "product_cd": random.choice(["W", "w", "H", "unknown", None]),
        "card1": random.choice(
            [9, 9, 10, None, random.randrange(20), random.randrange(10**6)]
        ),
        "card2": _maybe_corrupt(
            random, random.choice([312.0, 0.5, 0.0005, 12345678.0, -7.25])
        ),
        "card3": _maybe_corrupt(random, 140.0),
        "card4": random.choice(["velora", "Velora", "nan", "a_b", "", None]),
        "card5": _maybe_corrupt(random, random.randrange(11) / 10),
        "card6": random.choice(["debit", "credit", "ｃredit", "💳", None]),
        "addr1": _maybe_corrupt(
            random, random.choice([0.0, -0.0, float(random.randrange(70))])
        ),
        "addr2": _maybe_corrupt(random, 71.0, 0.95),
        "dist1": _maybe_corrupt(random, float(random.randrange(5)), 0.6),
        "p_emaildomain": random.choice(domains),
        "r_emaildomain": random.choice(domains),
    }


def _card_transactions(random: Random) -> list[dict]:
    rows = []
    for i in range(600):
        is_fraud = int(random.random() < 0.06)
        # A third of the rows share one timestamp, so the era and training split boundaries fall on tied rows.
        seconds = random.choice(
            [3_000_000, 3600 * random.randrange(-5, 900), random.randrange(5_000_000)]
        )
        missing_rate = random.choice([0.02, 0.02, 0.3, 0.97, 1.0])
        row = {
            "transaction_id": i * 10**15 - 7,
            "is_fraud": is_fraud,
            "transaction_dt": seconds,
        }
        row |= _request_fields(random)
        row |= {f"c{n}": float(random.randrange(n + 1)) for n in range(1, 15)}
        row |= {
            f"d{n}": _maybe_corrupt(random, float(random.randrange(300)), missing_rate)
            for n in range(1, 16)
        }
        row |= {
            f"m{n}": random.choice(["T", "F", None][: 2 + (n > 1)])
            for n in range(1, 10)
        }
        row |= {
            f"v{n}": _maybe_corrupt(
                random, round(random.gauss(is_fraud, 1), 1), missing_rate
            )
            for n in range(1, 30)
        }
        rows.append(
            row | {"c3": 2.0, "c4": 1.0 if seconds < 10**6 else None, "d7": None}
        )
    return rows


def _txn_identity(random: Random) -> list[dict]:
    devices = [
        'Deskos "Pro", 2',
        " padded ",
        "back\\slash",
        "two\nlines",
        "",
        "NaN",
        "Užmin " * 400,
    ]
    return [
        {"transaction_id": i * 10**15 - 7}
        | {
            f"id_{n:02}": _maybe_corrupt(
                random, float(random.randrange(9)), 1.0 if n == 8 else 0.2
            )
            for n in range(1, 11)
        }
        | {
            f"id_{n}": f"kind {random.randrange(3 if n < 15 else 35 + n)}"
            for n in range(11, 17)
        }
        | {"device_type": random.choice(["mobile", "desktop", None])}
        | {
            "device_info": random.choice(
                [random.choice(devices), f"model {random.randrange(150)}"]
            )
        }
        for i in range(100, 620)
    ]


def _csv_lines(_: Random) -> list[tuple]:
    header = "transaction_id,is_fraud,transaction_dt,transaction_amt,card1,product_cd"
    files = {
        1: [
            header,
            "1,0,10,5.5,7,W",
            "2,1,11,,,NaN",
            "2,0,12,50000,8, H ",
            "3,0,13,0.01,9,W",
            "",
            "4,0,14",
        ],
        2: [
            header,
            "1,1,20,6.5,7,C",
            "3,2,21,1,1,W",
            "5,0,22,$4,1,W",
            "6,0,2.5,1,1,W",
            "7,0,24,0,1,W",
            ",0,25,1,1,W",
        ],
        3: [
            header,
            "8,0,30,50000.01,1,W",
            "9,-1,31,-3,x,W",
            "9223372036854775808,0,32,1,1,W",
            "10,0,33,1,1,W,more",
        ],
        4: [
            "note,transaction_amt,transaction_dt,is_fraud,transaction_id",
            "hi,9,40,1,11",
            ", 9,4,1,12",
            ",1d,4,1,13",
        ],
        5: [
            "transaction_id,Is_Fraud,transaction_dt,transaction_amt",
            "1,0,50,1",
            ",,,",
            ",,,NaN",
        ],
        6: [header],
    }
    rows = [
        (delivery_id, line_no, line)
        for delivery_id, lines in files.items()
        for line_no, line in enumerate(lines)
    ]
    return [*rows, (7, 1, "14,0,70,1,1,W")]


def _holdout_scores(random: Random) -> list[tuple]:
    scorers = {
        "sharp": lambda is_fraud: min(
            1.0, max(0.0, random.gauss(0.2 + 0.55 * is_fraud, 0.12))
        ),
        "hundredths": lambda is_fraud: random.randrange(
            30 * is_fraud, 71 + 30 * is_fraud
        )
        / 100,
        "crowded": lambda is_fraud: 1e-12 * random.randrange(1 + 9 * is_fraud, 40),
        "constant": lambda _: 0.5,
        "dirty": lambda _: random.choice(
            [*NULL_OR_NON_FINITE, -0.1, 1.5, 0.0, 1.0, 0.3]
        ),
    }
    rows = []
    for i in range(300, 610):
        transaction_id, fold, label = (
            i * 10**15 - 7,
            ("val", "test")[i % 2],
            random.choice([0, 0, 0, 0, 0, 0, 1, 1, 2]),
        )
        rows += [
            (transaction_id, name, fold, label, score(label == 1))
            for name, score in scorers.items()
        ]
        rows.append(
            (transaction_id, f"only_{fold}", fold, int(fold == "test"), random.random())
        )
    return rows


def _serving_weights(_: Random) -> list[tuple]:
    derived_weights = [
        ("intercept", -1.5),
        ("amt_log", 0.3),
        ("transaction_hour", 0.05),
        ("transaction_day", -0.1),
    ]
    return [
        *derived_weights,
        ("card2", 1e-7),
        ("c3", 0.2),
        ("v212", 0.3),
        *[(f"v{n}", 0.9 - n / 11) for n in range(1, 24)],
    ]


def _score_requests(_: Random) -> list[tuple]:
    items = [
        {"transaction_amt": 100},
        {
            "transaction_id": "t-1",
            "transaction_amt": "12.50",
            "transaction_dt": -90000,
            "v1": "2.5",
            "v2": "n/a",
        },
        {
            "v3": [1],
            "v4": True,
            "v212": 9,
            "intercept": 50,
            "card2": None,
            "transaction_amt": 1e6,
            "memo": 'a "順番"',
        },
        {
            "transaction_amt": 1e-7,
            "transaction_dt": "18259468",
            "card1": 4.5,
            "v1": -4000,
        },
        *[
            {"transaction_amt": amount}
            for amount in (-50, 0, 1000000.01, None, "twelve", "", "NaN", True, [1])
        ],
        {"transaction_amt": -1, "addr1": {}},
        {"Transaction_Amt": 5},
        {},
    ]
    # Deliberately malformed request bodies.
    malformed_bodies = [
        None,
        "",
        "null",
        "[1,2]",
        '"{}"',
        '{"transaction_amt": 5',
        '{"transaction_amt": 5} x',
        "{'a': 1}",
    ]
    batches = [
        [],
        items[:4],
        items[:5],
        [items[6], items[4]],
        items,
        [items[0], 3],
        [None],
        {},
        None,
        "[]",
    ]
    requests = [
        ("/predict", body) for body in [*map(json.dumps, items), *malformed_bodies]
    ]
    requests += [
        ("/predict/batch", body)
        for body in [
            *(json.dumps({"transactions": b}) for b in batches),
            "{}",
            *malformed_bodies,
        ]
    ]
    return [
        (request_id, at(request_id), endpoint, body)
        for request_id, (endpoint, body) in enumerate(requests)
    ]


def _predicted_second(prediction_id: int) -> float:
    return Random(prediction_id).choice(
        [
            60 * Random(-prediction_id).randrange(180),
            Random(prediction_id + 9000).randrange(10**7) / 1000,
        ]
    )


def _prediction_log(random: Random) -> list[tuple]:
    return [
        (
            prediction_id,
            random.choices([1, 2, 3], [60, 38, 2])[0],
            at(_predicted_second(prediction_id)),
            at(
                _predicted_second(prediction_id)
                + random.choice([0, 1, 30, 30, 900, 3599, 3600, 3600.001, 20000])
            ),
            random.choice([0.0, 0.3, 0.5, 1.0, random.random()]),
            _maybe_corrupt(random, random.choice([0.01, 0.5, 7.0, random.random()])),
            *_request_fields(random).values(),
        )
        for prediction_id in range(1500)
    ]


def _label_feedback(random: Random) -> list[tuple]:
    delays = [-5, 0, 0.25, 60, 60, 600, 3600, 3600.001, 900000]
    rows = []
    for feedback_id in range(3000):
        prediction_id = random.choice([5, *random.sample(range(1550), 5)])
        label = random.choice([0, 0, 0, 1, None, 2])
        labelled_at = at(_predicted_second(prediction_id) + random.choice(delays))
        rows.append(
            (
                feedback_id,
                prediction_id,
                labelled_at,
                label,
                random.choice(["bank", None]),
            )
        )
    return rows


def _monitor_events(random: Random) -> list[tuple]:
    def sample_metric(
        healthy_value: float, threshold: float, *breaching_values: float
    ) -> float | None:
        return random.choice(
            [healthy_value] * 12 + [None, math.nan, threshold, *breaching_values]
        )

    rows = []
    for event_id in range(400):
        model_id = random.choices([1, 2, 3, 4], [75, 20, 4, 1])[0]
        day = random.randrange(8 * 60) / 8
        metrics = (
            sample_metric(0.9, 0.75, 0.70, 0.65625),
            sample_metric(0.9, 0.82, 0.81),
            sample_metric(0.1, 0.2, 1234.5),
        )
        rows.append(
            (
                event_id,
                model_id,
                day,
                at(86400 * (day + random.choice([0, 0, 1, 2]))),
                *metrics,
            )
        )
    return rows


def _metric_samples(random: Random) -> list[tuple]:
    pods = ["namespace=risk-prod,pod=a", "namespace=risk-prod-2,pod=b"]
    counters = {
        "fraud_api_requests_total": {
            "endpoint=/predict,status_code=200": 30,
            "endpoint=/predict,status_code=500": 3,
        }
        | {"status_code=5000": 2},
        "fraud_predictions_total": {"prediction=fraud": 8, "prediction=non_fraud": 60},
        "node_cpu_seconds_total": {
            "cpu=0,mode=idle": 20,
            "cpu=1,mode=idle": 9,
            "cpu=0,mode=idler": 9,
        },
        "container_cpu_usage_seconds_total": dict.fromkeys(pods, 90),
        "fraud_api_request_latency_seconds_bucket": {
            f"endpoint=/predict,le={le}": 20 for le in ("0.5", "2.0", "+Inf")
        }
        | {"endpoint=/predict/batch,le=0.5": 0},
        "fraud_prediction_confidence_bucket": {
            "le=0.0": 0,
            "le=0.3": 11,
            "le=1.0": 18,
            "le=+Inf": 20,
        },
    }
    gauges = {
        "up": {"": [0, 1]},
        "fraud_model_recall": {
            "": [0.6, 0.7, 0.75, 0.8, 0.9],
            "shard=2": [0.5, 0.5, 0.5, 0.9],
        },
        "fraud_false_positive_rate": {"": [0.05, 0.1, 0.15, 0.2]},
        "fraud_feature_psi_score": {"": [0.1, 0.2, 0.3, 0.5, 0.6]},
        "fraud_drifted_features_count": {"": [0, 3, 10]},
        "fraud_input_missing_rate": {"": [0.05, 0.15, 0.2]},
        "fraud_transaction_amount_mean": {
            "": [20, 100, 150, 400],
            "sign=minus": [-5, 0],
        },
        "node_memory_MemAvailable_bytes": {"": [10, 25, 80], "zone=x": [1]},
        "node_memory_MemTotal_bytes": {"": [100, 100, 0]},
        "container_spec_cpu_quota": dict.fromkeys(pods, [0.5, 1, 0]),
        "container_memory_usage_bytes": dict.fromkeys(pods, [50, 90, 95]),
        "container_spec_memory_limit_bytes": dict.fromkeys(pods, [100, 100, 0]),
        "kube_pod_container_status_last_terminated_reason": {
            f"{pods[0]},reason={reason}": [0, 1] for reason in ("OOMKilled", "X")
        },
    }
    rows = []
    for job, instance in (("fraud-api", "one"), ("node", "two")):
        timestamps, elapsed_seconds = [], 0
        for _ in range(260):
            elapsed_seconds += random.choices(
                [15, 30, 60, 300, 3 * 3600, 12 * 3600], [25, 25, 35, 10, 3, 2]
            )[0]
            timestamps.append(at(elapsed_seconds))
        for metric, series in (counters | gauges).items():
            for labels, value_spec in series.items():
                value = 0
                for timestamp in timestamps:
                    if metric in counters:
                        value = value * (random.random() > 0.02) + random.randint(
                            0, value_spec
                        )
                    elif random.random() < 0.12:
                        value = random.choice(value_spec)
                    rows.append(
                        (
                            metric,
                            job,
                            instance,
                            labels,
                            timestamp,
                            _maybe_corrupt(random, float(value), 0.04),
                        )
                    )
    return rows


def _alert_events(random: Random) -> list[tuple]:
    alert_types = [
        ("DataDriftDetected", "warning", "ml"),
        ("DataDriftDetected", "critical", "ml"),
        ("FraudRecallWarning", "warning", None),
        ("FraudRecallWarning", "Critical", "ml"),
        ("FraudRecallWarning", None, ""),
        ("datadriftcritical", "critical", "ml"),
    ]
    random_events = [
        (
            at(30 * random.randrange(600)),
            random.choice(["prod", "prod", "lab"]),
            name,
            f"host-{random.randrange(3)}",
            severity,
            team,
            random.choice(["firing", "firing", "firing", "resolved"]),
        )
        for name, severity, team in random.choices(alert_types, k=700)
    ]
    periodic_events = [
        (at(240 * n), "edge", "FraudAPIDown", "host-0", "critical", "ops", "firing")
        for n in range(70)
    ]
    burst_events = [
        (
            at(4000 + host),
            "edge",
            name,
            f"host-{host}",
            severity,
            team,
            "firing" if host % 5 else "resolved",
        )
        for name, severity, team in alert_types[1:3]
        for host in range(16)
    ]
    return [
        (event_id, *event)
        for event_id, event in enumerate(random_events + periodic_events + burst_events)
    ]


def _alert_webhooks(random: Random) -> list[tuple]:
    names = [
        "FraudRecallCritical",
        "FraudRecallWarning",
        "DataDriftDetected",
        "FraudAPIDown",
        "fraudapidown",
        "Other",
    ]
    values = [
        "0.9",
        "0.74996",
        "0.20004",
        " 0.61 ",
        "6.10e-01",
        "0.05",
        "65%",
        "n/a",
        "NaN",
        "1e999",
        "",
        None,
    ]

    def make_alert() -> object:
        status = random.choice(["firing", "firing", "firing", "resolved", "FIRING"])
        complete_alert = {
            "status": status,
            "labels": {"alertname": random.choice(names)},
        }
        complete_alert["annotations"] = {"value": random.choice(values)}
        return random.choice(
            [complete_alert] * 10
            + [{"status": status}, {"status": status, "labels": 3}, None, 7]
        )

    payloads = [
        json.dumps({"alerts": [make_alert() for _ in range(random.randrange(5))]})
        for _ in range(150)
    ]
    # Deliberately malformed payloads.
    payloads += [
        None,
        "",
        "{}",
        "[]",
        "3",
        '{"version": 4}',
        '{"alerts": null}',
        '{"alerts": [{"status": "firing"',
    ]
    return [
        (n, at(1800 * n), random.choice(["prod", "lab"]), payload)
        for n, payload in enumerate(payloads)
    ]


def write_edge_case_tables(folder: Path) -> None:
    """Write all twelve tables in random row order, adding duplicate rows to the feeds that allow them."""
    unique_builders = (
        _card_transactions,
        _txn_identity,
        _csv_lines,
        _holdout_scores,
        _serving_weights,
    )
    builders_with_duplicates = (
        _score_requests,
        _prediction_log,
        _label_feedback,
        _monitor_events,
        _metric_samples,
        _alert_events,
        _alert_webhooks,
    )
    for builder in (*unique_builders, *builders_with_duplicates):
        random = Random(builder.__name__)
        rows = builder(random)
        if builder in builders_with_duplicates:
            rows += random.choices(rows, k=len(rows) // 4)
        random.shuffle(rows)
        write_rows(folder, builder.__name__.lstrip("_"), rows)
