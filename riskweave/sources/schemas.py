"""Column names and schemas of the input feeds."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

KEY_COLUMN = "transaction_id"
LABEL_COLUMN = "is_fraud"
TIME_COLUMN = "transaction_dt"
AMOUNT_COLUMN = "transaction_amt"
CARD_COLUMN = "card1"

# Transaction fields of a scoring request, in feed column order.
REQUEST_FIELDS = {
    "transaction_amt": "double",
    "product_cd": "string",
    "card1": "bigint",
    "card2": "double",
    "card3": "double",
    "card4": "string",
    "card5": "double",
    "card6": "string",
    "addr1": "double",
    "addr2": "double",
    "dist1": "double",
    "p_emaildomain": "string",
    "r_emaildomain": "string",
}
NUMERIC_REQUEST_FIELDS = [
    name for name, dtype in REQUEST_FIELDS.items() if dtype != "string"
]

_KNOWN_COLUMN_TYPES = {
    KEY_COLUMN: "bigint",
    LABEL_COLUMN: "int",
    TIME_COLUMN: "bigint",
    **REQUEST_FIELDS,
}
# Counts (c), day deltas (d), masked features (v), distances (dist) and the first ten identity features (id).
_NUMERIC_COLUMN_PATTERN = re.compile(r"(c|d|v|dist)\d+|id_(0\d|10)")

# Transaction and identity schemas are omitted because their columns vary between feeds: see ``get_declared_type``.
FEED_SCHEMAS = {
    "csv_lines": "delivery_id bigint, line_no bigint, line_text string",
    "holdout_scores": "transaction_id bigint, model_name string, fold string, is_fraud int, score double",
    "serving_weights": "feature string, weight double",
    "score_requests": "request_id bigint, received_at timestamp_ntz, endpoint string, body string",
    "prediction_log": (
        "prediction_id bigint, model_id bigint, predicted_at timestamp_ntz, logged_at timestamp_ntz, prob double, "
        "latency_seconds double, "
        + ", ".join(f"{name} {dtype}" for name, dtype in REQUEST_FIELDS.items())
    ),
    "label_feedback": (
        "feedback_id bigint, prediction_id bigint, labelled_at timestamp_ntz, is_fraud int, channel string"
    ),
    "monitor_events": (
        "event_id bigint, model_id bigint, days_elapsed double, reported_at timestamp_ntz, "
        "recall double, auc double, max_psi double"
    ),
    "metric_samples": (
        "metric string, job string, instance string, label_set string, sampled_at timestamp_ntz, reading double"
    ),
    "alert_events": (
        "event_id bigint, sent_at timestamp_ntz, environment string, alertname string, instance string, "
        "severity string, team string, status string"
    ),
    "alert_webhooks": "webhook_id bigint, received_at timestamp_ntz, environment string, payload string",
}


def get_declared_type(name: str) -> str:
    """Return the SQL type of a transaction or identity column. Unknown columns default to string."""
    return _KNOWN_COLUMN_TYPES.get(
        name, "double" if _NUMERIC_COLUMN_PATTERN.fullmatch(name) else "string"
    )


def numeric_columns(df: DataFrame, *excluded: str) -> list[str]:
    """Return numeric column names in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded
    ]


def text_columns(df: DataFrame, *excluded: str) -> list[str]:
    """Return string column names in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in excluded
    ]


def get_numeric_features(df: DataFrame) -> list[str]:
    """Return numeric feature column names, excluding the key, label and time columns."""
    return numeric_columns(df, KEY_COLUMN, LABEL_COLUMN, TIME_COLUMN)


def get_numbered_columns(df: DataFrame, prefix: str) -> list[str]:
    """Return column names made of the prefix followed only by digits, e.g. ``d`` matches ``d7`` but not ``dist1``."""
    return [name for name in df.columns if re.fullmatch(rf"{prefix}\d+", name)]
