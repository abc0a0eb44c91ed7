"""Parsing of alert payloads sent to the retraining webhook."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    from_json,
    get,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from riskweave.functions.documents import parse_json_object
from riskweave.functions.labels import first_match
from riskweave.functions.numbers import is_finite, parse_decimal, stripped

RECALL_DROP = "recall_drop"
DRIFT_ALERT = "drift_alert"
DEGRADATION = "performance_degradation"
# Maps each alert name to its retraining trigger reason.
TRIGGER_REASONS = {
    "FraudRecallCritical": RECALL_DROP,
    "FraudRecallWarning": RECALL_DROP,
    "DataDriftCritical": DRIFT_ALERT,
    "DataDriftDetected": DRIFT_ALERT,
    "LowConfidencePredictions": DEGRADATION,
    "APILatencyCritical": DEGRADATION,
    "APIHighErrorRate": DEGRADATION,
    "FraudAPIDown": DEGRADATION,
}

_ALERT_SCHEMA = (
    "status string, labels struct<alertname: string>, annotations struct<value: string>"
)


def trigger_reason(alertname: Column) -> Column:
    """Return the trigger reason for an alert name, or null if it is unmapped."""
    return first_match(
        (alertname == name, reason) for name, reason in TRIGGER_REASONS.items()
    )


def parse_webhooks(webhooks_df: DataFrame) -> DataFrame:
    """Add ``firing`` (the name and finite value of each firing alert, in payload order) and the call's ``outcome``."""

    def extract_name_and_value(alert: Column) -> Column:
        value = parse_decimal(stripped(alert["annotations"]["value"]))
        name = coalesce(alert["labels"]["alertname"], lit(""))
        return struct(
            name.alias("alertname"), when(is_finite(value), value).alias("value")
        )

    # Parse alerts individually so that one malformed alert does not invalidate the rest.
    raw_alerts = when(
        col("_fields").isNotNull(),
        from_json("payload", "alerts array<string>")["alerts"],
    )
    alerts = transform(raw_alerts, lambda alert: from_json(alert, _ALERT_SCHEMA))
    outcome_rules = [(size("firing") > 0, "dispatch"), (size("_fields") > 0, "skipped")]
    return (
        webhooks_df.withColumn("_fields", parse_json_object(col("payload")))
        .withColumn(
            "firing",
            transform(
                F.filter(alerts, lambda alert: alert["status"] == "firing"),
                extract_name_and_value,
            ),
        )
        .withColumn("outcome", first_match(outcome_rules, "invalid"))
        .drop("_fields")
    )


def last_alert_value(reason: str) -> Column:
    """Return the last non-null value among a parsed call's firing alerts with the given trigger reason."""
    matching_alerts = F.filter(
        "firing", lambda alert: trigger_reason(alert["alertname"]) == reason
    )
    return try_element_at(array_compact(matching_alerts["value"]), lit(-1))


def build_trigger_columns() -> dict[str, Column]:
    """Build the retraining trigger columns for a parsed call. All are null unless its outcome is ``dispatch``."""
    alert_names = col("firing")["alertname"]
    columns = {
        "n_firing": size("firing"),
        "alert_names": array_join(alert_names, ","),
        "trigger_reason": coalesce(
            get(array_compact(transform(alert_names, trigger_reason)), 0),
            lit(DEGRADATION),
        ),
        "current_recall": last_alert_value(RECALL_DROP),
        "drift_score": last_alert_value(DRIFT_ALERT),
    }
    return {
        name: when(col("outcome") == "dispatch", value)
        for name, value in columns.items()
    }
