"""Batch scoring of stored requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from riskweave.operators.requests import (
    BATCH_ENDPOINT,
    validate_requests,
    rejected_requests,
    parse_typed_items,
)
from riskweave.operators.scoring import load_scorer
from riskweave.sources.schemas import KEY_COLUMN
from riskweave.sources.storage import new_shared_path, materialize, write_table
from riskweave.sources.tables import read_feed, read_table, table_path


def request_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate requests and report rejection reasons. Write typed accepted items and quarantine rejected bodies."""
    output_path = output_dir or new_shared_path(spark, "requests")
    validated_df = materialize(
        validate_requests(read_table(spark, data_dir, "score_requests").distinct())
    )
    write_table(parse_typed_items(validated_df), f"{output_path}/items")
    write_table(rejected_requests(validated_df), f"{output_path}/quarantine")
    reason = col("reject_reason")
    n_items = when(~reason.eqNullSafe("bad_json"), size("items"))
    return validated_df.select(
        "request_id",
        "endpoint",
        reason.isNull().alias("accepted"),
        reason,
        n_items.alias("n_items"),
    )


def score_batches(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    output_dir: str,
    threshold: float | None = None,
) -> DataFrame:
    """Score every item in the valid batch requests, write the predictions, and quarantine the invalid requests.

    ``model_path`` points to a table of logistic regression weights or the directory of a saved tree model.
    """
    model = load_scorer(spark, model_path, threshold)
    batch_requests_df = read_feed(spark, requests_path, "score_requests").where(
        col("endpoint") == BATCH_ENDPOINT
    )
    validated_df = materialize(validate_requests(batch_requests_df.distinct()))
    write_table(rejected_requests(validated_df), f"{output_dir}/quarantine")
    return write_table(model.score(validated_df), f"{output_dir}/predictions")


def score_batch_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the fraud probability, predicted label and confidence for every item in the valid batch requests."""
    requests_path = table_path(data_dir, "score_requests")
    model_path = table_path(data_dir, "serving_weights")
    predictions_df = score_batches(
        spark,
        requests_path,
        model_path,
        output_dir or new_shared_path(spark, "batch-scores"),
    )
    return predictions_df.select(
        "request_id",
        "item_no",
        KEY_COLUMN,
        "batch_size",
        "fraud_probability",
        "is_fraud",
        "confidence",
    )
