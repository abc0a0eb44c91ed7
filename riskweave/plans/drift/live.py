"""Feature drift between live model inputs and the labelled transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc, lit, when

from riskweave.functions.clock import MINUTE, floor_to_interval, to_micros
from riskweave.functions.labels import name_at_index
from riskweave.functions.numbers import EPSILON
from riskweave.operators.cells import unpivot_numeric
from riskweave.operators.drift import (
    MIN_LIVE_ROWS,
    RECENT_INPUTS,
    Baseline,
    drift_gauges,
    stability_bins,
)
from riskweave.operators.profiles import missing_cells
from riskweave.operators.ranks import first_per_key
from riskweave.session import run_concurrently
from riskweave.sources.schemas import (
    AMOUNT_COLUMN,
    NUMERIC_REQUEST_FIELDS,
    REQUEST_FIELDS,
)
from riskweave.sources.storage import materialize
from riskweave.sources.tables import read_table, read_transactions


def serving_skew_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live inputs with the transactions per bin, with each bin's population stability index (PSI) term."""
    live_df = (
        read_table(spark, data_dir, "prediction_log")
        .select("prediction_id", *NUMERIC_REQUEST_FIELDS)
        .distinct()
    )
    reference_df, current_df = (
        unpivot_numeric(
            df, NUMERIC_REQUEST_FIELDS, lit(is_reference).alias("is_reference")
        )
        for df, is_reference in (
            (read_transactions(spark, data_dir), True),
            (live_df, False),
        )
    )
    return (
        stability_bins(
            reference_df.unionByName(current_df), len(NUMERIC_REQUEST_FIELDS)
        )
        .where(col("psi_term").isNotNull())
        .withColumns(
            {
                "feature": name_at_index(NUMERIC_REQUEST_FIELDS, "column_no"),
                "n_live": col("n_current"),
            }
        )
        .select("feature", "bin_no", "bin_start", "n_reference", "n_live", "psi_term")
    )


def _filter_recent_minutes(log_df: DataFrame, n_recent: int) -> DataFrame:
    """Filter each model's log to the trailing minutes guaranteed to contain its latest ``n_recent`` predictions.

    Predictions in different time buckets are distinct, so the number of non-empty buckets is a lower bound on the
    prediction count. A minute has a fixed number of buckets, regardless of how many rows or duplicates it contains.
    """
    log_df = log_df.withColumn(
        "minute", floor_to_interval(to_micros("predicted_at"), MINUTE)
    )
    bucket_count = count_distinct(
        floor_to_interval(to_micros("predicted_at"), MINUTE // (2 * n_recent) or 1)
    )
    running_count = F.sum("n").over(
        Window.partitionBy("model_id").orderBy(desc("minute"))
    )
    minutes_df = (
        log_df.groupBy("model_id", "minute")
        .agg(bucket_count.alias("n"))
        .withColumn("later", running_count - col("n"))
    )
    cutoffs_df = (
        minutes_df.where(col("later") < n_recent)
        .groupBy("model_id")
        .agg(F.min("minute").alias("start"))
    )
    return log_df.join(materialize(cutoffs_df), "model_id").where("minute >= start")


def recent_drift_gauges(
    spark: SparkSession, data_dir: str, n_recent: int = RECENT_INPUTS
) -> DataFrame:
    """Compute each model's drift gauges over its latest inputs, skipping models and features with too little data."""
    inputs_df = (
        _filter_recent_minutes(read_table(spark, data_dir, "prediction_log"), n_recent)
        .withColumn("n_missing", missing_cells(REQUEST_FIELDS))
        .select(
            "model_id",
            "prediction_id",
            "predicted_at",
            "n_missing",
            *NUMERIC_REQUEST_FIELDS,
        )
        .distinct()
    )
    latest_first = [desc("predicted_at"), desc("prediction_id")]
    reference_df = unpivot_numeric(
        read_transactions(spark, data_dir), NUMERIC_REQUEST_FIELDS
    )
    recent_df, baseline = run_concurrently(
        spark,
        [
            lambda: materialize(
                first_per_key(
                    inputs_df, ["model_id"], latest_first, n_recent, "prediction_id"
                )
            ),
            lambda: Baseline.of(reference_df, ["column_no"]),
        ],
    )
    feature = name_at_index(NUMERIC_REQUEST_FIELDS, "column_no")
    gauges_df = (
        baseline.psi(
            unpivot_numeric(recent_df, NUMERIC_REQUEST_FIELDS, "model_id"),
            ["model_id"],
            headroom=EPSILON,
        )
        .groupBy("model_id")
        .agg(
            *drift_gauges(feature),
            F.max(when(feature == AMOUNT_COLUMN, col("psi"))).alias("amount_psi"),
        )
    )
    return (
        recent_df.groupBy("model_id")
        .agg(
            count("*").alias("n_recent"),
            (avg("n_missing") / len(REQUEST_FIELDS)).alias("missing_rate"),
        )
        .where(col("n_recent") >= MIN_LIVE_ROWS)
        .join(gauges_df, "model_id", "left")
        .fillna(0, ["n_drifted"])
        .select(
            "model_id",
            "n_recent",
            "max_psi",
            "n_drifted",
            "card_psi",
            "amount_psi",
            "missing_rate",
        )
    )
