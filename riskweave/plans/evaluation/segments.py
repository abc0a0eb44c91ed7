"""Model performance by product and device segment, and by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from riskweave.functions.confusion import (
    CONFUSION_COLUMNS,
    DEFAULT_THRESHOLD,
    business_impact,
    quality,
)
from riskweave.functions.features import week_number
from riskweave.functions.numbers import finite_or_zero
from riskweave.operators.drift import Baseline
from riskweave.operators.evaluation import (
    compute_confusion_matrix,
    ranking_quality,
    count_by_score,
)
from riskweave.operators.policies import MAX_PSI, MIN_RECALL
from riskweave.plans.evaluation.scores import read_scores
from riskweave.session import run_concurrently
from riskweave.sources.schemas import AMOUNT_COLUMN, KEY_COLUMN, LABEL_COLUMN
from riskweave.sources.storage import materialize
from riskweave.sources.tables import read_table, read_transactions


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, recall, AUC and costs per product and device on the test fold."""
    segment_cols = ["product_cd", "device_type"]
    group_keys = ["model_name", *segment_cols]
    scores_df = materialize(
        read_scores(spark, data_dir, "test")
        .join(
            read_transactions(spark, data_dir).select(
                KEY_COLUMN, "product_cd", AMOUNT_COLUMN
            ),
            KEY_COLUMN,
            "left",
        )
        .join(
            read_table(spark, data_dir, "txn_identity").select(
                KEY_COLUMN, "device_type"
            ),
            KEY_COLUMN,
            "left",
        )
        .fillna("unknown", segment_cols)
        .select(*group_keys, LABEL_COLUMN, "score", AMOUNT_COLUMN)
    )
    is_false_negative = (col(LABEL_COLUMN) == 1) & (col("score") < DEFAULT_THRESHOLD)
    missed_amount = F.sum(
        when(is_false_negative, finite_or_zero(AMOUNT_COLUMN)).otherwise(0.0)
    ).alias("missed_amount")
    return (
        compute_confusion_matrix(scores_df, group_keys, missed_amount)
        .join(
            ranking_quality(count_by_score(scores_df, group_keys), group_keys),
            group_keys,
        )
        .withColumns({**quality(), **business_impact()})
        .select(
            *group_keys,
            *CONFUSION_COLUMNS,
            "recall",
            "auc_roc",
            "total_cost",
            "missed_amount",
        )
    )


def weekly_model_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weekly recall, AUC and score drift from validation, and flag when it needs retraining."""
    group_keys = ["model_name", "week_no"]
    weeks_df = read_transactions(spark, data_dir).select(
        KEY_COLUMN, week_number().alias("week_no")
    )
    scores_df = materialize(
        read_scores(spark, data_dir, "test")
        .join(weeks_df, KEY_COLUMN)
        .select(*group_keys, LABEL_COLUMN, "score")
    )
    validation_df = read_scores(spark, data_dir, "val").withColumnRenamed(
        "score", "value"
    )
    test_df = scores_df.withColumnRenamed("score", "value")
    ranking_df, drift_df = run_concurrently(
        spark,
        [
            lambda: ranking_quality(count_by_score(scores_df, group_keys), group_keys),
            lambda: Baseline.of(validation_df, ["model_name"]).psi(
                test_df, ["week_no"]
            ),
        ],
    )
    is_degraded = (col("score_psi") > MAX_PSI) | (col("recall") < MIN_RECALL)
    return (
        compute_confusion_matrix(scores_df, group_keys)
        .join(ranking_df, group_keys)
        .join(drift_df, group_keys, "left")
        .withColumns({"recall": try_divide("tp", "n_fraud"), "score_psi": col("psi")})
        .withColumn("retrain_needed", coalesce(is_degraded, lit(False)))
        .select(
            *group_keys, "n_rows", "recall", "auc_roc", "score_psi", "retrain_needed"
        )
    )
