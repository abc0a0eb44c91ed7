"""Feature attribution for the served model on the test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from riskweave.operators.attribution import (
    TOP_CONTRIBUTIONS,
    TOP_FEATURES,
    LinearExplainer,
    dependence,
    most_influential,
    strongest_per_row,
)
from riskweave.operators.scoring import read_weights
from riskweave.operators.splits import split_by_time
from riskweave.sources.schemas import KEY_COLUMN, LABEL_COLUMN
from riskweave.sources.storage import new_shared_path, write_table
from riskweave.sources.tables import read_transactions, table_path


def _load_explainer_and_test_set(
    spark: SparkSession, data_dir: str
) -> tuple[LinearExplainer, DataFrame]:
    transactions_df = read_transactions(spark, data_dir)
    split = split_by_time(transactions_df)
    weights = read_weights(spark, table_path(data_dir, "serving_weights"))
    return LinearExplainer(
        weights, transactions_df.where(split.train)
    ), transactions_df.where(split.test)


def linear_attribution_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature contributions for every test row and return the most important features."""
    output_path = output_dir or new_shared_path(spark, "attribution")
    explainer, test_df = _load_explainer_and_test_set(spark, data_dir)
    contributions_df = write_table(
        explainer.contributions(test_df), f"{output_path}/contributions"
    )
    return most_influential(contributions_df, TOP_FEATURES, ties="feature").select(
        "feature",
        "place",
        get(explainer.weights, "column_no").alias("weight"),
        get(explainer.means, "column_no").alias("train_mean"),
        "mean_abs_contribution",
    )


def fraud_row_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top signed contributions for each fraudulent test row. Positive values raise the fraud score."""
    explainer, test_df = _load_explainer_and_test_set(spark, data_dir)
    contributions_df = explainer.contributions(test_df.where(col(LABEL_COLUMN) == 1))
    top_contributions_df = strongest_per_row(
        contributions_df, TOP_CONTRIBUTIONS, ties="feature"
    )
    return top_contributions_df.select(
        KEY_COLUMN, "place", "feature", "feature_value", "contribution"
    )


def attribution_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how the top feature's contribution and the fraud count vary with the feature's value."""
    explainer, test_df = _load_explainer_and_test_set(spark, data_dir)
    contributions_df = explainer.contributions(test_df)
    top_row = most_influential(contributions_df, 1, ties="feature").first()
    return dependence(contributions_df, top_row and top_row.feature)
