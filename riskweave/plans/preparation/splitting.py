"""Split and sample transactions, and compute class weights for the training split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from riskweave.operators.balance import ClassCounts
from riskweave.operators.splits import (
    DRIFT_REFERENCE_END,
    SPLIT_COLUMN,
    TRAIN_END,
    VAL_END,
    SplitConditions,
    time_cutoff_conditions,
    sample_exact_size,
    split_by_time,
    with_stratified_split,
)
from riskweave.sources.schemas import (
    AMOUNT_COLUMN,
    KEY_COLUMN,
    LABEL_COLUMN,
    TIME_COLUMN,
)
from riskweave.sources.storage import new_shared_path, write_table
from riskweave.sources.tables import read_transactions, spread, records_to_df

_WEIGHTS_SCHEMA = "is_fraud int, n_rows bigint, share double, class_weight double, cost_weight double, balanced_weight double"


def time_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each transaction a split and era by exact chronological rank, and write them partitioned by split."""
    output_path = output_dir or new_shared_path(spark, "time-split")
    transactions_df = read_transactions(spark, data_dir)
    is_early, is_train, is_train_or_val = time_cutoff_conditions(
        transactions_df, DRIFT_REFERENCE_END, TRAIN_END, VAL_END
    )
    split_df = spread(transactions_df).withColumns(
        {
            SPLIT_COLUMN: SplitConditions(is_train, is_train_or_val).name,
            "era": when(is_early, "early").otherwise("late"),
        }
    )
    return write_table(split_df, f"{output_path}/transactions", [SPLIT_COLUMN]).select(
        KEY_COLUMN, TIME_COLUMN, SPLIT_COLUMN, "era"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split randomly, stratified by fraud label, for data without a usable time column."""
    return with_stratified_split(
        read_transactions(spark, data_dir).select(KEY_COLUMN, LABEL_COLUMN)
    )


def seeded_sample(spark: SparkSession, data_dir: str, size: int = 2000) -> DataFrame:
    """Draw a reproducible uniform sample of an exact size for use in model explanations."""
    output_cols = [KEY_COLUMN, LABEL_COLUMN, TIME_COLUMN, AMOUNT_COLUMN]
    return sample_exact_size(
        read_transactions(spark, data_dir).select(*output_cols), size
    ).select("sample_no", *output_cols)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's training row count with its standard, cost-sensitive and balanced weights."""
    transactions_df = read_transactions(spark, data_dir)
    counts = ClassCounts.of(transactions_df.where(split_by_time(transactions_df).train))
    class_rows = [
        {
            "is_fraud": 0,
            "n_rows": counts.honest,
            "class_weight": 1.0,
            "cost_weight": 1.0,
        },
        {
            "is_fraud": 1,
            "n_rows": counts.frauds,
            "class_weight": counts.ratio,
            "cost_weight": counts.costly_ratio,
        },
    ]
    weight_rows = [
        {
            **row,
            "share": row["n_rows"] / counts.total,
            "balanced_weight": counts.total / (2 * row["n_rows"]),
        }
        for row in class_rows
        if row["n_rows"]
    ]
    return records_to_df(spark, weight_rows, _WEIGHTS_SCHEMA)
