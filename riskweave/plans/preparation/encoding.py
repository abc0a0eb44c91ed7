"""Categorical encoding for the merged table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from riskweave.functions.labels import first_match
from riskweave.operators.cells import reindex_by_column
from riskweave.operators.encoding import (
    MAX_LABEL_ENCODED_CATEGORIES,
    TargetEncoder,
    apply_category_codes,
    count_categories,
    fraud_rate,
    find_high_cardinality_columns,
    with_category_codes,
)
from riskweave.operators.sketches import approximate_cardinalities
from riskweave.plans.merged import MergedTable
from riskweave.sources.schemas import text_columns
from riskweave.sources.storage import new_shared_path, materialize, write_table

# Numeric columns treated as categorical because they identify a card or region.
NUMERIC_CATEGORIES = ["card1", "addr1"]


def label_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode low-cardinality strings with sorted codes shared by all splits. Save the mappings and rows."""
    output_path = output_dir or new_shared_path(spark, "label-codes")
    merged = MergedTable(spark, data_dir)
    counts_df = count_categories(
        merged.by_column, text_columns(merged.by_column), merged.split.train
    )
    low_cardinality_cols = text_columns(
        merged.by_column, *find_high_cardinality_columns(counts_df)
    )
    mappings_df = with_category_codes(
        counts_df.where(col("column_name").isin(low_cardinality_cols))
    )
    codes_df = write_table(
        mappings_df.select("column_name", "category", "code", "n_rows", "n_train"),
        f"{output_path}/codes",
    )
    write_table(
        apply_category_codes(merged.rows, codes_df, low_cardinality_cols),
        f"{output_path}/transactions",
    )
    return codes_df


def target_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    midpoint: int | None = None,
) -> DataFrame:
    """Target-encode high-cardinality columns with the smoothed training fraud rate. Save the rates and the prior."""
    merged = MergedTable(spark, data_dir)
    counts_df = count_categories(
        merged.train, [*NUMERIC_CATEGORIES, *text_columns(merged.train)], lit(True)
    )
    cols_to_encode = sorted(
        {*NUMERIC_CATEGORIES, *find_high_cardinality_columns(counts_df)}
    )
    encoder = TargetEncoder.fit(
        counts_df, cols_to_encode, fraud_rate(merged.train), midpoint
    )
    encoder.save(output_dir or new_shared_path(spark, "target-rates"))
    return encoder.explain(merged.by_column)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality in the training split and choose an encoding for each string column.

    The choice of encoding is exact: string columns whose estimate is near the threshold get an exact distinct count.
    """
    train_df = MergedTable(spark, data_dir).train
    column_name = col("column_name")
    estimates_df = materialize(
        reindex_by_column(
            approximate_cardinalities(train_df), train_df.columns, "column_name"
        ).fillna(0)
    )
    is_text = column_name.isin(text_columns(train_df))
    estimate = col("distinct_estimate")
    is_borderline = estimate.between(
        MAX_LABEL_ENCODED_CATEGORIES / 2, MAX_LABEL_ENCODED_CATEGORIES * 2
    )
    borderline_cols = [
        row.column_name for row in estimates_df.where(is_text & is_borderline).collect()
    ]
    confirmed_cols = (
        find_high_cardinality_columns(
            count_categories(train_df, borderline_cols, lit(True))
        )
        if borderline_cols
        else set()
    )
    is_high_cardinality = when(
        is_borderline, column_name.isin(confirmed_cols)
    ).otherwise(estimate > MAX_LABEL_ENCODED_CATEGORIES)
    encoding = first_match(
        [(~is_text, "none"), (is_high_cardinality, "target")], "label"
    )
    return estimates_df.select(
        column_name, "n_values", estimate, encoding.alias("encoding")
    )
