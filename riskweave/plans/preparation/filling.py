"""Missing-value imputation: fit on the training split and apply to the merged table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskweave.operators.cells import reindex_by_column
from riskweave.operators.imputation import Imputer
from riskweave.operators.preparation import get_feature_columns
from riskweave.operators.sketches import approximate_medians
from riskweave.plans.merged import MergedTable
from riskweave.sources.schemas import KEY_COLUMN, LABEL_COLUMN, numeric_columns
from riskweave.sources.storage import new_shared_path, write_table

# One column per type and feature family, for spot-checking the imputed table.
PREVIEW_COLUMNS = (
    "transaction_amt",
    "addr1",
    "dist1",
    "d7",
    "v15",
    "id_02",
    "p_emaildomain",
    "m9",
    "device_type",
)


def imputation_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the imputer on the training split and save the fill values and the columns to drop or flag."""
    output_path = output_dir or new_shared_path(spark, "imputation")
    train_df = MergedTable(spark, data_dir).train
    return write_table(
        Imputer.fit(train_df, get_feature_columns(train_df)).to_table(spark),
        f"{output_path}/fills",
    )


def imputation_apply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the merged table imputed and flagged using training statistics. Return a preview with row fill counts."""
    output_path = output_dir or new_shared_path(spark, "imputation")
    merged = MergedTable(spark, data_dir)
    imputer = Imputer.fit(merged.train, get_feature_columns(merged.train))
    fill_counts = {
        "n_filled": imputer.count_filled("keep", "flag"),
        "n_flags_set": imputer.count_filled("flag"),
    }
    imputed_df = write_table(
        imputer.transform(merged.rows.withColumns(fill_counts)), f"{output_path}/filled"
    )
    dtypes = dict(merged.rows.dtypes)
    preview_cols = [
        name if name in imputed_df.columns else lit(None).cast(dtypes[name]).alias(name)
        for name in PREVIEW_COLUMNS
    ]
    return imputed_df.select(KEY_COLUMN, *preview_cols, *fill_counts)


def approx_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each numeric column's training median in a single pass, with at most 0.1% rank error."""
    train_df = MergedTable(spark, data_dir).train
    numeric_cols = numeric_columns(train_df, KEY_COLUMN, LABEL_COLUMN)
    medians_df = reindex_by_column(
        approximate_medians(train_df, numeric_cols), numeric_cols, "column_name"
    )
    return medians_df.fillna(0, ["n_values"]).select(
        "column_name", "n_values", "median_estimate"
    )
