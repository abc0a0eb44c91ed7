"""Missing-value imputation, fitted on training data and applied to any DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from riskweave.functions.wide import count_true, finite_sql, string_literal_sql
from riskweave.operators.cells import WideTable, unpivot_categorical, unpivot_numeric
from riskweave.operators.running import with_running_totals
from riskweave.session import run_concurrently
from riskweave.sources.schemas import text_columns
from riskweave.sources.storage import materialize
from riskweave.sources.tables import records_to_df

# Null shares above which a column is dropped, or gets a missing-value indicator.
DROP_NULL_SHARE_THRESHOLD = 0.90
FLAG_NULL_SHARE_THRESHOLD = 0.05
# Fill values for columns that had no nulls in the training data.
DEFAULT_NUMERIC_FILL = 0.0
DEFAULT_TEXT_FILL = "MISSING"

_FILL_SCHEMA = "column_name string, null_share double, treatment string, fill_number double, fill_text string"


def compute_exact_medians(
    table: WideTable, columns: Sequence[str]
) -> dict[str, tuple[int, float]]:
    """Return the count and median of each column's finite values, if any. Even counts average the two middle values."""
    counts_df = materialize(
        unpivot_numeric(table, columns)
        .groupBy("column_no", "value")
        .agg(count("*").alias("n"))
    )
    medians_df = (
        with_running_totals(counts_df, ["column_no"], "value", ["n"])
        .where("2 * running_n >= total_n and 2 * (running_n - n) <= total_n")
        .groupBy("column_no", "total_n")
        .agg(F.min("value") / 2 + F.max("value") / 2)
    )
    return {
        columns[column_no]: (n_values, median)
        for column_no, n_values, median in medians_df.collect()
    }


def compute_modes(
    table: WideTable, columns: Sequence[str]
) -> dict[str, tuple[int, str]]:
    """Return the count and mode of each column's non-null strings, if any. Ties go to the first in code-point order."""
    modes_df = (
        unpivot_categorical(table, columns)
        .where(col("category").isNotNull())
        .groupBy("column_no", "category")
        .count()
        .groupBy("column_no")
        .agg(F.sum("count"), min_by("category", struct(-col("count"), "category")))
    )
    return {
        columns[column_no]: (n_values, mode)
        for column_no, n_values, mode in modes_df.collect()
    }


@dataclass(frozen=True)
class ColumnFill:
    """Fitted imputation settings for one column. ``treatment`` is ``drop``, ``flag`` or ``keep``."""

    column_name: str
    null_share: float
    treatment: str
    fill_number: float | None = None
    fill_text: str | None = None

    @property
    def filled(self) -> str:
        """SQL expression for the column with missing values replaced by the fill value."""
        if self.fill_text is None:
            return finite_sql(self.column_name, self.fill_number)
        return f"coalesce(`{self.column_name}`, {string_literal_sql(self.fill_text)})"

    @property
    def is_missing(self) -> str:
        """SQL predicate that is true when the value is missing."""
        return (
            f"{finite_sql(self.column_name)} is null"
            if self.fill_text is None
            else f"`{self.column_name}` is null"
        )


@dataclass(frozen=True)
class Imputer:
    """A fitted missing-value imputer. NaN and infinities count as missing."""

    fills: list[ColumnFill]

    @classmethod
    def fit(cls, train_table: WideTable, columns: Sequence[str]) -> Imputer:
        """Fit each column's treatment and fill value. Medians are computed only for columns that will use them."""
        text_cols = set(text_columns(train_table))
        numeric_cols = [name for name in columns if name not in text_cols]
        n_rows = train_table.count()

        def compute_null_share(n_values: int) -> float:
            return (n_rows - n_values) / max(n_rows, 1)

        def compute_counts_and_medians() -> dict[str, tuple[int, float | None]]:
            count_rows = (
                unpivot_numeric(train_table, numeric_cols)
                .groupBy("column_no")
                .count()
                .collect()
            )
            counts = {
                numeric_cols[column_no]: n_values for column_no, n_values in count_rows
            }
            cols_to_impute = [
                name
                for name in numeric_cols
                if 0
                < compute_null_share(counts.get(name, 0))
                <= DROP_NULL_SHARE_THRESHOLD
            ]
            return {
                name: (n_values, None) for name, n_values in counts.items()
            } | compute_exact_medians(train_table, cols_to_impute)

        medians, modes = run_concurrently(
            train_table.sparkSession,
            [
                compute_counts_and_medians,
                lambda: compute_modes(
                    train_table, [n for n in columns if n in text_cols]
                ),
            ],
        )

        def build_column_fill(name: str) -> ColumnFill:
            n_values, fill_value = (modes if name in text_cols else medians).get(
                name, (0, None)
            )
            null_share = compute_null_share(n_values)
            if null_share > DROP_NULL_SHARE_THRESHOLD:
                return ColumnFill(name, null_share, "drop")
            treatment = "flag" if null_share > FLAG_NULL_SHARE_THRESHOLD else "keep"
            if name in text_cols:
                return ColumnFill(
                    name,
                    null_share,
                    treatment,
                    fill_text=fill_value if null_share else DEFAULT_TEXT_FILL,
                )
            return ColumnFill(
                name,
                null_share,
                treatment,
                fill_number=fill_value if null_share else DEFAULT_NUMERIC_FILL,
            )

        return cls([build_column_fill(name) for name in columns])

    def treated(self, *treatments: str) -> list[ColumnFill]:
        """Return the fills with any of the given treatments, in column order."""
        return [fill for fill in self.fills if fill.treatment in treatments]

    def transform(self, df: DataFrame) -> DataFrame:
        """Drop, impute and flag (``<column>_is_missing``) the fitted columns that are present. Others pass through."""
        fitted_cols = {fill.column_name for fill in self.fills}
        input_cols = set(df.columns)
        retained_fills = [
            fill
            for fill in self.treated("keep", "flag")
            if fill.column_name in input_cols
        ]
        flagged_fills = [fill for fill in retained_fills if fill.treatment == "flag"]
        return df.selectExpr(
            *[f"`{name}`" for name in df.columns if name not in fitted_cols],
            *[f"{fill.filled} as `{fill.column_name}`" for fill in retained_fills],
            *[
                f"int({fill.is_missing}) as `{fill.column_name}_is_missing`"
                for fill in flagged_fills
            ],
        )

    def count_filled(self, *treatments: str) -> Column:
        """Count each row's missing values in the columns with the given treatments. Evaluate before imputation."""
        return count_true([fill.is_missing for fill in self.treated(*treatments)])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the imputer to a DataFrame with one row per fitted column."""
        return records_to_df(spark, [asdict(fill) for fill in self.fills], _FILL_SCHEMA)

    @classmethod
    def from_table(cls, fills_df: DataFrame) -> Imputer:
        """Rebuild an imputer from the output of ``to_table``."""
        return cls([ColumnFill(**row.asDict()) for row in fills_df.collect()])
