"""Label encoding and target encoding for categorical columns.

A fitted encoder is a materialized table, since cardinality may grow with the data. High-cardinality columns are
encoded with a join: Spark broadcasts the lookup table only if its measured size is small, and otherwise splits skewed
partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    get,
    lit,
    row_number,
    when,
)

from riskweave.functions.labels import name_at_index
from riskweave.functions.wide import array_literal, category_sql
from riskweave.operators.cells import WideTable, unpivot_categorical, get_column_groups
from riskweave.operators.ranks import with_row_index
from riskweave.sources.schemas import KEY_COLUMN, LABEL_COLUMN
from riskweave.sources.storage import materialize, read_json, write_json, write_table

# A column with more training categories than this is target-encoded rather than label-encoded.
MAX_LABEL_ENCODED_CATEGORIES = 50
# Pseudo-count used to shrink a category's fraud rate towards the prior.
SMOOTHING = 10
UNKNOWN_CODE = -1

# Lookups with up to this many categories are inlined in the query plan as literals to avoid a join.
_MAX_INLINE_CATEGORIES = 256
_CATEGORY_KEYS = ["column_name", "category"]


def count_categories(
    table: WideTable, names: Sequence[str], in_train: Column
) -> DataFrame:
    """Compute and materialize ``n_rows``, ``n_train`` and ``n_train_fraud`` per column and non-null category."""
    counts = (
        unpivot_categorical(table, names, in_train.alias("in_train"), LABEL_COLUMN)
        .where(col("category").isNotNull())
        .groupBy("column_no", "category")
        .agg(
            count("*").alias("n_rows"),
            count_if("in_train").alias("n_train"),
            F.sum(when(col("in_train"), col(LABEL_COLUMN)).otherwise(0)).alias(
                "n_train_fraud"
            ),
        )
    )
    return materialize(
        counts.withColumn("column_name", name_at_index(names, "column_no")).drop(
            "column_no"
        )
    )


def find_high_cardinality_columns(counts: DataFrame) -> set[str]:
    """Return the columns in the ``count_categories`` output with too many training categories to label-encode."""
    cardinalities = counts.where(col("n_train") > 0).groupBy("column_name").count()
    return {
        name
        for name, cardinality in cardinalities.collect()
        if cardinality > MAX_LABEL_ENCODED_CATEGORIES
    }


def with_category_codes(categories: DataFrame) -> DataFrame:
    """Add ``code``: each category's index within its column, in code-point order."""
    return with_row_index(categories, ["column_name"], ["category"], "code")


def fit_category_codes(train: DataFrame, names: Sequence[str]) -> DataFrame:
    """Fit label encodings for the named string columns on the training data and materialize the lookup table."""
    categories = count_categories(train, names, in_train=lit(True)).select(
        *_CATEGORY_KEYS
    )
    return materialize(with_category_codes(categories))


def fraud_rate(table: WideTable) -> float | None:
    """Return the mean of the label column."""
    return get_column_groups(table)[0].agg(avg(LABEL_COLUMN)).first()[0]


def encode_category_inline(categories: Sequence[str], category: Column) -> Column:
    """Return the index of ``category`` in a short list of ``categories``, or -1 if it is null or unknown."""
    position = array_position(array_literal(categories, "string"), category)
    return coalesce(position - 1, lit(UNKNOWN_CODE))


def _map_categories(
    df: DataFrame,
    names: Sequence[str],
    lookup_df: DataFrame,
    value_col: str,
    default: float | None,
    suffix: str = "",
) -> DataFrame:
    """Map each named column's categories to ``value_col`` in ``lookup_df``, falling back to ``default``."""
    row_num = row_number().over(Window.partitionBy("column_name").orderBy("category"))
    ranked = lookup_df.where(col("column_name").isin(list(names))).withColumn(
        "place", row_num
    )
    mappings = {name: {} for name in names}
    for row in ranked.where(col("place") <= _MAX_INLINE_CATEGORIES + 1).collect():
        mappings[row.column_name][row.category] = row[value_col]

    dtypes = dict(df.dtypes)
    encoded = {}
    temp_cols = []
    for name, mapping in mappings.items():
        category = expr(category_sql(name, dtypes[name]))
        if len(mapping) <= _MAX_INLINE_CATEGORIES:
            values = array_literal(mapping.values(), dict(lookup_df.dtypes)[value_col])
            encoded[name] = get(
                values, encode_category_inline(list(mapping), category).cast("int")
            )
        else:
            join_key = f"_{name}_category"
            result_col = f"_{name}_found"
            column_lookup = (
                lookup_df.where(col("column_name") == name)
                .select("category", value_col)
                .toDF(join_key, result_col)
            )
            df, encoded[name] = df.join(
                column_lookup, category == col(join_key), "left"
            ), col(result_col)
            temp_cols += [join_key, result_col]
    return df.withColumns(
        {name + suffix: coalesce(encoded[name], lit(default)) for name in names}
    ).drop(*temp_cols)


def apply_category_codes(
    df: DataFrame, codes: DataFrame, names: Sequence[str], suffix: str = ""
) -> DataFrame:
    """Label-encode string columns in place, or as new columns with ``suffix``. Null and unknown values get -1."""
    return _map_categories(df, names, codes, "code", UNKNOWN_CODE, suffix)


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes each category as its smoothed training fraud rate. Null and unknown categories get the prior."""

    columns: list[str]
    prior: float | None
    rates: DataFrame

    @classmethod
    def fit(
        cls,
        counts: DataFrame,
        names: Sequence[str],
        prior: float | None,
        midpoint: int | None = None,
    ) -> TargetEncoder:
        """Compute smoothed fraud rates for the named columns from the ``count_categories`` output.

        Uses additive smoothing by default. With a ``midpoint``, a category's own rate is instead weighted by a sigmoid
        that reaches 0.5 at that many rows (Micci-Barreca, 2001).
        """
        n_rows = col("n_train")
        n_fraud = col("n_train_fraud")
        prior_rate = lit(prior).cast("double")
        if midpoint is None:
            smoothed = (n_fraud + prior_rate * SMOOTHING) / (n_rows + SMOOTHING)
        else:
            smoothed = prior_rate + (n_fraud / n_rows - prior_rate) / (
                1 + exp((midpoint - n_rows) / SMOOTHING)
            )
        train_counts = counts.where(
            col("column_name").isin(list(names)) & (col("n_train") > 0)
        )
        return cls(
            list(names),
            prior,
            train_counts.select(*_CATEGORY_KEYS, "n_train", smoothed.alias("encoded")),
        )

    def save(self, path: str) -> None:
        """Save the rates, column names and prior under ``path``."""
        write_table(self.rates, f"{path}/rates")
        write_json(
            self.rates.sparkSession,
            f"{path}/prior.json",
            {"columns": self.columns, "prior": self.prior},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TargetEncoder:
        """Load an encoder written by ``save``."""
        return cls(
            **read_json(spark, f"{path}/prior.json"),
            rates=spark.read.parquet(f"{path}/rates"),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each of the encoder's columns that is present in ``df`` with its smoothed rate."""
        present = [name for name in self.columns if name in df.columns]
        return _map_categories(df, present, self.rates, "encoded", self.prior)

    def explain(self, table: WideTable) -> DataFrame:
        """Return one row per transaction and encoded column, with the rate and the category's training row count."""
        long_df = unpivot_categorical(table, self.columns, KEY_COLUMN).withColumn(
            "column_name", name_at_index(self.columns, "column_no")
        )
        return long_df.join(self.rates, _CATEGORY_KEYS, "left").select(
            KEY_COLUMN,
            "column_name",
            coalesce("n_train", lit(0)).alias("n_train"),
            coalesce("encoded", lit(self.prior)).alias("encoded"),
        )
