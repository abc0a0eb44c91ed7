"""Preprocessing pipeline from raw transactions to a numeric feature matrix, fitted on training data only."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskweave.functions.features import amount_features, time_features
from riskweave.operators.cells import WideTable
from riskweave.operators.encoding import (
    MAX_LABEL_ENCODED_CATEGORIES,
    TargetEncoder,
    count_categories,
    encode_category_inline,
    fraud_rate,
    find_high_cardinality_columns,
)
from riskweave.operators.imputation import ColumnFill, Imputer
from riskweave.operators.splits import SPLIT_COLUMN
from riskweave.sources.schemas import (
    AMOUNT_COLUMN,
    KEY_COLUMN,
    LABEL_COLUMN,
    TIME_COLUMN,
)
from riskweave.sources.storage import read_json, write_json
from riskweave.sources.tables import collect_bounded


def with_basic_features(rows: DataFrame) -> DataFrame:
    """Add the time and amount features whose source column is present."""
    return rows.withColumns(
        {
            **(time_features() if TIME_COLUMN in rows.columns else {}),
            **(amount_features() if AMOUNT_COLUMN in rows.columns else {}),
        }
    )


def get_feature_columns(table: WideTable) -> list[str]:
    """Return all column names except the key, label and split."""
    return [
        name
        for name in table.columns
        if name not in (KEY_COLUMN, LABEL_COLUMN, SPLIT_COLUMN)
    ]


@dataclass(frozen=True)
class Preparation:
    """A fitted imputer and encoders, saved together so that training and scoring use the same features."""

    imputer: Imputer
    categories: dict[str, list[str]]
    target_encoder: TargetEncoder

    @classmethod
    def fit(cls, train_table: WideTable) -> Preparation:
        """Fit the imputer, label encodings and target encoder on the training data."""
        train_table = train_table.transform(with_basic_features)
        imputer = Imputer.fit(train_table, get_feature_columns(train_table))
        text_imputer = Imputer(
            [fill for fill in imputer.fills if fill.fill_text is not None]
        )
        text_cols = [fill.column_name for fill in text_imputer.fills]
        counts_df = count_categories(
            train_table.transform(text_imputer.transform), text_cols, in_train=lit(True)
        )
        high_cardinality_cols = find_high_cardinality_columns(counts_df)
        categories = {
            name: [] for name in text_cols if name not in high_cardinality_cols
        }
        low_cardinality_df = counts_df.where(
            col("column_name").isin(list(categories))
        ).select("column_name", "category")
        for name, category in sorted(
            collect_bounded(
                low_cardinality_df, MAX_LABEL_ENCODED_CATEGORIES * len(categories)
            )
        ):
            categories[name].append(category)
        return cls(
            imputer,
            categories,
            TargetEncoder.fit(
                counts_df, sorted(high_cardinality_cols), fraud_rate(train_table)
            ),
        )

    def save(self, directory: str) -> None:
        """Save the feature list, fill values, label encodings and target encoder."""
        self.target_encoder.save(directory)
        fills = [asdict(fill) for fill in self.imputer.fills]
        metadata = {
            "features": self.features,
            "categories": self.categories,
            "fills": fills,
        }
        write_json(
            self.target_encoder.rates.sparkSession,
            f"{directory}/columns.json",
            metadata,
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Preparation:
        """Load a fitted pipeline written by ``save``."""
        metadata = read_json(spark, f"{directory}/columns.json")
        imputer = Imputer([ColumnFill(**fill) for fill in metadata["fills"]])
        return cls(
            imputer, metadata["categories"], TargetEncoder.load(spark, directory)
        )

    @property
    def inputs(self) -> list[str]:
        """The input columns seen during fitting, including dropped columns and basic features."""
        return [fill.column_name for fill in self.imputer.fills]

    @property
    def features(self) -> list[str]:
        """The feature columns produced by ``transform``, including missing-value indicators."""
        retained_cols = [
            fill.column_name for fill in self.imputer.treated("keep", "flag")
        ]
        return retained_cols + [
            f"{fill.column_name}_is_missing" for fill in self.imputer.treated("flag")
        ]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Return the key, label and split columns where present, followed by the features.

        A feature whose source column is absent defaults to 0, and columns not seen during fitting are dropped.
        """
        rows = with_basic_features(rows)
        input_cols = set(rows.columns)
        rows = self.imputer.transform(rows)
        encoded_cols = {
            name: encode_category_inline(vocabulary, col(name))
            for name, vocabulary in self.categories.items()
            if name in input_cols
        }
        rows = self.target_encoder.transform(rows.withColumns(encoded_cols))
        available_cols = set(rows.columns)
        return rows.select(
            *[
                name
                for name in (KEY_COLUMN, LABEL_COLUMN, SPLIT_COLUMN)
                if name in input_cols
            ],
            *[
                name if name in available_cols else lit(0.0).alias(name)
                for name in self.features
            ],
        )
