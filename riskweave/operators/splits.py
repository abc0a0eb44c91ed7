"""Deterministic, exact-size splitting and sampling of transactions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, when

from riskweave.functions.labels import first_match
from riskweave.functions.numbers import SEED, seeded_hash
from riskweave.operators.ranks import first_n_conditions
from riskweave.sources.schemas import KEY_COLUMN, LABEL_COLUMN, TIME_COLUMN
from riskweave.sources.tables import collect_bounded

SPLIT_COLUMN = "split"
SPLIT_NAMES = ("train", "val", "test")
# Cutoffs for the training set, validation set and drift reference period, as cumulative fractions of all rows.
TRAIN_END = 0.70
VAL_END = 0.85
DRIFT_REFERENCE_END = 0.60

_MAX_CLASSES = 100


@dataclass(frozen=True)
class SplitConditions:
    """Filter conditions for the train, validation and test splits. They remain valid after any row-preserving join."""

    train: Column
    train_or_val: Column

    @property
    def val(self) -> Column:
        """Filter condition for the validation rows."""
        return self.train_or_val & ~self.train

    @property
    def test(self) -> Column:
        """Filter condition for the test rows."""
        return ~self.train_or_val

    @property
    def name(self) -> Column:
        """The row's split name: ``train``, ``val`` or ``test``."""
        return (
            when(self.train, "train").when(self.train_or_val, "val").otherwise("test")
        )


def time_cutoff_conditions(
    transactions_df: DataFrame, *fractions: float
) -> list[Column]:
    """Return one condition per fraction, selecting exactly the first ``floor(n * fraction)`` rows by time, then key."""
    return first_n_conditions(
        transactions_df,
        [TIME_COLUMN, KEY_COLUMN],
        lambda n: [int(n * fraction) for fraction in fractions],
    )


def split_by_time(transactions_df: DataFrame) -> SplitConditions:
    """Split 70/15/15 chronologically, so a model is always evaluated on transactions later than its training data."""
    return SplitConditions(*time_cutoff_conditions(transactions_df, TRAIN_END, VAL_END))


def drift_reference_condition(transactions_df: DataFrame) -> Column:
    """Return a condition selecting the earliest 60% of transactions, the reference set for drift detection."""
    return time_cutoff_conditions(transactions_df, DRIFT_REFERENCE_END)[0]


def with_stratified_split(transactions_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a random 70/15/15 ``split`` column, stratified by label with exact sizes per class."""
    labelled_df = transactions_df.withColumns(
        {
            "_class": coalesce(LABEL_COLUMN, lit(-(2**31))),
            "_draw": seeded_hash(seed, KEY_COLUMN),
        }
    )
    class_counts = sorted(
        collect_bounded(labelled_df.groupBy("_class").count(), _MAX_CLASSES)
    )
    cutoff_ranks, offset = [], 0
    for _, size in class_counts:
        cutoff_ranks += [offset + int(size * TRAIN_END), offset + int(size * VAL_END)]
        offset += size
    cutoff_conditions = first_n_conditions(
        labelled_df, ["_class", "_draw", KEY_COLUMN], lambda _: cutoff_ranks
    )
    in_class = [col("_class") == label for label, _ in class_counts]
    split = SplitConditions(
        first_match(zip(in_class, cutoff_conditions[0::2]), False),
        first_match(zip(in_class, cutoff_conditions[1::2]), False),
    )
    return labelled_df.withColumn(SPLIT_COLUMN, split.name).drop("_class", "_draw")


def with_split(transactions_df: DataFrame) -> DataFrame:
    """Add a chronological ``split`` column, falling back to a stratified split if there is no time column."""
    if TIME_COLUMN not in transactions_df.columns:
        return with_stratified_split(transactions_df)
    return transactions_df.withColumn(SPLIT_COLUMN, split_by_time(transactions_df).name)


def filter_by_split(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that belong to any of the given splits."""
    return df.where(col(SPLIT_COLUMN).isin(*splits))


def sample_exact_size(
    transactions_df: DataFrame, size: int, seed: int = SEED
) -> DataFrame:
    """Sample ``size`` rows uniformly and number them in ``sample_no``. Each task emits only its local top ``size`` rows."""
    sort_keys = [seeded_hash(seed, KEY_COLUMN), KEY_COLUMN]
    return (
        transactions_df.orderBy(*sort_keys)
        .limit(size)
        .withColumn("sample_no", row_number().over(Window.orderBy(*sort_keys)))
    )
