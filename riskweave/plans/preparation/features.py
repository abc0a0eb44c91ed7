"""Compute each group of engineered features separately for all transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators.encoding import apply_category_codes, fit_category_codes
from riskweave.operators.features import (
    CARD_KEYS,
    with_card_keys,
    with_card_profile,
    with_card_velocity,
    with_email_features,
    with_family_statistics,
)
from riskweave.operators.preparation import with_basic_features
from riskweave.operators.splits import split_by_time
from riskweave.sources.schemas import CARD_COLUMN, KEY_COLUMN
from riskweave.sources.storage import new_shared_path, write_table
from riskweave.sources.tables import read_transactions


def _select_added_columns(
    enriched_df: DataFrame, transactions_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    original_cols = set(transactions_df.columns)
    return enriched_df.select(
        KEY_COLUMN,
        *passthrough_cols,
        *[name for name in enriched_df.columns if name not in original_cols],
    )


def time_amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hour, weekday, week, log amount and cents features."""
    transactions_df = read_transactions(spark, data_dir)
    return _select_added_columns(with_basic_features(transactions_df), transactions_df)


def family_row_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-wise statistics over the masked features and day deltas, before imputation."""
    transactions_df = read_transactions(spark, data_dir)
    return _select_added_columns(
        with_family_statistics(transactions_df), transactions_df
    )


def email_domain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the suffix of both email domains and flag those on the high-risk list."""
    transactions_df = read_transactions(spark, data_dir)
    return _select_added_columns(with_email_features(transactions_df), transactions_df)


def composite_card_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build composite card keys, label-encode them consistently across splits and save the mappings."""
    output_path = output_dir or new_shared_path(spark, "card-keys")
    transactions_df = read_transactions(spark, data_dir)
    keyed_df = with_card_keys(transactions_df)
    card_key_cols = list(CARD_KEYS)
    codes_df = fit_category_codes(
        keyed_df.where(split_by_time(transactions_df).train), card_key_cols
    )
    write_table(codes_df, f"{output_path}/codes")
    return apply_category_codes(
        keyed_df.select(KEY_COLUMN, *card_key_cols),
        codes_df,
        card_key_cols,
        suffix="_code",
    )


def card_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transaction amount with the card's spending over its full history."""
    transactions_df = read_transactions(spark, data_dir)
    return _select_added_columns(
        with_card_profile(transactions_df), transactions_df, CARD_COLUMN
    )


def card_velocity_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card's purchase count and spend over rolling one-hour and one-day windows up to each transaction."""
    transactions_df = read_transactions(spark, data_dir)
    return _select_added_columns(
        with_card_velocity(transactions_df), transactions_df, CARD_COLUMN
    )
