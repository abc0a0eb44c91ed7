"""Feature engineering: column family statistics, composite keys, email domains and card behaviour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    avg,
    col,
    count,
    size,
    stddev_samp,
    struct,
    try_divide,
)

from riskweave.functions.features import (
    RISKY_DOMAINS,
    array_stddev,
    array_mean,
    composite_key,
    domain_suffix,
    finite_values,
    is_risky_domain,
)
from riskweave.functions.numbers import EPSILON, finite_or_null
from riskweave.operators.encoding import apply_category_codes
from riskweave.operators.timeline import Timeline, TrailingSum
from riskweave.sources.schemas import (
    AMOUNT_COLUMN,
    CARD_COLUMN,
    TIME_COLUMN,
    get_numbered_columns,
)
from riskweave.sources.storage import materialize

# Source columns of each composite key.
CARD_KEYS = {
    "card1_card2": ("card1", "card2"),
    "card1_addr1": ("card1", "addr1"),
    "card_type_bank": ("card4", "card6"),
}
# Purchaser and recipient email domain columns, keyed by feature prefix.
EMAIL_DOMAINS = {"p": "p_emaildomain", "r": "r_emaildomain"}
# Trailing windows of card activity, in seconds.
VELOCITY_WINDOWS = {"1h": 3600, "24h": 86400}


def with_family_statistics(df: DataFrame) -> DataFrame:
    """Add row-wise statistics of the masked (``v``) and day-delta (``d``) columns. Absent families are skipped."""
    values = col("_values")
    if masked_cols := get_numbered_columns(df, "v"):
        df = (
            df.withColumn("_values", finite_values(masked_cols))
            .withColumn("v_mean", array_mean(values))
            .withColumns(
                {
                    "v_std": array_stddev(values, col("v_mean")),
                    "v_max": array_max(values),
                    "v_min": array_min(values),
                    "v_missing": len(masked_cols) - size(values),
                    # Missing values count as nonzero.
                    "v_nonzero": len(masked_cols)
                    - size(values)
                    + size(array_remove(values, 0.0)),
                }
            )
        )
    if delta_cols := get_numbered_columns(df, "d"):
        df = df.withColumn("_values", finite_values(delta_cols)).withColumns(
            {
                "d_range": array_max(values) - array_min(values),
                "d_mean": array_mean(values),
            }
        )
    return df.drop("_values")


def with_card_keys(df: DataFrame) -> DataFrame:
    """Add each composite key whose source columns are present."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: composite_key([(column, dtypes[column]) for column in source_cols])
            for name, source_cols in CARD_KEYS.items()
            if dtypes.keys() >= set(source_cols)
        }
    )


def with_email_features(
    df: DataFrame, risky_domains: Sequence[str] = RISKY_DOMAINS
) -> DataFrame:
    """Add the suffix and risk flag for each email domain column that is present."""
    for prefix, name in EMAIL_DOMAINS.items():
        if name in df.columns:
            domain = col(name)
            df = df.withColumns(
                {
                    f"{prefix}_suffix": domain_suffix(domain),
                    f"{prefix}_is_risky": is_risky_domain(domain, risky_domains),
                }
            )
    return df


def build_card_profiles(
    history_df: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean, standard deviation and count of amounts per card and any extra keys, such as the split."""
    amount = finite_or_null(AMOUNT_COLUMN)
    return history_df.groupBy(CARD_COLUMN, *extra_keys).agg(
        avg(amount).alias("card_amt_mean"),
        stddev_samp(amount).alias("card_amt_std"),
        count(amount).alias("card_tx_count"),
    )


def _with_relative_amount(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "amt_vs_card_mean",
        try_divide(finite_or_null(AMOUNT_COLUMN), col("card_amt_mean") + EPSILON),
    )


def with_card_profile(df: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Add per-card amount statistics from ``df`` and each amount's ratio to the mean. Rows without a card get nulls.

    Cards are aggregated and joined back; a window would sort all rows of a hot card in one task.
    """
    return _with_relative_amount(
        df.join(
            materialize(build_card_profiles(df, extra_keys)),
            [CARD_COLUMN, *extra_keys],
            "left",
        )
    )


def with_card_codes_and_profile(
    df: DataFrame, codes_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    """Add the ``build_card_profiles`` columns, and ``<key>_code`` for each composite key, in a single join.

    These lookup tables all grow with the number of cards. They are first combined per distinct card and composite
    keys, because joining them separately would shuffle the wide rows once per lookup.
    """
    composite_keys = [name for name in CARD_KEYS if name in df.columns]
    profile_keys = [name for name in profiles_df.columns if name in df.columns]
    join_key = struct(*profile_keys, *composite_keys)
    lookup_df = apply_category_codes(
        df.select(*profile_keys, *composite_keys).distinct(),
        codes_df,
        composite_keys,
        suffix="_code",
    )
    lookup_df = lookup_df.join(profiles_df, profile_keys, "left").withColumn(
        "_card", join_key
    )
    joined_df = df.join(
        materialize(lookup_df.drop(*profile_keys, *composite_keys)),
        join_key == col("_card"),
        "left",
    )
    return _with_relative_amount(joined_df.drop("_card"))


def with_card_velocity(df: DataFrame) -> DataFrame:
    """Add each card's transaction count and spend over the trailing hour and day, with inclusive bounds.

    Transactions are pre-aggregated per card and second, which bounds the size of a time slice even for a hot card.
    """
    lookback_seconds = max(VELOCITY_WINDOWS.values()) + 1
    timeline = Timeline(
        [CARD_COLUMN],
        TIME_COLUMN,
        slice_length=4 * lookback_seconds,
        overlap=lookback_seconds,
    )
    trailing_sums = {
        f"{metric}_{label}": TrailingSum(metric, seconds + 1)
        for label, seconds in VELOCITY_WINDOWS.items()
        for metric in ("count", "amount")
    }
    per_second_df = (
        df.where(col(CARD_COLUMN).isNotNull())
        .groupBy(CARD_COLUMN, TIME_COLUMN)
        .agg(
            count("*").alias("count"),
            F.sum(finite_or_null(AMOUNT_COLUMN)).alias("amount"),
        )
    )
    velocity_df = timeline.merge(
        timeline.with_trailing_sums(timeline.slice(per_second_df), trailing_sums)
    )
    return df.join(
        velocity_df.select(CARD_COLUMN, TIME_COLUMN, *trailing_sums),
        [CARD_COLUMN, TIME_COLUMN],
        "left",
    )
