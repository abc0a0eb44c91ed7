"""Row-level features computed from a single transaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    lit,
    log1p,
    lower,
    pmod,
    size,
    sqrt,
    substring_index,
    try_divide,
    when,
)

from riskweave.functions.numbers import finite_or_null, is_finite, format_plain_decimal
from riskweave.functions.wide import to_double_array
from riskweave.sources.schemas import AMOUNT_COLUMN, TIME_COLUMN

# Placeholder for nulls in composite keys and domain suffixes.
NULL_TEXT = "nan"
# Email providers that offer anonymous or disposable addresses.
RISKY_DOMAINS = ("anon.example", "veilmail.example", "burnbox.test", "nullpost.invalid")


def time_features() -> dict[str, Column]:
    """Return the fractional hour of day, fractional day of week and integer week number."""
    seconds = col(TIME_COLUMN)
    return {
        "transaction_hour": pmod(seconds / 3600, lit(24.0)),
        "transaction_day": pmod(seconds / 86400, lit(7.0)),
        "transaction_week": week_number(),
    }


def week_number() -> Column:
    """Return the number of full weeks since the feed's reference time."""
    return (col(TIME_COLUMN) / 604800).try_cast("bigint")


def amount_features() -> dict[str, Column]:
    """Return the amount's ``log1p`` and its cents. Cents are truncated in double arithmetic, so 19.99 gives 98."""
    amount = finite_or_null(AMOUNT_COLUMN)
    return {
        "amt_log": log1p(amount),
        "amt_cents": pmod(amount * 100, lit(100.0)).try_cast("int"),
    }


def domain_suffix(domain: Column) -> Column:
    """Extract the lowercased top-level domain, or ``NULL_TEXT`` for null."""
    return coalesce(lower(substring_index(domain, ".", -1)), lit(NULL_TEXT))


def is_risky_domain(
    domain: Column, risky_domains: Sequence[str] = RISKY_DOMAINS
) -> Column:
    """Return 1 if the lowercased domain exactly matches one of ``risky_domains``, else 0."""
    return when(lower(domain).isin(*risky_domains), 1).otherwise(0)


def composite_key(key_columns: Sequence[tuple[str, str]]) -> Column:
    """Concatenate columns, given as (name, SQL type) pairs, into an underscore-separated categorical key."""
    parts = [
        (
            format_plain_decimal(finite_or_null(name))
            if dtype == "double"
            else col(name).cast("string")
        )
        for name, dtype in key_columns
    ]
    return concat_ws("_", *[coalesce(part, lit(NULL_TEXT)) for part in parts])


def finite_values(col_names: Sequence[str]) -> Column:
    """Collect the columns' finite values into an array, keeping downstream expressions small for any column count."""
    return F.filter(to_double_array(col_names), is_finite)


def array_mean(values: Column) -> Column:
    """Return the mean of an array, or null if it is empty."""
    return try_divide(aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values))


def array_stddev(values: Column, mean: Column) -> Column:
    """Return the sample standard deviation of an array given its mean, or null with fewer than two values."""
    sum_of_squares = aggregate(
        values, lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
    )
    return when(size(values) > 1, sqrt(sum_of_squares / (size(values) - 1)))
