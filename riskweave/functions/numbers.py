"""Arithmetic that is safe on null, NaN, infinite and zero inputs, plus number parsing and formatting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    format_number,
    lit,
    regexp_replace,
    replace,
    shiftrightunsigned,
    signum,
    transform,
    try_divide,
    when,
    xxhash64,
)

from riskweave.functions.wide import finite_sql

# Added to denominators and bin proportions to keep them non-zero.
EPSILON = 1e-8
SEED = 42

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Enough decimal places to format any double.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 340


def finite_or_null(col_name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinities with null."""
    return expr(finite_sql(col_name))


def finite_or_zero(col_name: str) -> Column:
    """Cast a numeric column to double, replacing null, NaN and infinities with 0."""
    return expr(finite_sql(col_name, 0.0))


def is_finite(value: Column) -> Column:
    """Check whether a double is neither NaN nor infinite. Null stays null."""
    return F.abs(value) < float("inf")


def zero_fill_array(values: Column) -> Column:
    """Replace null, NaN and infinite elements with 0. ``transform`` keeps the expression small for any array length."""
    return transform(values, lambda value: when(is_finite(value), value).otherwise(0.0))


def total(terms: Sequence[Column]) -> Column:
    """Sum any number of columns, adding them pairwise to keep the expression tree shallow."""
    if len(terms) <= 1:
        return terms[0] if terms else lit(0)
    mid = len(terms) // 2
    return total(terms[:mid]) + total(terms[mid:])


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the result is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def stripped(text: Column) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` only removes spaces."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def parse_integer(text: Column) -> Column:
    """Strictly parse a string as a 64-bit integer, or null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Strictly parse a decimal string as a double, or null if invalid. A cast also accepts ``NaN``, ``1d`` and spaces."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def format_fixed_decimal(value: Column, decimal_places: int) -> Column:
    """Format a number with a fixed number of decimal places, rounding half to even."""
    # Java treats half a unit in the last place, such as 0.00005, as an exact tie even though no double equals it.
    half_unit = 0.5 / 10**decimal_places
    value = when(
        F.abs(value) == half_unit, signum(value) * round(half_unit, decimal_places)
    ).otherwise(value)
    return replace(format_number(value, decimal_places), lit(","))


def format_plain_decimal(value: Column) -> Column:
    """Format a finite double as its shortest decimal string with a fractional digit, never in scientific notation."""
    text = value.cast("string")
    return when(
        text.contains("E"),
        call_function("format_number", value, lit(_PLAIN_DECIMAL_FORMAT)),
    ).otherwise(text)


def bin_index(
    value: Column, lower_bound: Column, bin_width: Column, n_bins: int
) -> Column:
    """Return the index of the last bin whose left edge, ``lower_bound + i * bin_width``, is at most ``value``, else 0.

    Uses binary search over the bin edges, because dividing by the width introduces floating-point error that would
    assign some values exactly on an edge to the previous bin.
    """

    def binary_search(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        mid = (low + high + 1) // 2
        return when(
            value >= lower_bound + bin_width * mid, binary_search(mid, high)
        ).otherwise(binary_search(low, mid - 1))

    return binary_search(0, n_bins - 1)


def seeded_hash(seed: int, *key_cols: Column | str) -> Column:
    """Hash the seed and a row's key columns to a deterministic pseudo-random 64-bit integer.

    Unlike ``rand``, the result is independent of partitioning and stable across task retries.
    """
    return xxhash64(lit(seed), *key_cols)


def seeded_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return ``seeded_hash`` scaled to a uniform double in [0, 1)."""
    return shiftrightunsigned(seeded_hash(seed, *key_cols), 11) / float(2**53)
