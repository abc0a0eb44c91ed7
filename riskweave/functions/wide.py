"""SQL string builders for expressions that are applied to every column of a wide table.

Building a Column takes several Py4J calls per operator, which adds up to seconds on a table with hundreds of columns.
A SQL string is sent to the JVM and parsed in a single call.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, expr, from_json, lit, size

FLOAT_TYPES = ("double", "float")


def finite_sql(col_name: str, fallback: float | None = None) -> str:
    """Return SQL that casts a numeric column to double, replacing null, NaN and infinities with ``fallback``."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    fallback_sql = "null" if fallback is None else f"{fallback!r}d"
    return f"if(abs(double(`{col_name}`)) < double('inf'), double(`{col_name}`), {fallback_sql})"


def is_missing_sql(col_name: str, dtype: str) -> str:
    """Return a SQL predicate that checks for null or NaN. Infinities and empty strings do not count as missing."""
    return (
        f"(`{col_name}` is null or isnan(`{col_name}`))"
        if dtype in FLOAT_TYPES
        else f"(`{col_name}` is null)"
    )


def category_sql(col_name: str, dtype: str) -> str:
    """Return SQL that casts a column to a category string. Non-finite numbers become null, and -0.0 becomes 0.0."""
    return (
        f"string({finite_sql(col_name)} + 0d)"
        if dtype in FLOAT_TYPES
        else f"string(`{col_name}`)"
    )


def string_literal_sql(text: str) -> str:
    """Return a SQL literal for an arbitrary string, hex-encoded so that no character needs escaping."""
    return f"string(x'{text.encode().hex()}')"


def count_true(conditions: Sequence[str]) -> Column:
    """Count the SQL conditions that are true for each row. The conditions must not evaluate to null."""
    return size(array_remove(typed_array(conditions, "boolean"), False))


def typed_array(expressions: Iterable[str], element_type: str) -> Column:
    """Combine zero or more SQL expressions into an array with the given element type."""
    return expr(f"cast(array({', '.join(expressions)}) as array<{element_type}>)")


def array_literal(values: Iterable[Any], element_type: str) -> Column:
    """Build a constant array with the given element type from numbers or strings."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def to_double_array(col_names: Sequence[str]) -> Column:
    """Combine numeric columns into an array of doubles.

    Validate or clean the elements afterwards: doing so per column makes Spark generate a method too large for the
    JIT compiler, which then runs several times slower.
    """
    return typed_array([f"double(`{col_name}`)" for col_name in col_names], "double")
