"""Helpers for comparing a job's output with the result of its reference SQL query, including column types."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in an in-process DuckDB, with each Parquet table in the directory registered as a view."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    for name in float_cols:
        table = table.append_column(f"{name} is null", table[name].is_null())
    sort_cols = [
        f.name
        for f in table.schema
        if f.name not in float_cols and not pa.types.is_nested(f.type)
    ] + float_cols
    return table.sort_by([(name, "ascending") for name in sort_cols]).to_pandas(
        integer_object_nulls=True
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. Floating-point columns are compared with a tolerance."""
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    schemas = [[(field.name, field.type) for field in table.schema] for table in tables]
    assert schemas[0] == schemas[1], schemas
    left, right = map(_to_sorted_pandas, tables)
    float_cols = list(left.select_dtypes("float").columns)
    pd.testing.assert_frame_equal(
        left.drop(columns=float_cols), right.drop(columns=float_cols), check_exact=True
    )
    pd.testing.assert_frame_equal(
        left[float_cols], right[float_cols], rtol=1e-9, atol=1e-9
    )
