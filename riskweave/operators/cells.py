"""Unpivot wide tables to long format, one row per value, so a single aggregation covers any number of columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, posexplode
from pyspark.sql.types import StructType

from riskweave.functions.numbers import is_finite
from riskweave.functions.wide import (
    array_literal,
    typed_array,
    to_double_array,
    category_sql,
)
from riskweave.sources.tables import records_to_df

# Spark disables whole-stage codegen above 100 fields, and the JIT compiler skips long methods even before that.
_COLUMNS_PER_CHUNK = 24


@dataclass(frozen=True)
class ColumnGroups:
    """A table split vertically into DataFrames that have the same rows but different columns.

    Per-column statistics never need all columns in one DataFrame. Keeping a wide table separate from the few columns
    that a join adds avoids shuffling the wide table. A column present in several groups is read from the first.
    """

    groups: Sequence[DataFrame]

    @property
    def sparkSession(self) -> SparkSession:
        """The Spark session, named to match ``DataFrame.sparkSession``."""
        return self.groups[0].sparkSession

    @property
    def schema(self) -> StructType:
        """The combined schema of all groups, deduplicated by column name."""
        return StructType(
            list(
                {
                    field.name: field for group in self.groups for field in group.schema
                }.values()
            )
        )

    @property
    def columns(self) -> list[str]:
        """The column names in order."""
        return self.schema.names

    def count(self) -> int:
        """Return the number of rows."""
        return self.groups[0].count()

    def where(self, condition: Column) -> ColumnGroups:
        """Filter rows by a condition, which may only reference columns present in every group."""
        return self.transform(lambda group: group.where(condition))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> ColumnGroups:
        """Apply ``func`` to every group."""
        return ColumnGroups([func(group) for group in self.groups])


WideTable = DataFrame | ColumnGroups


def get_column_groups(table: WideTable) -> Sequence[DataFrame]:
    """Return a table's column groups, treating a plain DataFrame as a single group."""
    return table.groups if isinstance(table, ColumnGroups) else [table]


def iter_column_chunks(
    table: WideTable, names: Sequence[str]
) -> Iterator[tuple[DataFrame, list[str]]]:
    """Yield the named columns in chunks, each paired with its source DataFrame.

    Parquet is columnar, so scanning a stored table once per chunk reads no more data than a single full scan.
    """
    remaining = list(names)
    for group in get_column_groups(table):
        present = set(group.columns)
        group_cols = [name for name in remaining if name in present]
        remaining = [name for name in remaining if name not in present]
        for start in range(0, len(group_cols), _COLUMNS_PER_CHUNK):
            yield group, group_cols[start : start + _COLUMNS_PER_CHUNK]
    if remaining:
        raise KeyError(f"The table has no columns {remaining}")


def _to_category_array(group: DataFrame, names: Sequence[str]) -> Column:
    dtypes = dict(group.dtypes)
    return typed_array([category_sql(name, dtypes[name]) for name in names], "string")


def _unpivot(
    table: WideTable,
    names: Sequence[str],
    id_cols: Sequence[Column | str],
    to_array: Callable[[DataFrame, Sequence[str]], Column],
    value_col: str,
) -> DataFrame:
    chunk_dfs = []
    for group, chunk in list(iter_column_chunks(table, names)) or [
        (get_column_groups(table)[0], [])
    ]:
        column_indices = array_literal(map(names.index, chunk), "int")
        exploded = group.select(
            *id_cols, posexplode(to_array(group, chunk)).alias("column_no", value_col)
        )
        chunk_dfs.append(
            exploded.withColumn("column_no", get(column_indices, "column_no"))
        )
    return reduce(DataFrame.unionByName, chunk_dfs)


def unpivot_numeric(
    table: WideTable, names: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot to ``id_cols``, ``column_no`` (the index in ``names``) and ``value``, keeping only finite values."""
    return _unpivot(
        table, names, id_cols, lambda _, chunk: to_double_array(chunk), "value"
    ).where(is_finite(col("value")))


def unpivot_categorical(
    table: WideTable, names: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot to ``id_cols``, ``column_no`` (the index in ``names``) and ``category``, keeping nulls."""
    return _unpivot(table, names, id_cols, _to_category_array, "category")


def reindex_by_column(
    stats: DataFrame, names: Sequence[str], name_col: str
) -> DataFrame:
    """Add column names as ``name_col`` to ``stats`` keyed by ``column_no``. Columns without stats get a null row."""
    records = [{"column_no": index, name_col: name} for index, name in enumerate(names)]
    return records_to_df(
        stats.sparkSession, records, f"column_no int, {name_col} string"
    ).join(stats, "column_no", "left")
