"""Single-pass estimates with documented error bounds, using mergeable sketches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    percentile_approx,
    xxhash64,
)

from riskweave.functions.wide import FLOAT_TYPES, array_literal, typed_array
from riskweave.operators.cells import WideTable, unpivot_categorical, unpivot_numeric
from riskweave.session import get_shuffle_parallelism

MAX_RANK_ERROR = 0.0002

# A KLL sketch of this size has a rank error below 0.0002 at 99% confidence, with Gaussian-like error tails.
_KLL_SIZE = 16384
# 2**16 HyperLogLog registers give a standard error of 0.4% on distinct counts.
_REGISTER_BITS = 16


def _coalesce_partitions(df: DataFrame) -> DataFrame:
    # Each task emits one sketch per group, so cap the task count to make the merge scale with cluster size, not table size.
    return df.coalesce(4 * get_shuffle_parallelism(df.sparkSession))


def approximate_quantiles(value: Column, shares: Column) -> Column:
    """Aggregate quantiles with rank error below 0.001 with very high probability. The faster option, for wide tables."""
    return kll_sketch_get_quantile_double(
        kll_sketch_agg_double(value, _KLL_SIZE), shares
    )


def certain_quantiles(value: Column, shares: Column) -> Column:
    """Aggregate quantiles with rank error guaranteed not to exceed ``MAX_RANK_ERROR``."""
    return percentile_approx(value, shares, round(1 / MAX_RANK_ERROR))


def approximate_medians(table: WideTable, columns: Sequence[str]) -> DataFrame:
    """Return ``column_no``, ``n_values`` and ``median_estimate`` for each column with at least one finite value."""
    return (
        _coalesce_partitions(unpivot_numeric(table, columns))
        .groupBy("column_no")
        .agg(
            count("value").alias("n_values"),
            approximate_quantiles(col("value"), lit(0.5)).alias("median_estimate"),
        )
    )


def approximate_cardinalities(table: WideTable) -> DataFrame:
    """Return ``column_no``, ``n_values`` and ``distinct_estimate`` for each column with at least one non-null value."""
    float_cols = [
        field.name
        for field in table.schema
        if field.dataType.simpleString() in FLOAT_TYPES
    ]
    other_cols = [name for name in table.columns if name not in float_cols]

    def estimate_cardinalities(
        columns: Sequence[str], unpivoted_df: DataFrame, value: Column
    ) -> DataFrame:
        distinct_count = hll_sketch_estimate(hll_sketch_agg("hash", _REGISTER_BITS))
        column_indices = array_literal(map(table.columns.index, columns), "int")
        return (
            _coalesce_partitions(
                unpivoted_df.where(value.isNotNull()).select(
                    "column_no", xxhash64(value).alias("hash")
                )
            )
            .groupBy("column_no")
            .agg(
                count("*").alias("n_values"),
                least(distinct_count, count("*")).alias("distinct_estimate"),
            )
            .withColumn("column_no", get(column_indices, "column_no"))
        )

    return estimate_cardinalities(
        float_cols, unpivot_numeric(table, float_cols), col("value") + 0.0
    ).unionByName(
        estimate_cardinalities(
            other_cols, unpivot_categorical(table, other_cols), col("category")
        )
    )


@dataclass(frozen=True)
class QuantileGrid:
    """Summarizes a sample as ``points`` evenly spaced quantiles.

    At any value, the grid's CDF (strict or inclusive) differs from the sample's by at most ``0.5 / points`` plus
    the rank error of the ``quantiles`` aggregate.
    """

    points: int
    quantiles: Callable[[Column, Column], Column]

    def compare(
        self, df: DataFrame, keys: Sequence[str], value: str, in_first: Column
    ) -> DataFrame:
        """Compare two samples per key, returning one row per key and grid value (at most ``2 * points`` per key).

        ``n_first`` and ``n_second`` are exact counts. ``first`` and ``second`` are each grid's probability mass at the
        value, and ``running_first`` and ``running_second`` are its cumulative mass up to and including the value.
        """
        probabilities = typed_array(
            [f"{(point + 0.5) / self.points}d" for point in range(self.points)],
            "double",
        )
        sample_filters = {"first": col("in_first"), "second": ~col("in_first")}
        key_window = Window.partitionBy(*keys)
        sample_sizes = {
            f"n_{name}": F.max(in_sample.cast("int") * col("n")).over(key_window)
            for name, in_sample in sample_filters.items()
        }
        return (
            _coalesce_partitions(df)
            .groupBy(*keys, in_first.alias("in_first"))
            .agg(
                count("*").alias("n"),
                self.quantiles(col(value), probabilities).alias("grid"),
            )
            .withColumns(sample_sizes)
            .withColumn(value, explode("grid"))
            .groupBy(*keys, *sample_sizes, value)
            .agg(
                *[
                    count_if(in_sample).alias(name)
                    for name, in_sample in sample_filters.items()
                ]
            )
            .withColumns(
                {
                    f"running_{name}": F.sum(name).over(key_window.orderBy(value))
                    / self.points
                    for name in sample_filters
                }
            )
            .withColumns({name: col(name) / self.points for name in sample_filters})
        )
