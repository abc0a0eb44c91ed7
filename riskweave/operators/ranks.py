"""Exact global ranking without sorting the whole table in a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from riskweave.session import get_shuffle_parallelism
from riskweave.sources.storage import materialize

_BUCKET_BITS = 12
_HEATS_MERGED = 128
# ``monotonically_increasing_id`` stores the row number within its partition in this many low bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class _RowRange:
    """A contiguous range of rows in sort order, described by the min and max of each ordering column."""

    low: tuple[int, ...]
    high: tuple[int, ...]
    size: int

    @staticmethod
    def aggregates(order_cols: Sequence[str]) -> list[Column]:
        return [
            array(*[F.min(name) for name in order_cols]).alias("low"),
            array(*[F.max(name) for name in order_cols]).alias("high"),
            count("*").alias("size"),
        ]

    @classmethod
    def of(cls, low: Sequence[int], high: Sequence[int], size: int) -> _RowRange:
        return cls(tuple(low), tuple(high), size)

    def contains(self, order_cols: Sequence[str]) -> Column:
        return reduce(
            and_,
            [
                col(name).between(low, high)
                for name, low, high in zip(order_cols, self.low, self.high)
            ],
        )

    def bucket(self, order_cols: Sequence[str]) -> Column:
        """Return a bucket ID that splits the range into up to a few thousand buckets on its first non-constant column."""
        name, span = next(
            (name, high - low)
            for name, low, high in zip(order_cols, self.low, self.high)
            if low < high
        )
        return shiftright(
            col(name).cast("bigint"), max(0, span.bit_length() - _BUCKET_BITS)
        )


def _subdivide_ranges(
    df: DataFrame, order_cols: Sequence[str], ranges: list[_RowRange]
) -> dict[_RowRange, list[_RowRange]]:
    """Split each range into sorted subranges: one per bucket, or one per row once no range has more rows than buckets."""
    buckets = array(
        *[
            when(row_range.contains(order_cols), row_range.bucket(order_cols))
            for row_range in ranges
        ]
    )
    bucketed_df = (
        df.where(reduce(or_, [row_range.contains(order_cols) for row_range in ranges]))
        .select(*order_cols, posexplode(buckets).alias("stretch", "bucket"))
        .where(col("bucket").isNotNull())
    )
    if all(row_range.size <= 2**_BUCKET_BITS for row_range in ranges):
        stats_df = bucketed_df.select(
            "stretch", array(*order_cols), array(*order_cols), lit(1)
        )
    else:
        stats_df = (
            bucketed_df.groupBy("stretch", "bucket")
            .agg(*_RowRange.aggregates(order_cols))
            .drop("bucket")
        )
    subranges = {row_range: [] for row_range in ranges}
    for range_index, *stats in sorted(stats_df.collect()):
        subranges[ranges[range_index]].append(_RowRange.of(*stats))
    return subranges


def _find_range_for_rank(
    ranges: Sequence[_RowRange], rank: int
) -> tuple[_RowRange, int]:
    for row_range in ranges:
        if rank <= row_range.size:
            return row_range, rank
        rank -= row_range.size
    raise RuntimeError("The table changed while it was being ranked")


def _at_or_before(order_cols: Sequence[str], boundary: Sequence[int]) -> Column:
    leading_col = col(order_cols[0])
    if len(order_cols) == 1:
        return leading_col <= boundary[0]
    return (leading_col < boundary[0]) | (
        (leading_col == boundary[0]) & _at_or_before(order_cols[1:], boundary[1:])
    )


def first_n_conditions(
    df: DataFrame, order_cols: Sequence[str], get_sizes: Callable[[int], Sequence[int]]
) -> list[Column]:
    """For each ``n`` in ``get_sizes(row_count)``, return a predicate that matches exactly the first ``n`` rows.

    ``order_cols`` must be non-null integer columns that together uniquely identify a row. Boundary rows are found by
    refining fixed-size histograms, which takes a few scans of those columns and no shuffle of the rows. The predicates
    are plain comparisons, so they are pushed down to the Parquet scan.
    """
    full_range = _RowRange.of(*df.agg(*_RowRange.aggregates(order_cols)).first())
    searches = [(full_range, rank) for rank in get_sizes(full_range.size)]
    while unresolved_ranges := {
        row_range
        for row_range, rank in searches
        if 0 < rank < row_range.size and row_range.low != row_range.high
    }:
        subranges = _subdivide_ranges(df, order_cols, list(unresolved_ranges))
        searches = [
            _find_range_for_rank(subranges.get(row_range, [row_range]), rank)
            for row_range, rank in searches
        ]
    return [
        _at_or_before(order_cols, row_range.high) if rank else lit(False)
        for row_range, rank in searches
    ]


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 0-based row index per key, ordered by columns of any type. Keys must not be null.

    Rows are range-partitioned and sorted in parallel, then offset by the row counts of the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*keys, *order_cols).sortWithinPartitions(
        *keys, *order_cols
    )
    numbered_df = materialize(
        sorted_df.withColumn("_row", monotonically_increasing_id())
    )
    numbered_df = numbered_df.withColumn("_range", shiftright("_row", _ROW_BITS))
    cumulative_count = F.sum("size").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets_df = (
        numbered_df.groupBy(*keys, "_range")
        .agg(count("*").alias("size"), F.min("_row").alias("first_row"))
        .select(
            *keys,
            "_range",
            (cumulative_count - col("size") - col("first_row")).alias("_offset"),
        )
    )
    return numbered_df.join(offsets_df, [*keys, "_range"]).select(
        *df.columns, expr("_row + _offset").alias(output_col)
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column],
    limit: int,
    row_id_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key, using a salted top-N with fewer salt buckets each round until one remains."""
    salt_counts = [get_shuffle_parallelism(df.sparkSession)]
    while salt_counts[-1] > 1:
        salt_counts.append(math.ceil(salt_counts[-1] / _HEATS_MERGED))
    for n_salts in salt_counts:
        salted_window = Window.partitionBy(
            *keys, pmod(xxhash64(row_id_col), lit(n_salts))
        ).orderBy(*order_cols)
        df = df.withColumn("_place", row_number().over(salted_window)).where(
            col("_place") <= limit
        )
    return df.drop("_place")


def with_report_rank(report_df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Add a 1-based rank, ``place``. Sorts in a single task, so use only on small reports (at most a row per table column)."""
    return report_df.withColumn("place", row_number().over(Window.orderBy(*order_cols)))
