"""Running totals ordered by a numeric column, for keys with too many distinct values to sort in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from riskweave.session import get_shuffle_parallelism


def compute_range_boundaries(
    df: DataFrame, column: str, num_ranges: int | None = None
) -> list[float]:
    """Return boundaries that split a column into ranges of similar row count, by default a few per shuffle task."""
    num_ranges = max(num_ranges or 4 * get_shuffle_parallelism(df.sparkSession), 2)
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    return sorted(set(df.approxQuantile(column, probabilities, 0.25 / num_ranges)))


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    count_cols: Sequence[str],
    descending: bool = False,
    boundaries: Sequence[float] | None = None,
) -> DataFrame:
    """Add ``running_<count>`` (cumulative sum through the row's value) and ``total_<count>`` for each count column.

    The order column is split into ranges of similar size. Each key and range is summed independently and then offset
    by the totals of the preceding ranges, so no task sorts more than one range, regardless of key skew. The
    boundaries only balance the work and never affect the result.

    The input is read more than once and should be materialized. Keys must not be null.
    """
    boundaries = (
        compute_range_boundaries(df, order_col) if boundaries is None else boundaries
    )
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    bucketed_df = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="_bucket"
    ).transform(df)
    bucketed_df = bucketed_df.withColumn("_range", col("_bucket").cast("int")).drop(
        "_bucket"
    )
    sort_order = desc if descending else asc

    key_window = Window.partitionBy(*keys).orderBy(sort_order("_range"))
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*keys, "_range")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .select(
            *keys,
            "_range",
            *[
                (F.sum(name).over(key_window) - col(name)).alias(f"_before_{name}")
                for name in count_cols
            ],
            *[
                F.sum(name).over(unbounded_window).alias(f"total_{name}")
                for name in count_cols
            ],
        )
    )
    range_window = Window.partitionBy(*keys, "_range").orderBy(sort_order(order_col))
    return bucketed_df.join(offsets_df, [*keys, "_range"]).select(
        *df.columns,
        *[
            (F.sum(name).over(range_window) + col(f"_before_{name}")).alias(
                f"running_{name}"
            )
            for name in count_cols
        ],
        *[f"total_{name}" for name in count_cols],
    )
