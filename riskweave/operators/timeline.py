"""Skew-resistant window operations that avoid processing a key's entire history in a single task.

History is split into time slices, and windows are partitioned by key and slice. A slice gets the earlier data it needs
either from copies of the rows just before it, or from a join with a summary that has one row per key and slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    explode,
    floor,
    last,
    lit,
    max_by,
    rint,
    sequence,
    struct,
    when,
    xxhash64,
)

from riskweave.functions.clock import HOUR
from riskweave.functions.numbers import total
from riskweave.functions.wide import array_literal

_SLICE = "_slice"
# Sorting by a hash of the slice and keys first avoids most comparisons of long string keys.
_HASH = "_slice_hash"
# Multiples of this unit sum exactly in double precision up to about 1e22.
_COARSE_UNIT = float(2**20)


class TrailingSum(NamedTuple):
    """Specifies the sum of a column over ``(t - offset - length, t - offset]``."""

    column: Column | str
    length: int
    offset: int = 0


@dataclass(frozen=True)
class Timeline:
    """Time-sliced windowing per key. Call ``slice``, then any window methods (they share one shuffle), then ``merge``.

    ``keys`` and the numeric ``time`` column must not be null. ``ties`` lists the tie-breaker columns for equal times.
    ``overlap`` is the maximum lookback of trailing windows and cannot exceed ``slice_length``.
    """

    keys: Sequence[str]
    time: str = "t"
    ties: Sequence[str] = ()
    slice_length: int = HOUR
    overlap: int = 0

    def __post_init__(self) -> None:
        if self.overlap > self.slice_length:
            raise ValueError(
                "A slice cannot be shorter than its overlap with the next one"
            )

    def slice(self, df: DataFrame) -> DataFrame:
        """Assign each row to its time slice, and copy it into the next slice if it falls within the overlap."""
        # Filter nulls up front. Otherwise the summary join adds this filter to only one side and Spark reads the input twice.
        non_null_df = df.where(
            " and ".join(f"`{name}` is not null" for name in (*self.keys, self.time))
        )
        current_slice = self._slice_at(0)
        slice_id = (
            explode(sequence(current_slice, self._slice_at(self.overlap)))
            if self.overlap
            else current_slice
        )
        return non_null_df.withColumn(_SLICE, slice_id).withColumn(
            _HASH, xxhash64(_SLICE, *self.keys)
        )

    def merge(self, sliced_df: DataFrame) -> DataFrame:
        """Drop the overlap copies and helper columns added by ``slice``."""
        return (
            sliced_df.where(col(_SLICE) == self._slice_at(0))
            if self.overlap
            else sliced_df
        ).drop(_SLICE, _HASH)

    @property
    def window(self) -> WindowSpec:
        """Window partitioned by key and slice, ordered by time and tie-breakers."""
        return Window.partitionBy(*self._part).orderBy(self.time, *self.ties)

    def with_trailing_sums(
        self, sliced_df: DataFrame, sums: Mapping[str, TrailingSum]
    ) -> DataFrame:
        """Add trailing window sums. An empty window sums to 0.

        Each sum is the difference of two cumulative sums, which takes a single pass. A sliding frame would recompute
        the whole window for every row, taking quadratic time on a hot key.
        """
        if any(spec.length + spec.offset > self.overlap for spec in sums.values()):
            raise ValueError("A trailing window reaches further back than the overlap")

        def cumulative_window(lag: int) -> WindowSpec:
            return self.window.rangeBetween(Window.unboundedPreceding, -lag)

        def build_trailing_sum(
            column: Column | str, length: int, offset: int
        ) -> Column:
            parts = _split_coarse_fine(sliced_df, column)
            return total(
                [
                    _window_sum(part, cumulative_window(offset))
                    - _window_sum(part, cumulative_window(offset + length))
                    for part in parts
                ]
            )

        return sliced_df.withColumns(
            {name: build_trailing_sum(*spec) for name, spec in sums.items()}
        )

    def with_long_sums(
        self, df: DataFrame, sums: Mapping[str, TrailingSum]
    ) -> DataFrame:
        """Add trailing sums to unsliced rows, for windows whose length and offset are multiples of ``slice_length``.

        A multi-day overlap would pull days of a hot key's data into one task. Instead, the sum at the start of each
        slice comes from per-slice totals, and each row is copied to the times at which it enters and leaves the window.
        """
        shifts = {
            0,
            *(
                offset + extra
                for _, length, offset in sums.values()
                for extra in (0, length)
            ),
        }
        if self.overlap or any(shift % self.slice_length for shift in shifts):
            raise ValueError("Long windows are made of whole slices without overlap")
        shift = col("_shift")
        slice_totals = []
        initial_sums = {}
        running_deltas = {}
        results = {}
        for name, (column, length, offset) in sums.items():
            value = _as_column(column)
            parts = [(value != 0).cast("int"), *_split_coarse_fine(df, value)]
            aliases = [f"_{name}_{i}" for i in range(len(parts))]
            lookback_window = self._slices.rangeBetween(
                -(offset + length) // self.slice_length,
                -offset // self.slice_length - 1,
            )
            for alias, part in zip(aliases, parts):
                slice_totals.append(F.sum(part).alias(alias))
                initial_sums[f"{alias}_held"] = _window_sum(col(alias), lookback_window)
                running_deltas[alias] = _window_sum(
                    when(shift == offset, part).when(shift == offset + length, -part),
                    self.window,
                )
            # Subtracting expired values can leave rounding error, so detect all-zero windows by their non-zero count.
            n_nonzero, *addends = [
                col(alias) + col(f"{alias}_held") for alias in aliases
            ]
            results[name] = when(n_nonzero > 0, total(addends)).otherwise(0)

        exploded_df = df.withColumn("_shift", explode(array_literal(shifts, "bigint")))
        local_df = (
            self.slice(exploded_df.withColumn(self.time, col(self.time) + shift))
            .withColumns(running_deltas)
            .where(shift == 0)
        )
        carryover_df = (
            self.slice(df)
            .groupBy(*self._part)
            .agg(*slice_totals)
            .withColumns(initial_sums)
            .drop(*running_deltas)
        )
        return self.merge(
            local_df.join(carryover_df, self._part).withColumns(results)
        ).drop("_shift", *running_deltas, *initial_sums)

    def with_previous(self, sliced_df: DataFrame, **values: Column) -> DataFrame:
        """Add a column per named expression with its last non-null value in the key's earlier rows, with no lookback limit."""
        # Carry forward only the rows that are not already copied into the next slice as overlap.
        is_before_overlap = col(_SLICE) == self._slice_at(self.overlap)
        slice_last_values = [
            max_by(
                value, when(value.isNotNull() & is_before_overlap, self._position)
            ).alias(name)
            for name, value in values.items()
        ]
        local_values = {
            name: last(value, True).over(_preceding_rows(self.window))
            for name, value in values.items()
        }
        carryover_values = [
            last(name, True).over(_preceding_rows(self._slices)).alias(name)
            for name in values
        ]
        carryover_df = (
            sliced_df.groupBy(*self._part)
            .agg(*slice_last_values)
            .select(*self._part, struct(*carryover_values).alias("_carried"))
        )
        return (
            sliced_df.withColumns(local_values)
            .join(carryover_df, self._part, "left")
            .withColumns({name: coalesce(name, f"_carried.{name}") for name in values})
            .drop("_carried")
        )

    def with_run_start(
        self, sliced_df: DataFrame, output_col: str, condition_col: str
    ) -> DataFrame:
        """Add the start time of the current run of consecutive rows where ``condition_col`` is true; null where it is false."""
        if self.overlap:
            raise ValueError("Runs are traced on slices without overlap")
        condition = col(condition_col)
        cumulative_window = self.window.rowsBetween(Window.unboundedPreceding, 0)
        is_run_start = condition & ~F.lag(condition_col, 1, False).over(self.window)
        local_df = sliced_df.withColumn(
            output_col, when(is_run_start, col(self.time))
        ).withColumns(
            {
                output_col: when(
                    condition, last(output_col, True).over(cumulative_window)
                ),
                "_unbroken": bool_and(condition_col).over(cumulative_window),
            }
        )

        # An all-true slice that follows an open run continues that run. Any other slice ends with its own run state.
        continues_run = (
            col("unbroken") & F.lag("open_run").over(self._slices).isNotNull()
        )
        carryover_df = (
            local_df.groupBy(*self._part)
            .agg(
                max_by(output_col, self._position).alias("open_run"),
                bool_and(condition_col).alias("unbroken"),
            )
            .withColumn("own_run", when(~continues_run, struct("open_run")))
            .select(
                *self._part,
                last("own_run", True)
                .over(_preceding_rows(self._slices))
                .open_run.alias("_carried"),
            )
        )
        return (
            local_df.join(carryover_df, self._part, "left")
            .withColumn(
                output_col,
                coalesce(when(col("_unbroken"), col("_carried")), output_col),
            )
            .drop("_unbroken", "_carried")
        )

    @property
    def _part(self) -> list[str]:
        return [_HASH, _SLICE, *self.keys]

    @property
    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)

    @property
    def _position(self) -> Column:
        return struct(self.time, *self.ties) if self.ties else col(self.time)

    def _slice_at(self, shift: int) -> Column:
        return floor((col(self.time) + shift) / self.slice_length)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def _window_sum(column: Column, window: WindowSpec) -> Column:
    return coalesce(F.sum(column).over(window), lit(0))


def _split_coarse_fine(df: DataFrame, column: Column | str) -> list[Column]:
    """Split a double into coarse and fine parts. Summing them separately avoids precision loss after a very large value."""
    value = _as_column(column)
    if df.select(value).dtypes[0][1] != "double":
        return [value]
    coarse = rint(value / _COARSE_UNIT) * _COARSE_UNIT
    return [coarse, value - coarse]
