"""Time series operators for scraped metrics: cleaning, reset-aware counter deltas and histogram percentiles.

Cleaned samples store their timestamp in ``t``, in microseconds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    min_by,
    regexp_extract,
    regexp_replace,
    try_divide,
    when,
)

from riskweave.functions.clock import floor_to_interval, to_micros
from riskweave.functions.numbers import finite_or_null
from riskweave.operators.timeline import Timeline, TrailingSum

SERIES_KEYS = ("metric", "instance", "label_set")


def label(name: str) -> Column:
    """Extract a label's value from ``label_set``, or an empty string if the label is absent."""
    return regexp_extract("label_set", f"(?:^|,){name}=([^,]*)", 1)


def drop_label(name: str) -> Column:
    """Return ``label_set`` without the given label."""
    return regexp_replace("label_set", f"^{name}=[^,]*,?|,{name}=[^,]*", "")


def bucket_upper_bound() -> Column:
    """Return a histogram bucket's upper bound as a double; ``+Inf`` is parsed as infinity."""
    return label("le").try_cast("double")


def is_server_error() -> Column:
    """Return whether the series counts responses with a 5xx status code."""
    return label("status_code").like("5__")


def clean_samples(samples_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated finite samples with the series keys, ``extra_cols``, ``t`` and ``reading``."""
    finite_df = samples_df.where(finite_or_null("reading").isNotNull())
    return finite_df.select(
        *SERIES_KEYS, *extra_cols, to_micros("sampled_at").alias("t"), "reading"
    ).distinct()


def select_metric_samples(samples_df: DataFrame, *metrics: str) -> DataFrame:
    """Return the cleaned samples for the given metrics."""
    return clean_samples(samples_df.where(col("metric").isin(*metrics)))


def _build_timeline(keys: Sequence[str], sums: Mapping[str, TrailingSum]) -> Timeline:
    max_lookback = max((spec.length + spec.offset for spec in sums.values()), default=0)
    return Timeline(keys, overlap=max_lookback)


def with_trailing_sums(
    df: DataFrame, keys: Sequence[str], **sums: TrailingSum
) -> DataFrame:
    """Add trailing window sums per key."""
    timeline = _build_timeline(keys, sums)
    return timeline.merge(timeline.with_trailing_sums(timeline.slice(df), sums))


def with_counter_deltas(counters_df: DataFrame, **sums: TrailingSum) -> DataFrame:
    """Add ``step`` (value delta), ``gap`` (time delta) and trailing sums of them to cleaned samples, in one shuffle.

    A decrease is treated as a counter reset, so the step is the new reading. Both deltas are 0 for a series' first sample.
    """
    timeline = _build_timeline(SERIES_KEYS, sums)
    t = col("t")
    reading = col("reading")
    prev_reading = col("_reading_before")
    delta = when(reading < prev_reading, reading).otherwise(reading - prev_reading)
    deltas_df = (
        timeline.with_previous(
            timeline.slice(counters_df), _reading_before=reading, _t_before=t
        )
        .withColumns(
            {
                "step": coalesce(delta, lit(0.0)),
                "gap": coalesce(t - col("_t_before"), lit(0)),
            }
        )
        .drop("_reading_before", "_t_before")
    )
    return timeline.merge(timeline.with_trailing_sums(deltas_df, sums))


def bucket_percentiles(
    buckets_df: DataFrame, window_length: int, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``window_start``, ``total`` and a ``p<percent>`` column per percentile, for each histogram and window.

    Each percentile is interpolated within the first bucket that reaches its rank. Missing samples can leave a bucket
    with a smaller count than a lower bucket, so a running maximum first makes the counts monotonic again.
    """
    keys = ["metric", "instance", "other_labels", "window_start"]
    bucket_window = Window.partitionBy(*keys).orderBy("bound")
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bound = col("bound")
    count = col("count")
    is_inf_bucket = col("bound") == float("inf")
    lower_bound = coalesce("lower_bound", lit(0.0))
    lower_count = coalesce("lower_count", lit(0.0))

    def interpolate_percentile(percent: int) -> Column:
        rank = col("total") * percent / 100
        interpolated = lower_bound + (bound - lower_bound) * try_divide(
            rank - lower_count, count - lower_count
        )
        reaches_rank = (col("total") != 0) & (count >= rank)
        return min_by(
            when(is_inf_bucket, lower_bound).otherwise(interpolated),
            when(reaches_rank, bound),
        ).alias(f"p{percent}")

    return (
        with_counter_deltas(buckets_df)
        .groupBy(
            *SERIES_KEYS,
            floor_to_interval(col("t"), window_length).alias("window_start"),
        )
        .agg(F.sum("step").alias("count"))
        .withColumns({"other_labels": drop_label("le"), "bound": bucket_upper_bound()})
        .withColumn("count", F.max(when(bound.isNotNull(), count)).over(bucket_window))
        .withColumns(
            {
                "lower_bound": lag(bound).over(bucket_window),
                "lower_count": lag(count).over(bucket_window),
                "total": F.max(when(is_inf_bucket, count)).over(unbounded_window),
            }
        )
        .groupBy(*keys)
        .agg(
            F.max("total").alias("total"),
            *[interpolate_percentile(percent) for percent in percentiles],
        )
    )
