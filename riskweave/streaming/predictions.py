"""Deduplication, late-data handling and windowing helpers for the prediction log stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from riskweave.functions.clock import (
    HOUR,
    MINUTE,
    micros_to_interval,
    floor_to_interval,
    from_micros,
    to_micros,
)
from riskweave.sources.schemas import FEED_SCHEMAS
from riskweave.streaming.runtime import BatchHandler, Flow, StreamRun

# Allowed lateness: predictions logged with a longer delay are excluded from windows.
MAX_LOG_DELAY = HOUR


def is_logged_on_time() -> Column:
    """Return whether a prediction was logged within ``MAX_LOG_DELAY``, independent of micro-batch boundaries."""
    return col("logged_at") <= col("predicted_at") + micros_to_interval(MAX_LOG_DELAY)


def build_deduplicated_flow(
    run: StreamRun,
    name: str,
    log_df: DataFrame,
    handler: BatchHandler,
    *columns: Column | str,
) -> Flow:
    """Build a flow of ``columns`` deduplicated by ``prediction_id``, adding ``t`` and ``logged`` in microseconds."""
    time_columns = to_micros("predicted_at").alias("t"), to_micros("logged_at").alias(
        "logged"
    )
    return run.once(
        name,
        log_df.select("prediction_id", *time_columns, *columns),
        ["prediction_id"],
        "logged",
        handler,
    )


def process_on_time_predictions(
    run: StreamRun, path: str, handler: BatchHandler, *columns: Column | str
) -> None:
    """Deduplicate predictions, passing on-time ones to ``handler`` and writing late ones to ``too_late``."""
    log_df = run.source(path, "prediction_log")
    late_table = run.append_table("too_late", FEED_SCHEMAS["prediction_log"])
    run.process(
        timely=build_deduplicated_flow(
            run, "seen_timely", log_df.where(is_logged_on_time()), handler, *columns
        ),
        too_late=build_deduplicated_flow(
            run,
            "seen_late",
            log_df.where(~is_logged_on_time()),
            late_table.write,
            *late_table.columns[1:],
        ),
    )


def tumbling_window_start(window_length: int) -> Column:
    """Return the start timestamp of the tumbling window that contains the prediction time ``t``."""
    return from_micros(floor_to_interval(col("t"), window_length))


def explode_sliding_windows(period_start: Column, slide: int = MINUTE) -> Column:
    """Explode a period one ``slide`` long into the ``window_start`` of each one-hour sliding window containing it."""
    return explode(
        sequence(period_start - (HOUR - slide), period_start, lit(slide))
    ).alias("window_start")
