"""Per-model prediction concurrency, reconstructed from logged latencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
)

from riskweave.functions.clock import (
    MINUTE,
    SECOND,
    floor_to_interval,
    from_micros,
    to_micros,
)
from riskweave.functions.numbers import finite_or_zero
from riskweave.operators.running import with_running_totals
from riskweave.sources.storage import materialize
from riskweave.sources.tables import read_table

# Latency cap in seconds. Larger values imply a start before any valid timestamp and could overflow as microseconds.
_MAX_LATENCY = 1e12


def concurrency_per_minute(log_df: DataFrame) -> DataFrame:
    """Compute the peak and mean number of in-flight predictions for each model and minute with a completed prediction.

    Uses a sweep line: each prediction emits +1 at its start and -1 at its end. Deltas are summed per timestamp before
    the running total is taken, so a prediction that ends exactly as another starts does not overlap it.
    """
    latency_seconds = least(
        greatest(finite_or_zero("latency_seconds"), lit(0.0)), lit(_MAX_LATENCY)
    )
    time_cols = to_micros("predicted_at").alias("end"), F.round(
        latency_seconds * SECOND
    ).cast("bigint").alias("latency")
    event_time = col("t")
    end_time = col("end")
    in_flight = col("running_change")
    # The third event has a zero delta and exposes the in-flight count at the start of the minute.
    event_specs = [
        (end_time - col("latency"), 1, 0),
        (end_time, -1, 0),
        (floor_to_interval(end_time, MINUTE), 0, 1),
    ]
    events = array(
        *[
            struct(ts.alias("t"), lit(delta).alias("change"), lit(n).alias("n"))
            for ts, delta, n in event_specs
        ]
    )
    deltas_df = (
        log_df.select("prediction_id", "model_id", *time_cols)
        .distinct()
        .select("model_id", inline(events))
        .groupBy("model_id", "t")
        .agg(F.sum("change").alias("change"), F.sum("n").alias("n"))
    )
    offset_in_minute = pmod(event_time, lit(MINUTE))
    busy_micros = when(offset_in_minute == 0, in_flight).otherwise(col("change")) * (
        MINUTE - offset_in_minute
    )
    return (
        with_running_totals(materialize(deltas_df), ["model_id"], "t", ["change"])
        .groupBy("model_id", (event_time - offset_in_minute).alias("minute_start"))
        .agg(
            F.sum("n").alias("n_predictions"),
            F.max(in_flight).alias("peak_in_flight"),
            (F.sum(busy_micros) / MINUTE).alias("mean_in_flight"),
        )
        .where(col("n_predictions") > 0)
        .withColumn("minute_start", from_micros("minute_start"))
    )


def in_flight_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's throughput and its peak and mean concurrency per minute."""
    return concurrency_per_minute(read_table(spark, data_dir, "prediction_log"))
