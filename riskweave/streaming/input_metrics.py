"""Streaming metrics on model inputs and predictions: volume, amounts, missing values, counters and histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    col,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from riskweave.functions.clock import (
    HOUR,
    MINUTE,
    ceil_to_interval,
    floor_to_interval,
    from_micros,
)
from riskweave.functions.confusion import DEFAULT_THRESHOLD
from riskweave.functions.labels import first_match
from riskweave.functions.numbers import finite_or_null, finite_or_zero
from riskweave.operators.profiles import missing_cells
from riskweave.sources.batch_tables import UpsertTable
from riskweave.sources.schemas import AMOUNT_COLUMN, CARD_COLUMN, REQUEST_FIELDS
from riskweave.sources.tables import table_path
from riskweave.streaming.counters import RunningCounters
from riskweave.streaming.predictions import (
    build_deduplicated_flow,
    process_on_time_predictions,
    explode_sliding_windows,
    tumbling_window_start,
)
from riskweave.streaming.runtime import StreamRun

# Source column and bucket upper bounds for each histogram. Bounds are formatted as their published ``le`` labels.
HISTOGRAMS = {
    "amount": (
        AMOUNT_COLUMN,
        [
            "1",
            "5",
            "10",
            "25",
            "50",
            "100",
            "250",
            "500",
            "1000",
            "2500",
            "5000",
            "10000",
            "+Inf",
        ],
    ),
    "probability": (
        "prob",
        [
            "0.0",
            "0.1",
            "0.2",
            "0.3",
            "0.4",
            "0.5",
            "0.6",
            "0.7",
            "0.8",
            "0.9",
            "1.0",
            "+Inf",
        ],
    ),
    "latency": (
        "latency_seconds",
        ["0.01", "0.05", "0.1", "0.25", "0.5", "1.0", "2.0", "5.0", "+Inf"],
    ),
}
AMOUNT_PERCENTILES = (25, 50, 75, 95)
PERCENTILE_WINDOW = 10 * MINUTE
VELOCITY_SLIDE = 15 * MINUTE

_MINUTE_SCHEMA = (
    "model_id bigint, minute bigint, n_predictions bigint, n_flagged bigint, amount_sum double, n_amounts bigint, "
    "n_missing bigint, changed_in bigint"
)
_INPUT_SCHEMA = (
    "model_id bigint, window_start timestamp_ntz, n_predictions bigint, n_flagged bigint, amount_mean double, "
    "missing_rate double"
)
_BUCKET_SCHEMA = "model_id bigint, hour_start timestamp_ntz, histogram string, le string, n_at_most bigint"
_VELOCITY_SCHEMA = "card1 bigint, window_start timestamp_ntz, tx_count bigint, amount_sum double, amount_max double"


def _merge_minute_aggregates(
    minute_table: UpsertTable,
    increments_df: DataFrame,
    batch_id: int,
    window_length: int,
) -> DataFrame:
    """Merge increments into the per-minute table and return all rows within ``window_length`` of the updated range.

    Updated rows have ``changed_in`` set to ``batch_id``.
    """
    updated_df = minute_table.accumulate(
        increments_df.withColumn("changed_in", lit(batch_id)),
        batch_id,
        greatest=["changed_in"],
    )
    start, end = updated_df.agg(
        F.min("minute") - window_length, F.max("minute") + window_length
    ).first()
    return minute_table.read(where_key=col("minute").between(start, end))


def track_input_metrics(run: StreamRun, predictions_path: str) -> DataFrame:
    """Maintain each model's volume, mean amount and missing rate over one-hour windows that slide every minute.

    Predictions are pre-aggregated by minute and then rolled up into windows. Applying a sliding window directly to
    the stream would replicate every prediction 60 times.
    """
    minute_table = run.upsert_table(
        "input_minutes", _MINUTE_SCHEMA, ["model_id", "minute"]
    )
    window_table = run.upsert_table(
        "input_metrics", _INPUT_SCHEMA, ["model_id", "window_start"]
    )

    def process_batch(predictions_df: DataFrame, batch_id: int) -> None:
        increments_df = predictions_df.groupBy(
            "model_id", floor_to_interval(col("t"), MINUTE).alias("minute")
        ).agg(
            F.count("*").alias("n_predictions"),
            count_if(col("prob") >= DEFAULT_THRESHOLD).alias("n_flagged"),
            F.sum("amount").alias("amount_sum"),
            F.count("amount").alias("n_amounts"),
            F.sum("n_missing").alias("n_missing"),
        )
        metrics_df = (
            _merge_minute_aggregates(minute_table, increments_df, batch_id, HOUR)
            .select("*", explode_sliding_windows(col("minute")))
            .groupBy("model_id", "window_start")
            .agg(
                F.sum("n_predictions").alias("n_predictions"),
                F.sum("n_flagged").alias("n_flagged"),
                try_divide(F.sum("amount_sum"), F.sum("n_amounts")).alias(
                    "amount_mean"
                ),
                (
                    F.sum("n_missing") / (len(REQUEST_FIELDS) * F.sum("n_predictions"))
                ).alias("missing_rate"),
                F.max("changed_in").alias("changed_in"),
            )
            .where(col("changed_in") == batch_id)
        )
        window_table.write(
            metrics_df.withColumn("window_start", from_micros("window_start")), batch_id
        )

    n_missing = missing_cells(REQUEST_FIELDS).alias("n_missing")
    process_on_time_predictions(
        run,
        predictions_path,
        process_batch,
        "model_id",
        "prob",
        finite_or_null(AMOUNT_COLUMN).alias("amount"),
        n_missing,
    )
    return window_table.read()


def count_predictions(run: StreamRun, predictions_path: str) -> DataFrame:
    """Maintain per-minute and running counts of each model's fraud and non-fraud predictions."""
    counters = RunningCounters(
        run, "prediction_counters", model_id="bigint", prediction="string"
    )

    def process_batch(predictions_df: DataFrame, batch_id: int) -> None:
        per_minute = predictions_df.groupBy(
            "model_id", "prediction", tumbling_window_start(MINUTE).alias("minute")
        )
        counters.add(per_minute.agg(F.count("*").alias("n")), batch_id)

    predicted_class = (
        when(col("prob") >= DEFAULT_THRESHOLD, "fraud")
        .otherwise("non_fraud")
        .alias("prediction")
    )
    process_on_time_predictions(
        run, predictions_path, process_batch, "model_id", predicted_class
    )
    return counters.minutes.read().withColumnsRenamed(
        {"minute": "minute_start", "n": "n_predictions"}
    )


def publish_histograms(run: StreamRun, predictions_path: str) -> DataFrame:
    """Maintain each model's hourly cumulative histograms of amount, probability and latency."""
    table = run.upsert_table(
        "histogram_buckets",
        _BUCKET_SCHEMA,
        ["model_id", "hour_start", "histogram", "le"],
    )
    histograms = [
        struct(
            lit(name).alias("histogram"),
            lit(bounds).alias("le"),
            array(*[count_if(col(name) <= float(bound)) for bound in bounds]).alias(
                "n_at_most"
            ),
        )
        for name, (_, bounds) in HISTOGRAMS.items()
    ]

    def process_batch(predictions_df: DataFrame, batch_id: int) -> None:
        buckets_df = (
            predictions_df.groupBy(
                "model_id", tumbling_window_start(HOUR).alias("hour_start")
            )
            .agg(array(*histograms).alias("histograms"))
            .select("model_id", "hour_start", inline("histograms"))
            .where(array_max("n_at_most") > 0)
            .select(
                "model_id",
                "hour_start",
                "histogram",
                inline(arrays_zip("le", "n_at_most")),
            )
        )
        table.accumulate(buckets_df, batch_id)

    value_columns = [
        finite_or_null(source).alias(name) for name, (source, _) in HISTOGRAMS.items()
    ]
    process_on_time_predictions(
        run, predictions_path, process_batch, "model_id", *value_columns
    )
    return table.read()


def _bucket_percentile(
    percent: int, bounds: list[float], counts: list[Column]
) -> Column:
    """Estimate a percentile by linear interpolation within the first cumulative bucket that reaches its rank.

    Falls back to the highest finite bound if no finite bucket reaches the rank.
    """
    rank = counts[-1] * percent / 100
    buckets = zip([0.0, *bounds], bounds[:-1], [lit(0), *counts], counts)
    cases = [
        (
            100 * count >= percent * counts[-1],
            low + (high - low) * try_divide(rank - prev_count, count - prev_count),
        )
        for low, high, prev_count, count in buckets
    ]
    return first_match(cases, bounds[-2])


def track_amount_percentiles(run: StreamRun, predictions_path: str) -> DataFrame:
    """Maintain each model's per-minute amount percentiles, estimated from a trailing ten-minute histogram.

    Late predictions are always included, and update the windows they fall in.
    """
    bounds = [float(bound) for bound in HISTOGRAMS["amount"][1]]
    buckets = {f"bucket_{index}": bound for index, bound in enumerate(bounds)}
    counts = [F.sum(name) for name in buckets]
    percentiles = {
        f"p{percent}": _bucket_percentile(percent, bounds, counts)
        for percent in AMOUNT_PERCENTILES
    }
    minute_schema = ", ".join(
        f"{name} bigint" for name in ("model_id", "minute", *buckets, "changed_in")
    )
    schema = "model_id bigint, as_of timestamp_ntz, n_amounts bigint" + "".join(
        f", {p} double" for p in percentiles
    )
    minute_table = run.upsert_table(
        "amount_minutes", minute_schema, ["model_id", "minute"]
    )
    table = run.upsert_table("amount_percentiles", schema, ["model_id", "as_of"])

    def process_batch(amounts_df: DataFrame, batch_id: int) -> None:
        increments_df = amounts_df.groupBy(
            "model_id", ceil_to_interval(col("t"), MINUTE).alias("minute")
        ).agg(
            *[
                count_if(col(AMOUNT_COLUMN) <= bound).alias(name)
                for name, bound in buckets.items()
            ]
        )
        window_ends = sequence(
            "minute", col("minute") + (PERCENTILE_WINDOW - MINUTE), lit(MINUTE)
        )
        aggregations = {
            "n_amounts": counts[-1],
            **percentiles,
            "changed_in": F.max("changed_in"),
        }
        windows_df = (
            _merge_minute_aggregates(
                minute_table, increments_df, batch_id, PERCENTILE_WINDOW
            )
            .withColumn("as_of", explode(window_ends))
            .groupBy("model_id", from_micros("as_of").alias("as_of"))
            .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        )
        table.write(windows_df.where(col("changed_in") == batch_id), batch_id)

    log_df = run.source(predictions_path, "prediction_log").where(
        finite_or_null(AMOUNT_COLUMN).isNotNull()
    )
    run.process(
        percentiles=build_deduplicated_flow(
            run, "seen", log_df, process_batch, "model_id", AMOUNT_COLUMN
        )
    )
    return table.read()


def track_card_velocity(run: StreamRun, predictions_path: str) -> DataFrame:
    """Maintain each card's transaction count and spend over one-hour windows that slide every 15 minutes."""
    table = run.upsert_table(
        "card_velocity", _VELOCITY_SCHEMA, [CARD_COLUMN, "window_start"]
    )

    def process_batch(predictions_df: DataFrame, batch_id: int) -> None:
        transactions_df = predictions_df.where(col(CARD_COLUMN).isNotNull()).select(
            CARD_COLUMN,
            explode_sliding_windows(
                floor_to_interval(col("t"), VELOCITY_SLIDE), VELOCITY_SLIDE
            ),
            lit(1).alias("tx_count"),
            finite_or_zero(AMOUNT_COLUMN).alias("amount_sum"),
            finite_or_null(AMOUNT_COLUMN).alias("amount_max"),
        )
        table.accumulate(
            transactions_df.withColumn("window_start", from_micros("window_start")),
            batch_id,
            ["amount_max"],
        )

    process_on_time_predictions(
        run, predictions_path, process_batch, CARD_COLUMN, AMOUNT_COLUMN
    )
    return table.read()


def stream_sliding_input_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the prediction log in ``data_dir`` and return each model's input metrics per sliding one-hour window."""
    return track_input_metrics(
        StreamRun.catch_up(spark, output_dir), table_path(data_dir, "prediction_log")
    )


def stream_prediction_counter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the prediction log in ``data_dir`` and return each model's prediction counters."""
    return count_predictions(
        StreamRun.catch_up(spark, output_dir), table_path(data_dir, "prediction_log")
    )


def stream_histogram_buckets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the prediction log in ``data_dir`` and return each model's hourly histograms."""
    return publish_histograms(
        StreamRun.catch_up(spark, output_dir), table_path(data_dir, "prediction_log")
    )


def stream_card_velocity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the prediction log in ``data_dir`` and return each card's velocity per sliding one-hour window."""
    return track_card_velocity(
        StreamRun.catch_up(spark, output_dir), table_path(data_dir, "prediction_log")
    )


def stream_amount_percentiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the prediction log in ``data_dir`` and return each model's per-minute amount percentiles."""
    return track_amount_percentiles(
        StreamRun.catch_up(spark, output_dir), table_path(data_dir, "prediction_log")
    )
