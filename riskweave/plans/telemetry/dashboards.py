"""Aggregations that back the service, node and model dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, max_by, try_divide, when

from riskweave.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    ceil_to_interval,
    floor_to_interval,
    from_micros,
)
from riskweave.functions.labels import band, first_match, severity_band
from riskweave.operators.series import (
    SERIES_KEYS,
    bucket_percentiles,
    clean_samples,
    is_server_error,
    label,
    select_metric_samples,
    with_counter_deltas,
    with_trailing_sums,
)
from riskweave.operators.timeline import Timeline, TrailingSum
from riskweave.sources.tables import read_table

PERCENTILES = (10, 25, 50, 75, 90, 95, 99)
SUSTAINED_OUTAGE_SECONDS = 60
# Per gauge: the colour of the lowest band, then a (lower bound, colour) pair for each higher band.
GAUGE_BANDS = {
    "fraud_model_recall": ("red", [(0.70, "yellow"), (0.80, "green")]),
    "fraud_false_positive_rate": ("green", [(0.10, "yellow"), (0.15, "red")]),
    "fraud_feature_psi_score": ("green", [(0.10, "yellow"), (0.20, "red")]),
    "fraud_drifted_features_count": ("green", [(3, "yellow"), (10, "red")]),
    "fraud_input_missing_rate": ("green", [(0.05, "yellow"), (0.15, "red")]),
}


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw scraped metric samples."""
    return read_table(spark, data_dir, "metric_samples")


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's reset-aware 5-minute increase and per-second rates over the last 1, 5 and 10 minutes."""
    counters = clean_samples(
        read_samples(spark, data_dir).where(col("metric").endswith("_total"))
    )
    minutes = (1, 5, 10)
    return with_counter_deltas(
        counters, **{f"increase_{n}m": TrailingSum("step", n * MINUTE) for n in minutes}
    ).select(
        *SERIES_KEYS,
        from_micros("t").alias("sampled_at"),
        "increase_5m",
        *[(col(f"increase_{n}m") / (60 * n)).alias(f"rate_{n}m") for n in minutes],
    )


def endpoint_traffic_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request rate and trailing 5-minute server error ratio per endpoint and minute, across instances."""
    per_minute = (
        with_counter_deltas(
            select_metric_samples(
                read_samples(spark, data_dir), "fraud_api_requests_total"
            )
        )
        .groupBy(
            label("endpoint").alias("endpoint"),
            ceil_to_interval(col("t"), MINUTE).alias("t"),
        )
        .agg(
            F.sum("step").alias("requests"),
            F.sum(when(is_server_error(), col("step"))).alias("errors"),
        )
    )
    sums = {
        f"{name}_5m": TrailingSum(name, 5 * MINUTE) for name in ("requests", "errors")
    }
    return (
        with_trailing_sums(per_minute, ["endpoint"], **sums)
        .select(
            "endpoint",
            from_micros("t").alias("minute_end"),
            (col("requests") / 60).alias("request_rate"),
            *sums,
        )
        .withColumn("error_ratio", try_divide("errors_5m", "requests_5m"))
        .withColumn("band", severity_band(col("error_ratio"), 0.01, 0.05))
    )


def prediction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly prediction count across all instances and the fraction flagged as fraud."""
    flagged_delta = when(label("prediction") == "fraud", col("step")).otherwise(0.0)
    return (
        with_counter_deltas(
            select_metric_samples(
                read_samples(spark, data_dir), "fraud_predictions_total"
            )
        )
        .groupBy(from_micros(floor_to_interval(col("t"), HOUR)).alias("hour_start"))
        .agg(
            F.sum("step").alias("n_predictions"),
            F.sum(flagged_delta).alias("n_flagged"),
        )
        .withColumn("flagged_share", try_divide("n_flagged", "n_predictions"))
    )


def _aggregate_by_namespace(samples: DataFrame, **gauges: str) -> DataFrame:
    """Sum CPU cores used and each gauge's per-container mean, by namespace and 5-minute window."""
    window_size = 5 * MINUTE
    group_keys = [
        "instance",
        "label_set",
        floor_to_interval(col("t"), window_size).alias("start"),
    ]
    cpu_usage = (
        with_counter_deltas(
            select_metric_samples(samples, "container_cpu_usage_seconds_total")
        )
        .groupBy(*group_keys)
        .agg((F.sum("step") / (window_size / SECOND)).alias("cpu_cores"))
    )
    means = [
        avg(when(col("metric") == gauge, col("reading"))).alias(name)
        for name, gauge in gauges.items()
    ]
    gauge_means = (
        select_metric_samples(samples, *gauges.values())
        .groupBy(*group_keys)
        .agg(*means)
    )
    return (
        cpu_usage.unionByName(gauge_means, allowMissingColumns=True)
        .groupBy(
            label("namespace").alias("namespace"),
            from_micros("start").alias("window_start"),
        )
        .agg(*[F.sum(name).alias(name) for name in ("cpu_cores", *gauges)])
    )


def namespace_resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total container CPU and memory usage per namespace and 5-minute window."""
    return _aggregate_by_namespace(
        read_samples(spark, data_dir), memory_bytes="container_memory_usage_bytes"
    )


def namespace_limit_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU and memory usage as fractions of container limits, per namespace and 5 minutes (null if no limit)."""
    totals = _aggregate_by_namespace(
        read_samples(spark, data_dir),
        memory_bytes="container_memory_usage_bytes",
        cpu_limit="container_spec_cpu_quota",
        memory_limit="container_spec_memory_limit_bytes",
    )
    shares = (
        "try_divide(cpu_cores, cpu_limit) as cpu_share",
        "try_divide(memory_bytes, memory_limit) as memory_share",
    )
    return totals.selectExpr(
        "namespace", "window_start", "cpu_limit", "memory_limit", *shares
    )


def bucket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency and probability percentiles per 5-minute window from cumulative histogram buckets."""
    buckets = clean_samples(
        read_samples(spark, data_dir).where(col("metric").endswith("_bucket"))
    )
    return bucket_percentiles(buckets, 5 * MINUTE, PERCENTILES).withColumn(
        "window_start", from_micros("window_start")
    )


def node_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU and memory utilisation per node and scrape, with severity bands."""
    samples = read_samples(spark, data_dir)
    idle = select_metric_samples(
        samples.where(label("mode") == "idle"), "node_cpu_seconds_total"
    )
    idle_ratio = try_divide("idle_seconds", col("elapsed") / SECOND)
    cpu_usage = (
        with_counter_deltas(
            idle,
            idle_seconds=TrailingSum("step", 2 * MINUTE),
            elapsed=TrailingSum("gap", 2 * MINUTE),
        )
        .groupBy("instance", "t")
        .agg((100 - 100 * avg(idle_ratio)).alias("cpu_pct"))
    )
    gauges = ("node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes")
    available_bytes, total_bytes = (
        F.max(when(col("metric") == gauge, col("reading"))) for gauge in gauges
    )
    memory_usage = (
        select_metric_samples(samples.where(col("label_set") == ""), *gauges)
        .groupBy("instance", "t")
        .agg((100 * (1 - try_divide(available_bytes, total_bytes))).alias("memory_pct"))
    )
    return cpu_usage.join(memory_usage, ["instance", "t"], "left").select(
        "instance",
        from_micros("t").alias("sampled_at"),
        "cpu_pct",
        "memory_pct",
        severity_band(F.round("cpu_pct", 6), 70, 90).alias("cpu_band"),
        severity_band(F.round("memory_pct", 6), 75, 90).alias("memory_band"),
    )


def target_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uptime and outage statistics for each scrape target."""
    target_keys = ["job", "instance", "label_set"]
    probes = clean_samples(
        read_samples(spark, data_dir).where(col("metric") == "up"), "job"
    )
    timeline = Timeline(target_keys)
    runs = timeline.with_run_start(
        timeline.slice(probes.withColumn("down", col("reading") == 0)), "since", "down"
    )
    # One row per outage, plus one row (null ``since``) for all samples where the target was up.
    run_stats = runs.groupBy(*target_keys, "since").agg(
        count("*").alias("n"), F.max("t").alias("last")
    )
    was_up = col("since").isNull()
    outage_seconds = (col("last") - col("since")) / SECOND
    return run_stats.groupBy(*target_keys).agg(
        F.sum("n").alias("n_samples"),
        (F.sum(when(was_up, col("n")).otherwise(0)) / F.sum("n")).alias("uptime_share"),
        count("since").alias("n_outages"),
        count_if(outage_seconds >= SUSTAINED_OUTAGE_SECONDS).alias("n_sustained"),
        F.max(outage_seconds).alias("longest_outage_seconds"),
        max_by(was_up, "last").alias("is_up"),
    )


def gauge_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model and drift gauge by hour, with the green, yellow or red band of its last reading."""
    colour = first_match(
        (col("metric") == gauge, band(col("reading"), *band_spec))
        for gauge, band_spec in GAUGE_BANDS.items()
    )
    return (
        select_metric_samples(read_samples(spark, data_dir), *GAUGE_BANDS)
        .groupBy(*SERIES_KEYS, floor_to_interval(col("t"), HOUR).alias("hour"))
        .agg(
            max_by("reading", "t").alias("reading"),
            avg("reading").alias("mean_reading"),
            count_if(colour == "red").alias("n_red"),
        )
        .select(
            *SERIES_KEYS,
            from_micros("hour").alias("hour_start"),
            col("reading").alias("last_reading"),
            "mean_reading",
            colour.alias("band"),
            "n_red",
        )
    )
