"""Hourly drift of live inputs against fixed reference bins, so that PSI values are comparable over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    when,
)

from riskweave.functions.clock import HOUR
from riskweave.functions.labels import name_at_index
from riskweave.functions.numbers import bin_index, finite_or_null, total
from riskweave.operators.cells import unpivot_numeric
from riskweave.operators.drift import (
    ALERT_LIMIT,
    BINS,
    MIN_LIVE_ROWS,
    MIN_LIVE_VALUES,
    bin_range,
    psi_term,
)
from riskweave.operators.histograms import histograms
from riskweave.sources.schemas import NUMERIC_REQUEST_FIELDS
from riskweave.sources.storage import exists, materialize, write_table
from riskweave.sources.tables import collect_bounded, table_path
from riskweave.streaming.predictions import (
    process_on_time_predictions,
    tumbling_window_start,
)
from riskweave.streaming.runtime import StreamRun

_HOUR_SCHEMA = (
    "model_id bigint, hour_start timestamp_ntz, feature_no int, n_predictions bigint"
)
_DRIFT_SCHEMA = "model_id bigint, hour_start timestamp_ntz, feature string, n_values bigint, psi_frozen double, drifted boolean"


def get_or_create_reference_bins(
    spark: SparkSession, reference_path: str, bins_path: str
) -> DataFrame:
    """Return ten bins per feature with their reference counts, computed on the first call and reused afterwards."""
    if exists(spark, f"{bins_path}/_SUCCESS"):
        return spark.read.parquet(bins_path)
    cells = unpivot_numeric(spark.read.parquet(reference_path), NUMERIC_REQUEST_FIELDS)
    ranges = materialize(
        cells.groupBy("column_no").agg(*bin_range(), count("*").alias("total"))
    )
    bins = histograms(cells, ranges, ["column_no"], BINS, n=count("*"))
    return write_table(
        bins.withColumn("feature", name_at_index(NUMERIC_REQUEST_FIELDS, "column_no")),
        bins_path,
    )


def track_frozen_drift(
    run: StreamRun, predictions_path: str, reference_path: str
) -> DataFrame:
    """Upsert the PSI of every model, hour and feature that has enough data. Outliers are clamped to the edge bins."""
    drift_table = run.upsert_table(
        "hourly_drift", _DRIFT_SCHEMA, ["model_id", "hour_start", "feature"]
    )
    reference_bins = get_or_create_reference_bins(
        run.spark, reference_path, f"{run.folder}/reference_bins"
    )
    bins = sorted(
        collect_bounded(reference_bins, BINS * len(NUMERIC_REQUEST_FIELDS)),
        key=lambda b: (b.column_no, b.bin_no),
    )
    if not bins:
        return drift_table.read()
    features = bins[::BINS]
    feature_no = col("feature_no")
    low, width, n_reference = (
        get(lit([f[name] for f in features]), feature_no)
        for name in ("low", "width", "total")
    )

    bin_columns = [f"bin_{bin_no}" for bin_no in range(BINS)]
    keys = ["model_id", "hour_start", "feature_no"]
    counts_table = run.upsert_table(
        "hourly_bins",
        _HOUR_SCHEMA + "".join(f", {name} bigint" for name in bin_columns),
        keys,
    )
    expected = lit([b.n for b in bins])
    n_values = col("n_values")
    psi_terms = [
        psi_term(get(expected, feature_no * BINS + i), n_reference, col(name), n_values)
        for i, name in enumerate(bin_columns)
    ]

    def process_batch(predictions: DataFrame, batch_id: int) -> None:
        bin_aggs = [
            count_if(col("bin_no") == bin_no).alias(name)
            for bin_no, name in enumerate(bin_columns)
        ]
        batch_counts = (
            predictions.withColumn("hour_start", tumbling_window_start(HOUR))
            .select(
                "model_id",
                "hour_start",
                posexplode("values").alias("feature_no", "value"),
            )
            .withColumn(
                "bin_no",
                when(
                    col("value").isNotNull(), bin_index(col("value"), low, width, BINS)
                ),
            )
            .groupBy(*keys)
            .agg(count("*").alias("n_predictions"), *bin_aggs)
        )
        drift = (
            counts_table.accumulate(batch_counts, batch_id)
            .withColumn("n_values", total([col(name) for name in bin_columns]))
            .where(
                (col("n_predictions") >= MIN_LIVE_ROWS) & (n_values > MIN_LIVE_VALUES)
            )
            .withColumns(
                {
                    "feature": name_at_index([f.feature for f in features], feature_no),
                    "psi_frozen": total(psi_terms),
                }
            )
        )
        drift_table.write(
            drift.withColumn("drifted", col("psi_frozen") > ALERT_LIMIT), batch_id
        )

    values = array(*[finite_or_null(f.feature) for f in features]).alias("values")
    process_on_time_predictions(
        run, predictions_path, process_batch, "model_id", values
    )
    return drift_table.read()


def stream_drift_frozen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the prediction log in ``data_dir`` and return each model's hourly drift from the reference data."""
    predictions_path = table_path(data_dir, "prediction_log")
    reference_path = table_path(data_dir, "card_transactions")
    return track_frozen_drift(
        StreamRun.catch_up(spark, output_dir), predictions_path, reference_path
    )
