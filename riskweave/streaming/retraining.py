"""Streaming evaluation of the retraining policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.clock import to_micros
from riskweave.operators.policies import HYBRID, RETRAIN_LOG_SCHEMA, retrains
from riskweave.sources.storage import materialize
from riskweave.sources.tables import table_path
from riskweave.streaming.runtime import StreamRun

_CLOCK_SCHEMA = "model_id bigint, clock double, last_retrain double, retrain_no bigint"


def apply_retrain_policy(run: StreamRun, checks_path: str) -> DataFrame:
    """Apply the policy to each incoming health check, persisting per-model cooldown and schedule across batches."""
    log_table = run.append_table("retrain_log", RETRAIN_LOG_SCHEMA)
    state_table = run.upsert_table("model_clocks", _CLOCK_SCHEMA, ["model_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checks_df = batch_df.withColumn("t", to_micros("reported_at"))
        retrains_df = materialize(
            retrains(
                checks_df,
                [HYBRID],
                time="t",
                resume_from=state_table.read(batch_id),
                by_deadline=True,
            )
        )
        log_table.write(retrains_df, batch_id)
        state_table.write(
            retrains_df.groupBy("model_id").agg(
                *[F.max(c).alias(c) for c in state_table.columns[1:]]
            ),
            batch_id,
        )

    run.process(retraining=(run.source(checks_path, "monitor_events"), process_batch))
    return log_table.read()


def stream_retrain_policy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the health checks in ``data_dir`` and return each triggered retrain with its cause."""
    log_df = apply_retrain_policy(
        StreamRun.catch_up(spark, output_dir), table_path(data_dir, "monitor_events")
    )
    return log_df.select("event_id", "model_id", "days_elapsed", "cause", "retrain_no")
