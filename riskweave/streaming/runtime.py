"""Shared runtime for streaming jobs: file sources, checkpoints, triggers and output tables."""

from __future__ import annotations

import re
import threading
import time
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskweave.session import temporary_settings
from riskweave.sources.batch_tables import (
    AppendTable,
    RangeIndexedTable,
    RetractableTable,
    UpsertTable,
)
from riskweave.sources.schemas import FEED_SCHEMAS
from riskweave.sources.storage import (
    new_shared_path,
    is_file,
    materialize,
    scratch_scope,
)

BatchHandler = Callable[[DataFrame, int], None]
Flow = tuple[DataFrame, BatchHandler]

# Interval between ``when_idle`` callbacks while a running job receives no data.
IDLE_SECONDS = 10


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and table location, trigger and rate limit for a streaming job.

    By default the job processes all available data and stops. Setting ``every`` to a trigger interval, such as
    ``"60 seconds"``, keeps it running. ``files_per_batch`` limits the micro-batch size; files are then processed in
    arrival order.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    every: str | None = None

    @classmethod
    def catch_up(cls, spark: SparkSession, output_dir: str | None) -> StreamRun:
        """Create a run that processes all unread files in one batch, so results do not depend on file order."""
        return cls(spark, output_dir or new_shared_path(spark, "stream"))

    def source(self, path: str, feed: str) -> DataFrame:
        """Read a Parquet directory (recursively) or a single file as a stream with the feed's declared schema."""
        reader = self.spark.readStream.schema(FEED_SCHEMAS[feed]).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
        return reader.parquet(
            re.sub(r"[^/]+$", r"{\g<0>}", path) if is_file(self.spark, path) else path
        )

    def append_table(self, name: str, schema: str) -> AppendTable:
        """Return an append-only table in the job's output directory."""
        return AppendTable(self.spark, f"{self.folder}/{name}", schema)

    def journal(self, name: str, schema: str, ranged_by: str) -> RangeIndexedTable:
        """Return an append-only table in the job's output directory, indexed for range scans on ``ranged_by``."""
        return RangeIndexedTable(self.spark, f"{self.folder}/{name}", schema, ranged_by)

    def upsert_table(self, name: str, schema: str, key: Sequence[str]) -> UpsertTable:
        """Return a keyed upsert table in the job's output directory."""
        return UpsertTable(self.spark, f"{self.folder}/{name}", schema, key)

    def retractable_table(
        self, name: str, schema: str, key: Sequence[str]
    ) -> RetractableTable:
        """Return a keyed table in the job's output directory that supports both upserts and retractions."""
        return RetractableTable(self.spark, f"{self.folder}/{name}", schema, key)

    def once(
        self,
        name: str,
        stream_df: DataFrame,
        key: Sequence[str],
        ranged_by: str,
        handler: BatchHandler,
    ) -> Flow:
        """Build a flow that deduplicates by ``key`` across batches and passes new rows, materialized, to ``handler``.

        Duplicates must share the same ``ranged_by`` value, so only the batch's range of the named journal is scanned.
        Unlike watermark-based deduplication, this detects arbitrarily late duplicates, and one row's event time cannot
        cause another row to be treated as late.
        """
        seen_table = self.journal(
            name, ", ".join(map(" ".join, stream_df.dtypes)), ranged_by
        )

        def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_range = seen_table.record(batch_df.distinct(), batch_id)
            new_df = seen_table.read_batch(batch_id)
            if batch_range and batch_id:
                new_df = materialize(
                    new_df.join(
                        seen_table.between(*batch_range, before=batch_id),
                        list(key),
                        "left_anti",
                    )
                )
            handler(new_df, batch_id)

        return stream_df, deduplicate_batch

    def process(
        self, when_idle: Callable[[float], None] | None = None, **flows: Flow
    ) -> None:
        """Run the named flows as concurrent streaming queries until all finish or one fails.

        Spark replays a batch after a failure, so handlers must be idempotent: they read their tables as of before the
        batch and write under its batch ID, which gives exactly-once semantics.

        While a running job waits for data, ``when_idle`` is called with the seconds elapsed since the last batch or
        callback. It never runs concurrently with a handler.
        """
        queries, locks = [], {name: threading.Lock() for name in flows}
        idle_since = time.monotonic()

        def process_batch(name: str, batch_df: DataFrame, batch_id: int) -> None:
            nonlocal idle_since
            # AQE is disabled in streaming sessions, but the handler's batch joins need it to handle skew.
            with temporary_settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                with locks[name], scratch_scope(self.spark):
                    flows[name][1](batch_df, batch_id)
                    idle_since = time.monotonic()

        def notify_if_idle() -> None:
            nonlocal idle_since
            with ExitStack() as stack:
                for lock in locks.values():
                    stack.enter_context(lock)
                elapsed = time.monotonic() - idle_since
                if elapsed >= IDLE_SECONDS and all(
                    query.status["message"].startswith("Waiting") for query in queries
                ):
                    idle_since += elapsed
                    with scratch_scope(self.spark):
                        when_idle(elapsed)

        try:
            for name, (stream_df, _) in flows.items():
                queries.append(
                    self._start(name, stream_df, partial(process_batch, name))
                )
            active_queries = list(queries)
            while active_queries := [
                query for query in active_queries if not query.awaitTermination(1)
            ]:
                if when_idle and self.every:
                    notify_if_idle()
        finally:
            for query in queries:
                query.stop()

    def _start(
        self, name: str, stream_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        return (
            stream_df.writeStream.foreachBatch(handler)
            .option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(
                **(
                    {"processingTime": self.every}
                    if self.every
                    else {"availableNow": True}
                )
            )
            .start()
        )
