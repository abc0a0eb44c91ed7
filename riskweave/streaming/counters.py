"""Per-minute running totals that remain correct with late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskweave.sources.storage import materialize
from riskweave.streaming.runtime import StreamRun


class RunningCounters:
    """Maintains each counter's count ``n`` and ``running_total`` per ``minute`` in the ``minutes`` table."""

    def __init__(self, run: StreamRun, name: str, **key_types: str):
        key_schema = ", ".join(map(" ".join, key_types.items()))
        self._counter = list(key_types)
        self._totals = run.upsert_table(
            f"{name}_totals", f"{key_schema}, total bigint", self._counter
        )
        self.minutes = run.upsert_table(
            name,
            f"{key_schema}, minute timestamp_ntz, n bigint, running_total bigint",
            [*key_types, "minute"],
        )

    def add(self, counts: DataFrame, batch_id: int) -> DataFrame:
        """Add ``counts``, which has one ``n`` per counter and minute, and return the rows that changed.

        A late count increases every later total, so all minutes from the earliest change on are recomputed. Their
        starting offset is the stored total minus their stored counts, so older minutes are never read.
        """
        increments = materialize(counts.withColumnRenamed("n", "added"))
        min_minute = lit(
            increments.agg(F.min("minute").cast("string")).first()[0]
        ).cast("timestamp_ntz")
        stored = self.minutes.read(batch_id, col("minute") >= min_minute).toDF(
            *self.minutes.key, "stored", "stored_total"
        )
        counter_window = Window.partitionBy(*self._counter)
        offset = col("total") - F.sum("stored").over(counter_window)
        recomputed = (
            increments.join(stored, self.minutes.key, "full")
            .join(self._totals.read(batch_id), self._counter, "left")
            .fillna(0, ["added", "stored", "total"])
            .withColumn("n", col("stored") + col("added"))
            .withColumn(
                "running_total",
                offset + F.sum("n").over(counter_window.orderBy("minute")),
            )
        )
        self.minutes.write(
            recomputed.where("not running_total <=> stored_total"), batch_id
        )
        changed = self.minutes.read_batch(batch_id)
        self._totals.write(
            changed.groupBy(*self._counter).agg(F.max("running_total").alias("total")),
            batch_id,
        )
        return changed
