"""Incremental Parquet tables with idempotent batch writes.

Each batch is written to its own ``batch_id=N`` partition, which is committed only once Spark writes its ``_SUCCESS``
marker. A job that fails midway therefore exposes no partial data, and its retry overwrites the same partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, max_by, struct
from pyspark.sql.types import StructType

from riskweave.sources.storage import (
    reserve_output_path,
    exists,
    glob_paths,
    materialize,
    write_text,
)
from riskweave.sources.tables import records_to_df

BATCH_ID_COLUMN = "batch_id"


class AppendTable:
    """An append-only table. The writer caches committed batch IDs and relists them only if a later job takes over."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._fields = StructType.fromDDL(schema).fields
        self._complete: set[int] | None = None
        self.columns = [field.name for field in self._fields]

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those less than ``before``."""
        if self._complete and exists(self.spark, self._marker(max(self._complete) + 1)):
            self._complete = None
        committed_ids = self._complete
        if committed_ids is None:
            markers = glob_paths(self.spark, self._marker("*"))
            committed_ids = [
                int(marker.split("/")[-2].split("=")[1]) for marker in markers
            ]
        return sorted(
            batch_id
            for batch_id in committed_ids
            if before is None or batch_id < before
        )

    def next_batch_id(self) -> int:
        """Return the next batch ID for a non-streaming job."""
        return max(self.batch_ids(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, overwriting any previous attempt."""
        if self._complete is None:
            reserve_output_path(self.spark, self.path)
            self._complete = set(self.batch_ids())
        self._complete.discard(batch_id)
        self._conform(df).write.parquet(
            f"{self.path}/{BATCH_ID_COLUMN}={batch_id}", mode="overwrite"
        )
        self._complete.add(batch_id)

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` column."""
        schema = f"{self._schema}, {BATCH_ID_COLUMN} bigint"
        partition_paths = [
            f"{self.path}/{BATCH_ID_COLUMN}={batch_id}" for batch_id in batch_ids
        ]
        if not partition_paths:
            return records_to_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one batch."""
        return self.read_batches([batch_id]).drop(BATCH_ID_COLUMN)

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, for tables where every batch is a full snapshot."""
        return self.read_batches(self.batch_ids(before)[-1:]).drop(BATCH_ID_COLUMN)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before a given batch, which is what a retry of that batch must see."""
        return self.read_batches(self.batch_ids(before)).drop(BATCH_ID_COLUMN)

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append only rows whose key is not already in the table, so reruns are idempotent."""
        self.write(
            df.join(self.read().select(*key), list(key), "left_anti"),
            self.next_batch_id(),
        )

    def _marker(self, batch_id: int | str) -> str:
        return f"{self.path}/{BATCH_ID_COLUMN}={batch_id}/_SUCCESS"

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *[
                f"cast({f.name} as {f.dataType.simpleString()}) as {f.name}"
                for f in self._fields
            ]
        )


class RangeIndexedTable(AppendTable):
    """An append-only table indexed for range queries on one integer column, such as an epoch timestamp.

    Each batch's min and max are encoded in an index file name, so a read scans only the batches that overlap the
    requested range, however large the table grows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, ranged_by: str):
        super().__init__(spark, path, schema)
        self._ranged_by = ranged_by
        self._recorded: set[tuple[int, ...]] | None = None

    def record(self, df: DataFrame, batch_id: int) -> tuple[int, int] | None:
        """Write and index one batch. Return the range column's (min, max), or None if the batch is empty."""
        self.write(df, batch_id)
        low, high = (
            self.read_batch(batch_id)
            .agg(F.min(self._ranged_by), F.max(self._ranged_by))
            .first()
        )
        if low is None:
            return None
        write_text(self.spark, f"{self.path}/_ranges/{batch_id}_{low}_{high}", "")
        self._recorded = self._ranges() | {(batch_id, low, high)}
        return low, high

    def between(self, low: int, high: int, before: int) -> DataFrame:
        """Read rows within the inclusive bounds, with their ``batch_id``, from indexed batches prior to ``before``."""
        overlapping_ids = {
            n
            for n, start, end in self._ranges()
            if n < before and start <= high and end >= low
        }
        return self.read_batches(overlapping_ids).where(
            col(self._ranged_by).between(low, high)
        )

    def _ranges(self) -> set[tuple[int, ...]]:
        if self._recorded is not None:
            return self._recorded
        file_names = [
            path.rsplit("/", 1)[1]
            for path in glob_paths(self.spark, f"{self.path}/_ranges/*")
        ]
        return {tuple(map(int, name.split("_"))) for name in file_names}


class UpsertTable(AppendTable):
    """A merge-on-read table with one current row per key, taken from the latest batch that wrote the key.

    A batch stores only changed rows, so upsert cost scales with batch size rather than table size. Compaction is
    tiered: every ``merge_every`` batches are merged into a run sorted by key, every ``merge_every`` runs into a larger
    run, and so on. Readers therefore open few directories and can use Parquet statistics to skip unrelated keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        merge_every: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._runs = AppendTable(spark, f"{path}_merged", schema)
        self._merge_every = merge_every

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one batch. Keys must be unique within the batch."""
        super().write(df, batch_id)
        if (start := self._run_start(batch_id)) < batch_id:
            versions = self._versions(batch_id, since=start).unionByName(
                self.read_batches([batch_id])
            )
            compacted = self._latest(
                versions.repartitionByRange(*self.key), before=batch_id + 1
            )
            self._runs.write(compacted.sortWithinPartitions(*self.key), batch_id)

    def read(
        self, before: int | None = None, where_key: Column | None = None
    ) -> DataFrame:
        """Read the latest row per key. ``where_key`` is a predicate on key columns that is pushed down to the scan."""
        versions = self._versions(before)
        return self._latest(
            versions if where_key is None else versions.where(where_key), before
        )

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the latest rows for the given keys, pushing their range down to the scan. Matching is null-safe."""
        versions = self._versions(before)
        if self.batch_ids(before):
            lookup_keys = (
                keys_df.select(*self.key)
                .distinct()
                .select(struct(*self.key).alias("wanted_key"))
            )
            versions = versions.where(self._within_range_of(keys_df))
            versions = versions.join(
                lookup_keys, struct(*self.key) == col("wanted_key"), "left_semi"
            )
        return self._latest(versions, before)

    def accumulate(
        self, df: DataFrame, batch_id: int, greatest: Sequence[str] = ()
    ) -> DataFrame:
        """Add values to the stored totals by key (max for ``greatest`` columns) and return the upserted rows."""
        value_columns = [name for name in self.columns if name not in self.key]
        agg_exprs = [
            (F.max if name in greatest else F.sum)(name).alias(name)
            for name in value_columns
        ]
        updates = self._conform(df).groupBy(*self.key).agg(*agg_exprs)
        if self.batch_ids(batch_id):
            updates = materialize(updates)
            updates = (
                updates.unionByName(self.lookup(updates, batch_id))
                .groupBy(*self.key)
                .agg(*agg_exprs)
            )
        self.write(updates, batch_id)
        return self.read_batch(batch_id)

    def upsert_changed(self, df: DataFrame) -> None:
        """Upsert only new or changed rows, so a rerun writes no rows."""
        self.write(self._conform(df).subtract(self.read()), self.next_batch_id())

    def _within_range_of(self, keys_df: DataFrame) -> Column:
        # Collect the bounds as strings to avoid time zone conversion of timestamps.
        ranges = keys_df.agg(
            *[
                array(F.min(name), F.max(name)).cast("array<string>")
                for name in self.key
            ]
        ).first()
        predicate = lit(True)
        for name, bounds in zip(self.key, ranges):
            low, high = (
                lit(bound).cast(keys_df.schema[name].dataType) for bound in bounds
            )
            predicate &= col(name).between(low, high) | col(name).isNull()
        return predicate

    def _run_start(self, batch_id: int) -> int:
        """Return the first batch ID of the longest compaction run that ends at ``batch_id``."""
        run_length = 1
        while (batch_id + 1) % (run_length * self._merge_every) == 0:
            run_length *= self._merge_every
        return batch_id + 1 - run_length

    def _versions(self, before: int | None, since: int = 0) -> DataFrame:
        compacted_ids = set(self._runs.batch_ids(before))
        run_ids = []
        delta_ids = []
        for batch_id in reversed(self.batch_ids(before)):
            if batch_id >= since and not (
                run_ids and batch_id >= self._run_start(run_ids[-1])
            ):
                (run_ids if batch_id in compacted_ids else delta_ids).append(batch_id)
        deltas = self.read_batches(delta_ids)
        return (
            deltas.unionByName(self._runs.read_batches(run_ids)) if run_ids else deltas
        )

    def _latest(self, versions: DataFrame, before: int | None) -> DataFrame:
        if len(self.batch_ids(before)) > 1:
            values = struct(*[name for name in self.columns if name not in self.key])
            versions = (
                versions.groupBy(*self.key)
                .agg(max_by(values, BATCH_ID_COLUMN).alias("row"))
                .select(*self.key, "row.*")
            )
        return versions.select(*self.columns)


class RetractableTable(UpsertTable):
    """An upsert table with soft deletes: a row with ``retracted`` set to true is a tombstone for its key."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, f"{schema}, retracted boolean", key)

    def read(
        self, before: int | None = None, where_key: Column | None = None
    ) -> DataFrame:
        """Read the latest row per key, excluding retracted keys."""
        return super().read(before, where_key).where("not retracted").drop("retracted")
