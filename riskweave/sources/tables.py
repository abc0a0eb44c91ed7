"""Batch readers for the input tables, and helpers to convert small datasets between DataFrames and Python objects."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskweave.functions.wide import typed_array
from riskweave.sources.schemas import FEED_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data from a path, applying the named feed's declared schema if it has one."""
    reader = (
        spark.read.schema(FEED_SCHEMAS[name]) if name in FEED_SCHEMAS else spark.read
    )
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return read_feed(spark, table_path(data_dir, name), name)


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled card transactions."""
    return read_table(spark, data_dir, "card_transactions")


def count_non_null_by_partition(
    spark: SparkSession, path: str, partition: str, columns: Sequence[str]
) -> dict[Any, int]:
    """Count non-null values across the given columns for each table partition, using only Parquet footer statistics."""
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    agg_expr = typed_array([f"count(`{name}`)" for name in columns], "bigint")
    return {
        key: sum(counts)
        for key, counts in session.read.parquet(path)
        .groupBy(partition)
        .agg(agg_expr)
        .collect()
    }


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores ahead of expensive per-row work, if it would use at most half of them.

    An input that already has enough partitions is returned unchanged, avoiding a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def collect_bounded(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect a small DataFrame, such as fitted parameters. Raise ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} rows of {df.columns}")
    return rows


def records_to_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of records, such as a report. Fields not in the schema are dropped."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )
