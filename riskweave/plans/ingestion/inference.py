"""Load CSV files with schema inference."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from riskweave.operators.deliveries import (
    parse_data_lines,
    extract_file_headers,
    cast_to_feed_schema,
    infer_types,
)
from riskweave.plans.ingestion.deliveries import read_numbered_lines
from riskweave.sources.storage import (
    new_shared_path,
    materialize,
    write_json,
    write_table,
)
from riskweave.sources.tables import collect_bounded, read_table

MAX_COLUMNS = 10_000


def _deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Append underscores to empty or duplicate names until they are unique, ignoring case as Spark does."""
    seen = {}
    for name in names:
        while not name or name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())


def load_with_inferred_schema(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Write delivered lines to one ``table`` whose types fit all values, plus ``schema.json`` and a ``quarantine``."""
    headers_df = extract_file_headers(lines_df)
    records_df = parse_data_lines(lines_df, headers_df)
    valid_df = records_df.where("fits_header")
    write_table(
        records_df.where("not fits_header").select(*lines_df.columns),
        f"{output_dir}/quarantine",
    )
    inferred_types_df = materialize(infer_types(valid_df, headers_df))

    feed_columns_df = inferred_types_df.groupBy("column_name", "feed_type").agg(
        F.min("column_no").alias("place")
    )
    feed_columns = collect_bounded(
        feed_columns_df.select("place", "column_name", "feed_type"), MAX_COLUMNS
    )
    dtypes = {name: dtype for _, name, dtype in sorted(feed_columns)}
    output_cols = _deduplicate_column_names([*dtypes, "_delivery_id", "_line_no"])
    write_table(
        cast_to_feed_schema(valid_df, headers_df, dtypes).toDF(*output_cols),
        f"{output_dir}/table",
    )
    schema = {
        "columns": [
            {"name": name, "type": dtypes[name], "stored_as": alias}
            for name, alias in zip(dtypes, output_cols)
        ],
        "numeric_columns": [
            name for name, dtype in dtypes.items() if dtype != "string"
        ],
        "text_columns": [name for name, dtype in dtypes.items() if dtype == "string"],
    }
    write_json(lines_df.sparkSession, f"{output_dir}/schema.json", schema)
    return inferred_types_df


def infer_feed(
    spark: SparkSession, files_dir: str, output_dir: str, file_names: str = "*"
) -> DataFrame:
    """Load the CSV files matching ``file_names`` (comma-separated names or globs) and infer their schema.

    A file's ``delivery_id`` is a hash of its name.
    """
    paths = [f"{files_dir}/{name}" for name in file_names.split(",")]
    return load_with_inferred_schema(
        materialize(read_numbered_lines(spark, paths, xxhash64("_metadata.file_name"))),
        output_dir,
    )


def ingest_inferred_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each delivered file's inferred column types, and write the merged table using those types."""
    return load_with_inferred_schema(
        read_table(spark, data_dir, "csv_lines"),
        output_dir or new_shared_path(spark, "inferred-feed"),
    )
