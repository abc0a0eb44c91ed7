"""Validate and incrementally load transaction files delivered after the initial load."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, regexp_extract

from riskweave.operators.deliveries import (
    LOADED_SCHEMA,
    extract_file_headers,
    get_latest_transactions,
    evaluate_file_quality,
    find_schema_violations,
    parse_and_validate_lines,
)
from riskweave.operators.quality import DataRules
from riskweave.operators.ranks import with_row_index
from riskweave.sources.batch_tables import AppendTable, UpsertTable
from riskweave.sources.schemas import FEED_SCHEMAS, KEY_COLUMN
from riskweave.sources.storage import (
    exists,
    new_shared_path,
    materialize,
    scratch_scope,
    write_table,
)
from riskweave.sources.tables import read_feed, records_to_df, table_path

logger = logging.getLogger(__name__)


def read_numbered_lines(
    spark: SparkSession, paths: list[str], delivery_id: Column
) -> DataFrame:
    """Read text files as ``delivery_id``, ``line_no`` and ``line_text``. Large files are split across tasks."""
    lines_df = spark.read.text(paths).select(
        delivery_id.alias("delivery_id"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    numbered_df = with_row_index(
        lines_df, ["delivery_id"], ["block", "read_order"], "line_no"
    )
    return numbered_df.select("delivery_id", "line_no", "line_text")


def receive_files(spark: SparkSession, files_dir: str, lines_path: str) -> DataFrame:
    """Store delivered CSV files as raw, unvalidated lines. The last number in a file name is its delivery ID."""
    delivery_id = regexp_extract("_metadata.file_name", r"(\d+)\D*$", 1).cast("bigint")
    return write_table(read_numbered_lines(spark, [files_dir], delivery_id), lines_path)


def _read_lines(spark: SparkSession, lines_path: str) -> DataFrame:
    if not exists(spark, lines_path):
        logger.warning(
            "Nothing was delivered at %s, so there is nothing to check", lines_path
        )
        return records_to_df(spark, [], FEED_SCHEMAS["csv_lines"])
    return read_feed(spark, lines_path, "csv_lines")


def check_schema(
    spark: SparkSession, lines_path: str, schema_path: str | None = None
) -> DataFrame:
    """Return the schema violations of each delivered file. A missing input passes with a warning."""
    return find_schema_violations(
        _read_lines(spark, lines_path), DataRules.load(spark, schema_path)
    )


def check_quality(
    spark: SparkSession, lines_path: str, schema_path: str | None = None
) -> DataFrame:
    """Check each delivered file's fraud rate, amounts and missing values. A missing input passes with a warning."""
    return evaluate_file_quality(
        _read_lines(spark, lines_path), DataRules.load(spark, schema_path)
    )


class DeliveryStore:
    """Tables for loaded transactions, quarantined lines and the ledger of processed deliveries."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.transactions = UpsertTable(
            spark, f"{store_dir}/transactions", LOADED_SCHEMA, [KEY_COLUMN]
        )
        self.quarantine = AppendTable(
            spark,
            f"{store_dir}/quarantine",
            f"{FEED_SCHEMAS['csv_lines']}, reason string",
        )
        self.ledger = AppendTable(spark, f"{store_dir}/ledger", "delivery_id bigint")

    def load(self, lines_df: DataFrame, rules: DataRules) -> None:
        """Load the deliveries that are not yet recorded in the ledger.

        The ledger assigns batch IDs and is written last, so retrying an interrupted load overwrites its partial output.
        An existing row is only replaced by a newer delivery, so files may be loaded in any order.
        """
        batch_id = self.ledger.next_batch_id()
        with scratch_scope(lines_df.sparkSession):
            new_headers_df = materialize(
                extract_file_headers(lines_df).join(
                    self.ledger.read(), "delivery_id", "left_anti"
                )
            )
            validated_df = materialize(
                parse_and_validate_lines(lines_df, new_headers_df, rules)
            )
            accepted_df = validated_df.where("reason is null and line_no != 0").select(
                *self.transactions.columns
            )
            existing_df = self.transactions.lookup(accepted_df, before=batch_id)
            self.transactions.write(
                get_latest_transactions(accepted_df.unionByName(existing_df)), batch_id
            )
            self.quarantine.write(
                validated_df.where(col("reason").isNotNull()), batch_id
            )
            self.ledger.write(new_headers_df, batch_id)


def load_deliveries(
    spark: SparkSession, lines_path: str, store_dir: str, schema_path: str | None = None
) -> DataFrame:
    """Upsert the valid lines of new deliveries into the transactions table and quarantine the invalid ones."""
    store = DeliveryStore(spark, store_dir)
    store.load(
        read_feed(spark, lines_path, "csv_lines"), DataRules.load(spark, schema_path)
    )
    return store.transactions.read()


def schema_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's violations of required columns, numeric types, value ranges and null limits."""
    return check_schema(spark, table_path(data_dir, "csv_lines"))


def delivery_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's fraud rate, non-positive amounts and missing rate, separating errors from warnings."""
    return check_quality(spark, table_path(data_dir, "csv_lines"))


def load_csv_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all deliveries and return the typed transactions table, keeping the latest record for each key."""
    return load_deliveries(
        spark,
        table_path(data_dir, "csv_lines"),
        output_dir or new_shared_path(spark, "deliveries"),
    )
