"""Parse and validate delivered transaction files, stored as ``delivery_id``, ``line_no`` and ``line_text`` rows.

Line 0 is a file's header. Each header is joined to its file's lines, so a large file can be parsed in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    max_by,
    nullif,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
)

from riskweave.functions.labels import first_match, name_at_index
from riskweave.functions.numbers import parse_decimal, parse_integer, stripped
from riskweave.functions.wide import array_literal
from riskweave.operators.quality import DataRules, column_summary
from riskweave.sources.schemas import (
    AMOUNT_COLUMN,
    CARD_COLUMN,
    KEY_COLUMN,
    LABEL_COLUMN,
    TIME_COLUMN,
)
from riskweave.sources.storage import materialize

LOADED_SCHEMA = (
    "transaction_id bigint, delivery_id bigint, line_no bigint, is_fraud int, transaction_dt bigint, "
    "transaction_amt double, product_cd string, card1 bigint, p_emaildomain string"
)
_NULL_VALUES = ("", "NaN")
# Candidate types for schema inference, from narrowest to widest.
_TYPE_WIDENING_ORDER = ("bigint", "double", "string")
_CELL_COUNT_COLUMNS = ("n_values", "n_missing", "n_text")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each delivery's column ``names``, empty if it has no header. Materialized so joins have size stats."""
    headers = lines.where(col("line_no") == 0).select(
        "delivery_id", split("line_text", ",").alias("names")
    )
    deliveries = (
        lines.select("delivery_id").distinct().join(headers, "delivery_id", "left")
    )
    return materialize(deliveries.withColumn("names", coalesce("names", array())))


def _parse_records(
    lines: DataFrame,
    headers: DataFrame,
    columns: Sequence[str],
    required: Sequence[str] = (),
) -> DataFrame:
    """Split lines into ``fields``, extract ``columns`` as strings, and add ``fits_header`` and ``has_required``."""
    layouts = headers.select(
        "delivery_id",
        size("names").alias("width"),
        array(
            *[array_position("names", name).cast("int") - 1 for name in columns]
        ).alias("places"),
        (size(array_except(array_literal(required, "string"), "names")) == 0).alias(
            "has_required"
        ),
    )

    def get_field(index: int) -> Column:
        value = get("fields", col("places")[index])
        return when(~value.isin(*_NULL_VALUES), value)

    return (
        lines.join(layouts, "delivery_id")
        .withColumn("fields", split("line_text", ","))
        .withColumn("fits_header", size("fields") == col("width"))
        .withColumns({name: get_field(index) for index, name in enumerate(columns)})
    )


def find_schema_violations(lines: DataFrame, rules: DataRules) -> DataFrame:
    """Return one row per file and violated rule, ignoring lines whose field count differs from the header's."""
    headers = extract_file_headers(lines)
    summaries = (
        _parse_records(lines, headers, rules.columns)
        .where("line_no != 0 and fits_header")
        .groupBy("delivery_id")
        .agg(
            count("*"),
            *[
                column_summary(col(c), parse_decimal(col(c))).alias(c)
                for c in rules.columns
            ],
        )
    )
    return rules.violations(
        headers.join(summaries, "delivery_id", "left"), ["delivery_id"]
    )


def evaluate_file_quality(lines: DataFrame, rules: DataRules) -> DataFrame:
    """Return each file's fraud rate, non-positive amount count and null rate, with any resulting quality errors."""
    n_null = size(F.filter("fields", lambda field: field.isin(*_NULL_VALUES)))
    headers = extract_file_headers(lines)
    metrics = (
        _parse_records(lines, headers, [LABEL_COLUMN, AMOUNT_COLUMN])
        .where("line_no != 0 and fits_header")
        .groupBy("delivery_id")
        .agg(
            count("*").alias("n_rows"),
            avg(parse_decimal(col(LABEL_COLUMN))).alias("fraud_rate"),
            count_if(parse_decimal(col(AMOUNT_COLUMN)) <= 0).alias("n_bad_amounts"),
            (F.sum(n_null) / F.sum("width")).alias("missing_share"),
        )
    )
    deliveries = headers.select("delivery_id").join(metrics, "delivery_id", "left")
    return rules.with_verdict(deliveries.fillna(0, ["n_rows", "n_bad_amounts"]))


def parse_and_validate_lines(
    lines: DataFrame, headers: DataFrame, rules: DataRules
) -> DataFrame:
    """Parse the lines of the files in ``headers`` into typed columns and add a rejection ``reason``, null if valid.

    A header line is rejected only when its whole file is.
    """
    parsed = {
        name: parse_integer(col(name))
        for name in (KEY_COLUMN, LABEL_COLUMN, TIME_COLUMN, CARD_COLUMN)
    }
    parsed[AMOUNT_COLUMN] = parse_decimal(col(AMOUNT_COLUMN))
    min_amount, max_amount = rules.ranges.get(
        AMOUNT_COLUMN, (float("-inf"), float("inf"))
    )
    checks = {
        "field_count": col("fits_header"),
        "bad_key": parsed[KEY_COLUMN].isNotNull(),
        "bad_time": parsed[TIME_COLUMN].isNotNull(),
        "bad_label": parsed[LABEL_COLUMN].isin(0, 1),
        "bad_amount": col(AMOUNT_COLUMN).isNull()
        | parsed[AMOUNT_COLUMN].between(min_amount, max_amount),
        "bad_card": col(CARD_COLUMN).isNull() | parsed[CARD_COLUMN].isNotNull(),
    }
    first_failed_check = first_match(
        (~check.eqNullSafe(True), name) for name, check in checks.items()
    )
    reason = when(~col("has_required"), "missing_column").when(
        col("line_no") != 0, first_failed_check
    )
    string_cols = ["product_cd", "p_emaildomain"]
    return _parse_records(
        lines, headers, [*parsed, *string_cols], rules.required
    ).select(
        *lines.columns,
        reason.alias("reason"),
        *[value.alias(name) for name, value in parsed.items()],
        *string_cols,
    )


def get_latest_transactions(valid_df: DataFrame) -> DataFrame:
    """Deduplicate by transaction key, keeping the last line of the latest delivery."""
    value_cols = [name for name in valid_df.columns if name != KEY_COLUMN]
    latest_record = max_by(struct(*value_cols), struct("delivery_id", "line_no"))
    return (
        valid_df.groupBy(KEY_COLUMN)
        .agg(latest_record.alias("row"))
        .select(KEY_COLUMN, "row.*")
    )


def parse_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Split non-header lines into ``fields`` and add ``fits_header``, whether the field count matches the header."""
    return _parse_records(lines.where("line_no != 0"), headers, []).select(
        *lines.columns, "fields", "fits_header"
    )


def infer_types(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Return value counts, the narrowest fitting ``file_type`` and the feed-wide ``feed_type`` per file and column."""
    text = when(~col("field").isin(*_NULL_VALUES), stripped(col("field")))
    candidates = parse_integer(text), parse_decimal(text), text
    type_index = first_match(
        (candidate.isNotNull(), index) for index, candidate in enumerate(candidates)
    )
    counts = (
        records.select("delivery_id", posexplode("fields").alias("place", "field"))
        .select(
            "delivery_id",
            (col("place") + 1).alias("column_no"),
            type_index.alias("width"),
        )
        .groupBy("delivery_id", "column_no")
        .agg(
            count("width").alias("n_values"),
            count_if(col("width").isNull()).alias("n_missing"),
            count_if(col("width") == 2).alias("n_text"),
            F.max("width").alias("width"),
        )
    )
    header_columns = headers.withColumn("column_name", explode(array_distinct("names")))
    column_stats = materialize(
        header_columns.selectExpr(
            "delivery_id",
            "column_name",
            "int(array_position(names, column_name)) as column_no",
        )
        .join(counts, ["delivery_id", "column_no"], "left")
        .fillna(0, list(_CELL_COUNT_COLUMNS))
    )
    feed_type = name_at_index(
        _TYPE_WIDENING_ORDER, coalesce(F.max("width"), lit(1))
    ).alias("feed_type")
    column_types = column_stats.join(
        column_stats.groupBy("column_name").agg(feed_type), "column_name"
    )
    file_type = name_at_index(_TYPE_WIDENING_ORDER, "width").alias("file_type")
    return column_types.select(
        "delivery_id",
        "column_name",
        "column_no",
        *_CELL_COUNT_COLUMNS,
        file_type,
        "feed_type",
    )


def cast_to_feed_schema(
    records: DataFrame, headers: DataFrame, types: Mapping[str, str]
) -> DataFrame:
    """Return a typed column per entry of ``types`` (null if a file lacks it), then ``delivery_id`` and ``line_no``."""
    field_indices = transform(
        array_literal(types, "string"),
        lambda name: array_position("names", name).cast("int") - 1,
    )
    aligned = records.join(
        headers.select("delivery_id", field_indices.alias("places")), "delivery_id"
    )
    values = transform(
        "places",
        lambda index: nullif(nullif(get("fields", index), lit("")), lit("NaN")),
    )
    df = aligned.select("delivery_id", "line_no", explode(array(values)).alias("cells"))
    df = df.withColumn("bare", transform("cells", stripped))
    cast_exprs = [
        f"cells[{i}]" if dtype == "string" else f"{dtype}(bare[{i}])"
        for i, dtype in enumerate(types.values())
    ]
    return df.selectExpr(*cast_exprs, "delivery_id", "line_no")
