"""Validate scoring requests and explode them into items. Batch and streaming jobs share these expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    map_filter,
    posexplode,
    size,
    transform,
    when,
)

from riskweave.functions.documents import (
    parse_json_number,
    parse_json_object,
    last_members,
)
from riskweave.functions.labels import first_match
from riskweave.sources.schemas import (
    AMOUNT_COLUMN,
    KEY_COLUMN,
    NUMERIC_REQUEST_FIELDS,
    REQUEST_FIELDS,
    TIME_COLUMN,
)

SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict/batch"
MAX_AMOUNT = 1_000_000

QUARANTINE_SCHEMA = "request_id bigint, received_at timestamp_ntz, endpoint string, reject_reason string, body string"

_ITEM_FIELDS = {KEY_COLUMN: "string", TIME_COLUMN: "bigint", **REQUEST_FIELDS}


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Add ``items``, an array of field-to-string maps, and ``reject_reason``. Only rejected requests keep their body."""
    body, items = col("body"), col("items")
    batch_items = parse_json_object(body, "transactions: array<map<string, string>>")[
        "transactions"
    ]
    raw_items = when(col("endpoint") == BATCH_ENDPOINT, batch_items).otherwise(
        array(parse_json_object(body))
    )
    parsed_items = transform(raw_items, last_members)

    def has_bad_type(item: Column) -> Column:
        raw_values = array(
            *[item[name] for name in (*NUMERIC_REQUEST_FIELDS, TIME_COLUMN)]
        )
        return exists(
            raw_values,
            lambda value: value.isNotNull() & parse_json_number(value).isNull(),
        )

    reject_conditions = {
        "bad_json": items.isNull() | exists(items, lambda item: item.isNull()),
        "missing_amount": exists(items, lambda item: item[AMOUNT_COLUMN].isNull()),
        "bad_type": exists(items, has_bad_type),
        "amount_not_positive": exists(
            items, lambda item: parse_json_number(item[AMOUNT_COLUMN]) <= 0
        ),
        "amount_too_large": exists(
            items, lambda item: parse_json_number(item[AMOUNT_COLUMN]) > MAX_AMOUNT
        ),
    }
    return (
        requests_df.withColumn("items", parsed_items)
        .withColumn(
            "reject_reason",
            first_match(
                (condition, reason) for reason, condition in reject_conditions.items()
            ),
        )
        .withColumn("body", when(col("reject_reason").isNotNull(), body))
    )


def rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the rejected requests in the quarantine schema."""
    rejected_df = validated_df.where(col("reject_reason").isNotNull())
    return rejected_df.select(
        "request_id", "received_at", "endpoint", "reject_reason", "body"
    )


def accepted_items(validated_df: DataFrame) -> DataFrame:
    """Explode accepted requests into one row per ``item``, with its ``item_no`` and ``batch_size``."""
    # Compute the size before exploding; otherwise every item would carry a copy of its whole batch.
    accepted_df = validated_df.where(col("reject_reason").isNull()).withColumn(
        "batch_size", size("items")
    )
    return accepted_df.select(
        "request_id",
        "received_at",
        "batch_size",
        posexplode("items").alias("item_no", "item"),
    )


def get_item_field(name: str, data_type: str) -> Column:
    """Return a field of ``item`` cast to the given SQL type, or null if it is absent or the cast fails."""
    raw_value = col("item")[name]
    return coalesce(
        raw_value.try_cast(data_type), raw_value.try_cast("double").try_cast(data_type)
    ).alias(name)


def parse_typed_items(validated_df: DataFrame) -> DataFrame:
    """Return one row per accepted item, with known fields as typed columns and all others in the ``extras`` map."""
    fields = [
        get_item_field(name, data_type) for name, data_type in _ITEM_FIELDS.items()
    ]
    extras = map_filter("item", lambda name, _: ~name.isin(*_ITEM_FIELDS))
    return accepted_items(validated_df).select(
        "request_id", "received_at", "item_no", *fields, extras.alias("extras")
    )
