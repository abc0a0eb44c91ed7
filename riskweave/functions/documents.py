"""Strict parsing of untrusted, possibly malformed JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    md5,
    size,
    transform,
    when,
)

from riskweave.functions.numbers import parse_decimal

# By default, Spark's parser accepts input that is not valid JSON.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_SENTINEL_FIELD = "_seal"


def parse_json_object(text: Column, fields_ddl: str | None = None) -> Column:
    """Parse a JSON object into a struct of ``fields_ddl``, or into a string map of all members if that is omitted.

    Returns null unless the entire input is exactly one object that matches the schema. Spark's parser ignores anything
    after the first value, so the input is wrapped in an envelope between two sentinels holding its MD5 digest. The
    input cannot contain its own digest, so it cannot forge a sentinel and close the envelope early.
    """
    digest = md5(text)
    sentinel = concat(lit(f'{{"{_SENTINEL_FIELD}":"'), digest, lit('"}'))
    envelope = concat(
        lit('{"parts":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    element_type = (
        "map<string, string>"
        if fields_ddl is None
        else f"struct<{_SENTINEL_FIELD}: string, {fields_ddl}>"
    )

    def unwrap_envelope(parsed: Column) -> Column:
        first, document, last = (get(parsed["parts"], i) for i in range(3))
        return when(
            parsed["broken"].isNull()
            & (first[_SENTINEL_FIELD] == digest)
            & (last[_SENTINEL_FIELD] == first[_SENTINEL_FIELD]),
            document,
        )

    return transform(
        array(
            from_json(
                envelope,
                f"parts array<{element_type}>, broken string",
                _STRICT_JSON_OPTIONS,
            )
        ),
        unwrap_envelope,
    )[0]


def last_members(members: Column) -> Column:
    """Deduplicate the keys of a parsed JSON map, keeping the last value for each key."""
    keys = map_keys(members)
    deduped_entries = F.filter(
        map_entries(members),
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(members)), entry["key"]
        ),
    )
    return when(size(array_distinct(keys)) == size(members), members).otherwise(
        map_from_entries(deduped_entries)
    )


def parse_json_number(text: Column) -> Column:
    """Parse a JSON value as a double, or null if non-numeric. Spark renders double overflow as a quoted infinity."""
    overflow = when(text == '"Infinity"', float("inf")).when(
        text == '"-Infinity"', float("-inf")
    )
    return coalesce(parse_decimal(text), overflow)
