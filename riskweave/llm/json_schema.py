"""SQL builders for validating variant values against JSON Schemas. Schemas are passed as data and may vary by row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    sha2,
    try_parse_json,
    try_variant_get,
)

# Nodes pending validation and the errors found so far. `trail` holds the child indices from the root to a node.
_TRAVERSAL_STATE_TYPE = """struct<
    pending: array<struct<trail: array<int>, path: string, value: variant, kind: string, rules: variant>>,
    found: array<struct<trail: array<int>, errors: array<string>>>>"""


def parse_strict_json(text: Column) -> Column:
    """Parse text into a variant, returning null unless it is exactly one JSON value with no duplicate keys.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array with
    its own SHA-256 digest appended as a sentinel. The text cannot contain its own digest, so the sentinel is the second
    element only if the text was exactly one value.
    """
    sentinel = sha2(text, 256)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))
    verified = F.filter(
        array(wrapped),
        lambda parsed: try_variant_get(parsed, "$[1]", "string") == sentinel,
    )
    return try_variant_get(get(verified, 0), "$[0]", "variant")


def field_sql(value: str, path: str, sql_type: str = "variant") -> str:
    """Return SQL that extracts a field from a variant object, or null if it is missing or cannot be cast."""
    return f"try_variant_get({value}, '$.{path}', '{sql_type}')"


def json_type_sql(value: str) -> str:
    """Return SQL for the JSON Schema type of a variant. Whole numbers are classified as integers."""
    return f"""case left(to_json({value}), 1)
        when '{{' then 'object' when '[' then 'array' when '"' then 'string'
        when 't' then 'boolean' when 'f' then 'boolean' when 'n' then 'null'
        else if(try_cast({value} as double) % 1 = 0, 'integer', 'number') end"""


def violations_sql(value: str, schema: str) -> str:
    """Return SQL for an array of a value's schema violations, each formatted as ``keyword at path``.

    Supports ``type``, ``enum``, ``properties``, ``required``, ``additionalProperties: false``, ``items`` and inclusive
    bounds on numbers, string lengths and array sizes. Other keywords are ignored, and a null schema accepts any value.
    The schema is traversed breadth-first to any depth, and a value's violations are listed before its children's.
    """
    root = _node_sql("array()", "'$'", value, schema)
    # Each schema level opens a brace, so the brace count is an upper bound on the nesting depth.
    levels = f"sequence(0, coalesce(regexp_count(to_json({schema}), '[{{]'), 0))"
    pending = f"flatten(transform(walk.pending, node -> {_child_nodes_sql('node')}))"
    violations = f"concat(walk.found, transform(walk.pending, node -> struct(node.trail, {_node_violations_sql('node')} errors)))"
    step = f"(walk, _) -> if(size(walk.pending) = 0, walk, struct({pending} pending, {violations} found))"
    initial_state = f"cast(struct(array({root}), array()) as {_TRAVERSAL_STATE_TYPE})"
    return f"aggregate({levels}, {initial_state}, {step}, walk -> flatten(sort_array(walk.found).errors))"


def _node_sql(index_path: str, path: str, value: str, schema: str) -> str:
    return f"struct({index_path} trail, {path} path, {value} value, {json_type_sql(value)} kind, {schema} rules)"


def _child_nodes_sql(node: str) -> str:
    index_path = f"array_append({node}.trail, n)"
    properties = field_sql(f"{node}.rules", "properties", "map<string, variant>")
    member = _node_sql(
        index_path,
        f"{node}.path || '.' || it.key",
        "it.value",
        f"try_element_at({properties}, it.key)",
    )
    item = _node_sql(
        index_path,
        f"{node}.path || '[' || n || ']'",
        "it",
        field_sql(f"{node}.rules", "items"),
    )
    members = f"transform(map_entries(try_cast({node}.value as map<string, variant>)), (it, n) -> {member})"
    items = f"transform(try_cast({node}.value as array<variant>), (it, n) -> {item})"
    return f"filter(coalesce({members}, {items}, array()), it -> it.rules is not null)"


def _node_violations_sql(node: str) -> str:
    value = f"{node}.value"
    json_type = f"{node}.kind"
    path = f"{node}.path"

    def keyword_sql(keyword: str, sql_type: str = "variant") -> str:
        return field_sql(f"{node}.rules", keyword, sql_type)

    allowed_types = f"coalesce({keyword_sql('type', 'array<string>')}, array({keyword_sql('type', 'string')}))"
    number = (
        f"if({json_type} in ('integer', 'number'), try_cast({value} as double), null)"
    )
    length = f"if({json_type} = 'string', length(try_cast({value} as string)), null)"
    members = f"try_cast({value} as map<string, variant>)"
    items = f"try_cast({value} as array<variant>)"
    properties = f"coalesce({keyword_sql('properties', 'map<string, variant>')}, map())"
    failure_conditions = {
        "type": f"not (array_contains({allowed_types}, {json_type}) or {json_type} = 'integer' and array_contains({allowed_types}, 'number'))",
        "enum": f"not exists({keyword_sql('enum', 'array<variant>')}, one -> to_json(one) = to_json({value}))",
        "minimum": f"{keyword_sql('minimum', 'double')} > {number}",
        "maximum": f"{keyword_sql('maximum', 'double')} < {number}",
        "minLength": f"{keyword_sql('minLength', 'long')} > {length}",
        "maxLength": f"{keyword_sql('maxLength', 'long')} < {length}",
        "minItems": f"{keyword_sql('minItems', 'long')} > array_size({items})",
        "maxItems": f"{keyword_sql('maxItems', 'long')} < array_size({items})",
    }
    value_errors = ", ".join(
        f"if({condition}, '{keyword} at ' || {path}, null)"
        for keyword, condition in failure_conditions.items()
    )
    missing_keys = (
        f"array_except({keyword_sql('required', 'array<string>')}, map_keys({members}))"
    )
    forbids_extra_keys = f"to_json({keyword_sql('additionalProperties')}) = 'false'"
    extra_keys = f"if({forbids_extra_keys}, array_except(map_keys({members}), map_keys({properties})), null)"
    error_arrays = [
        f"array_compact(array({value_errors}))",
        f"transform({missing_keys}, key -> 'required at ' || {path} || '.' || key)",
        f"transform({extra_keys}, key -> 'additionalProperties at ' || {path} || '.' || key)",
    ]
    return f"concat({', '.join(f'coalesce({errors}, array())' for errors in error_arrays)})"
