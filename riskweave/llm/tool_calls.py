"""Chat formatting with tool calls, using only DataFrame operations.

A conversation consists of rows with ``conv_id``, ``turn``, ``role`` and ``text``. A turn may have ``tool_calls``, a
JSON array of objects with ``id``, ``name``, ``arguments`` and optionally ``depends_on`` (ids of other calls). The name
and arguments may be nested under ``function``, and the arguments may be a JSON-encoded string. A turn with a
``tool_call_id`` is the result of that call.

All operations are keyed by message or by call, so long conversations do not cause partition skew. Texts and arguments
are shuffled once, by message key. Results are shuffled twice: by call id, then by the key of that call's message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from riskweave.llm.frames import once, store
from riskweave.llm.json_schema import (
    field_sql,
    parse_strict_json,
    json_type_sql,
    violations_sql,
)

_NO_CALLS_PATTERN = r"\A\s*+(null|\[\s*\])?\s*\z"
# SQL conditions on the call ``it``, keyed by error message. Tool schema violations are checked separately.
_CALL_ERROR_CONDITIONS = {
    "missing id": "it.id is null",
    "duplicate id": "it.id is not null and not map_contains_key(results, it.place)",
    "unknown tool": "not it.known",
    "arguments not an object": "not startswith(it.arguments, '{')",
    "dependency cycle": "it.stuck",
    "unknown dependency": "array_contains(unmet, it.place)",
    "missing result": "map_contains_key(results, it.place) and results[it.place] is null",
    "result before call": "results[it.place].turn < message.turn",
}


def _with_message_key(turns: DataFrame) -> DataFrame:
    """Add a ``message`` key that orders the turns of a conversation and breaks ties by content hash."""
    input_columns = {name.lower() for name in turns.columns}
    content_names = "role", "text", "tool_calls", "tool_call_id"
    content_columns = [
        (col(name) if name in input_columns else lit(None)).cast("string").alias(name)
        for name in content_names
    ]
    message_key = struct(
        "conv_id",
        "turn",
        xxhash64(*content_names, *map(isnull, content_names)).alias("digest"),
    ).alias("message")
    return turns.select("conv_id", "turn", *content_columns).select(
        message_key, *content_names
    )


def _call_join_key(id_column: str) -> Column:
    return struct("message.conv_id", col(id_column).alias("id")).alias("link")


def _extract_calls(messages: DataFrame) -> DataFrame:
    """Return one row per call, with its position in the message (``place``) and its dependency depth (``level``).

    The depth is the length of the call's longest dependency chain within the message, propagated one step per
    iteration. Calls in or downstream of a cycle have a null level.
    """

    def call_field_sql(name: str, data_type: str) -> str:
        return f"coalesce({field_sql('it', f'function.{name}', data_type)}, {field_sql('it', name, data_type)}) {name}"

    dependencies_sql = f"array_sort(array_distinct(array_compact(nvl({field_sql('it', 'depends_on', 'array<string>')}, array()))))"
    fields = (
        call_field_sql("id", "string"),
        call_field_sql("name", "string"),
        call_field_sql("arguments", "variant"),
        f"{dependencies_sql} needs",
    )
    parsed_calls = parse_strict_json(col("tool_calls")).try_cast("array<variant>")
    df = messages.where("tool_calls is not null").select(
        "message", once(parsed_calls).alias("listed")
    )
    df = df.selectExpr(
        "message", f"transform(listed, it -> struct({', '.join(fields)})) calls"
    )
    df = df.selectExpr("*", "calls.id ids")
    parents_sql = "transform(calls, it -> transform(array_intersect(it.needs, ids), id -> array_position(ids, id) - 1))"
    level_sql = "aggregate(own, 0, (level, at) -> level + if(known[at] < level, 0, known[at] + 1 - level))"
    initial_levels_sql = "array_repeat(int(null), size(calls))"
    levels = expr(
        f"aggregate(parents, {initial_levels_sql}, (known, _) -> transform(parents, own -> {level_sql}))"
    )
    df = df.selectExpr("*", f"{parents_sql} parents").withColumn("levels", once(levels))
    call_sql = "n place, levels[n] level, it.id, it.name, it.arguments, it.needs, array_except(it.needs, ids) outside"
    calls = df.selectExpr(
        "message", f"inline(transform(calls, (it, n) -> struct({call_sql})))"
    )
    decoded_arguments = when(
        expr(json_type_sql("arguments")) == "string",
        parse_strict_json(col("arguments").cast("string")),
    )
    return calls.withColumn(
        "arguments",
        coalesce(to_json(coalesce(decoded_arguments, "arguments")), lit("{}")),
    )


def _extract_tool_results(messages: DataFrame) -> DataFrame:
    return messages.where("tool_call_id is not null").select(
        "*", _call_join_key("tool_call_id")
    )


def _link_calls_to_results(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the ``first_call``, first ``result`` and ``more_results`` flag for each call id in a conversation."""
    first_call = F.min(struct("message", "place")).alias("first_call")
    first_calls = (
        calls.where("id is not null").groupBy(_call_join_key("id")).agg(first_call)
    )
    more_results = (F.min("message") != F.max("message")).alias("more_results")
    results = (
        _extract_tool_results(messages)
        .groupBy("link")
        .agg(F.min(struct("message", "text")).alias("result"), more_results)
    )
    # Both sides have one row per id. Build the hash table on the call keys and stream the side with the result texts.
    return first_calls.hint("shuffle_hash").join(results, "link", "full")


def _drop_merged_results(messages: DataFrame, links: DataFrame) -> DataFrame:
    """Deduplicate messages and drop results merged into a call. Unlinked results keep their call id in ``stray``."""
    unlinked_keys = links.where("first_call is null or more_results")
    unlinked_keys = store(
        unlinked_keys.selectExpr(
            "link", "if(first_call is null, null, result.message) taken"
        )
    )
    messages = messages.withColumn(
        "lists_calls", ~col("tool_calls").rlike(_NO_CALLS_PATTERN)
    )
    unlinked_results = (
        _extract_tool_results(messages)
        .join(unlinked_keys, "link")
        .where("not message <=> taken")
        .selectExpr("*", "tool_call_id stray")
    )
    df = messages.where("tool_call_id is null or lists_calls").unionByName(
        unlinked_results, allowMissingColumns=True
    )
    return df.groupBy("message").agg(
        *(F.max(name).alias(name) for name in ("role", "text", "lists_calls", "stray"))
    )


def _validate_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Return each message's ``calls`` in topological order, each with its tool schema ``violations``."""
    schemas = store(
        tools.groupBy("name").agg(
            coalesce(F.min("parameters"), lit("{}")).alias("parameters")
        )
    )
    violations = violations_sql("parse_json(arguments)", "try_parse_json(parameters)")
    entry = struct(
        isnull("level").alias("stuck"),
        *("level", "place", "id", "name", "arguments", "needs"),
        isnotnull("parameters").alias("known"),
        expr(f"if(startswith(arguments, '{{'), {violations}, array())").alias(
            "violations"
        ),
    )
    entries = calls.join(schemas, "name", "left").select(
        "message", entry.alias("entry")
    )
    return entries.groupBy("message").agg(
        sort_array(collect_set("entry")).alias("calls")
    )


def _results_by_position(links: DataFrame) -> DataFrame:
    """Build each message's ``results`` map from call position to result or null, covering each id's first call."""
    result = when(
        col("result").isNotNull(), struct("result.message.turn", "result.text")
    )
    results_map = map_from_entries(collect_list(struct("place", "result"))).alias(
        "results"
    )
    call_results = links.where("first_call is not null").select(
        "first_call.*", result.alias("result")
    )
    return call_results.groupBy("message").agg(results_map)


def _find_unmet_dependencies(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``unmet`` per message: the positions of calls with a dependency missing from it and all earlier turns."""
    external_deps = calls.select(
        "message", "place", explode("outside").alias("need")
    ).select("*", _call_join_key("need"))
    unmet_deps = external_deps.join(links, "link", "left").where(
        "(first_call.message.turn < message.turn) is not true"
    )
    return unmet_deps.groupBy("message").agg(collect_set("place").alias("unmet"))


def link_tool_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Serialise each message as canonical JSON, with its calls ordered, validated and joined to their results.

    ``tools`` has ``name`` and ``parameters``, a JSON Schema in the subset supported by ``json_schema.violations_sql``.

    The output has ``conv_id``, ``turn``, ``role``, ``message_json``, ``n_calls``, ``n_linked`` and ``errors``. The JSON
    is compact with sorted keys. Calls are sorted topologically; ties keep their input order, and calls blocked by a
    dependency cycle come last. Within a conversation, the first result for an id is merged into the first call with
    that id. Other results remain separate messages and are flagged with an error. A result that makes its own calls
    also remains a message. Invalid records are never dropped.

    Exact duplicate rows are deduplicated, while distinct rows with the same turn are all returned. Nulls are preserved,
    and rows with a null ``conv_id`` form one conversation. ``tool_calls`` and ``tool_call_id`` are optional columns.
    """
    messages = _with_message_key(turns)
    calls = store(_extract_calls(messages))
    links = store(_link_calls_to_results(messages, calls))
    df = _drop_merged_results(messages, links)
    for per_message_df in (
        _validate_calls(calls, tools),
        _results_by_position(links),
        _find_unmet_dependencies(calls, links),
    ):
        df = df.join(per_message_df, "message", "left")
    df = df.withColumn("calls", coalesce("calls", array()))

    result_sql = "results[it.place].text result"
    call_sql = f"struct(parse_json(it.arguments) arguments, it.needs depends_on, it.id id, it.name name, {result_sql})"
    message_struct = expr(
        f"struct(text content, role, transform(calls, it -> {call_sql}) tool_calls)"
    )
    is_unparseable = col("lists_calls") & (size("calls") == 0)
    message_errors = array(
        concat("stray", lit(": unlinked result")),
        when(is_unparseable, "unreadable calls"),
    )
    checks_sql = ", ".join(
        f"if({condition}, '{error}', null)"
        for error, condition in _CALL_ERROR_CONDITIONS.items()
    )
    errors_sql = f"concat(array_compact(array({checks_sql})), it.violations)"
    call_errors_sql = f"flatten(transform(calls, it -> transform({errors_sql}, error -> concat_ws(': ', it.id, error))))"
    return df.select(
        "message.conv_id",
        "message.turn",
        "role",
        to_json(message_struct, {"ignoreNullFields": "false"}).alias("message_json"),
        size("calls").alias("n_calls"),
        expr("size(filter(calls, it -> results[it.place] is not null))").alias(
            "n_linked"
        ),
        concat(array_compact(message_errors), expr(call_errors_sql)).alias("errors"),
    )
