"""Convert chat logs with tool calls to canonical JSON using only DataFrame operations.

A log has one row per turn: ``conv_id``, an integer ``turn``, ``role`` and ``text``. An
``assistant`` turn may contain tool calls, and a ``tool`` turn contains the result of one call::

    <tool_call>{"id": "b", "name": "read", "arguments": {...}, "depends_on": ["a"]}</tool_call>
    {"id": "b", "content": ...}

Results may arrive in any order. Canonical JSON has sorted keys and no optional whitespace.
Linking never collects a conversation into one row, so conversations can be of any length.
Skewed ids are salted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    isnotnull,
    left,
    lit,
    map_filter,
    parse_json,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from reelwise.llm.columns import has_word, let, make_struct, with_struct_fields
from reelwise.llm.json_schema import Schema, find_violations
from reelwise.operators.lookups import Dimension, FactTable, lookup
from reelwise.operators.ordering import with_row_number
from reelwise.operators.unions import union_all
from reelwise.sources.folders import ScratchStorage, materialize, write_with_metrics

CALL_START = "<tool_call>"
CALL_END = "</tool_call>"
JSON_STRING = r'"(?:[^"\\\n]++|\\.)*+"'
# A call ends at the first delimiter outside its JSON strings; an unclosed call ends at the next call.
# A quote only starts a string if that string ends at a position that is valid in JSON.
TOOL_CALL_PATTERN = (
    rf'{CALL_START}((?:[^"<\\]++|{JSON_STRING}(?=\s*+[,:}}\]])|"|\\["\\]?|<(?!/?tool_call>))*+)'
    f"(?:{CALL_END})?"
)
# Matches numbers that may not fit in either a 38-digit decimal or a double.
EXTREME_NUMBER = r"\d(?:[eE][+-]?0*+(?:[3-9]\d\d|\d{4})|[\d.]{38}|[\d.]{18}[eE])"
CALL_MEMBERS = ["id", "name", "arguments", "depends_on"]
RESULT_MEMBERS = ["id", "content"]


def link_tool_calls(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return one row per message with ``conv_id``, ``place``, ``role``, ``json`` and ``problems``.

    ``place`` is a sort key that orders messages by turn, nulls last. Within an assistant turn, the
    text comes first, followed by the calls in topological order, each directly followed by its
    result. Ties keep their original order. ``tools`` maps tool names to argument schemas.

    Invalid records are flagged rather than dropped. A call can be flagged with ``malformed_call``,
    ``unknown_tool``, one problem per schema violation, ``cyclic_dependency``, ``unmet_dependency``
    (on a missing or later call), ``duplicate_id`` and ``no_result``. When calls or results share an
    id, the first is linked. A result can be flagged as an ``early_result``; an ``orphan_result``,
    ``duplicate_result`` or ``malformed_result`` stays at its original turn.

    All fields of calls and results are preserved. An ``unknown_member`` is kept under ``extra``. A
    non-string name or a non-list dependency is flagged as a ``mistyped_member`` and coerced to the
    expected type. An ``extreme_number`` may not parse losslessly, so the text is kept as ``raw``.

    Identical rows are deduplicated, and distinct rows with the same turn number are ordered by hash.
    Null text is treated as empty, a null role as ``unknown``, and a null ``conv_id`` as a regular
    conversation. Empty input returns no rows. Other columns are ignored.
    """
    role, text = col("role"), col("text")
    turns = turns.select(
        "conv_id",
        col("turn").cast("bigint").alias("turn"),
        coalesce(role, lit("unknown")).alias("role"),
        coalesce(text, lit("")).alias("text"),
    ).distinct()
    sort_key = make_struct(
        unnumbered=col("turn").isNull(),
        turn=col("turn"),
        digest=xxhash64(role, text),
        step=lit(0),
    )
    with ScratchStorage() as scratch:
        turns = scratch.store(
            turns.select("conv_id", sort_key.alias("place"), "role", "text")
        )
        calls = scratch.store(_extract_calls(turns.where(role == "assistant"), tools))
        results = _extract_results(turns.where(role == "tool"))
        call_lookup = _build_call_lookup(calls, results, scratch)
        dfs = (
            _extract_text_messages(turns),
            _link_calls(calls, call_lookup),
            _link_results(results, call_lookup),
        )
        columns = "conv_id", "place", "role", "json", "problems"
        return materialize(union_all(df.select(*columns) for df in dfs))


def serialise_conversations(
    messages: DataFrame, part_size: int | None = None
) -> DataFrame:
    """Aggregate linked messages into one ``{"messages":[...]}`` document per ``conv_id``.

    The output also includes ``part``, ``n_messages``, ``n_calls`` and the distinct ``problems``.
    Empty input returns no rows.

    Each document is a single value, so set ``part_size`` if conversation length is unbounded.
    Messages are then chunked by that size, and each chunk after the first starts a new part at its
    first user turn, if it has one. This keeps answers with their questions and results with their
    calls. Parts are numbered from 0.
    """
    parts = (
        _split_into_parts(messages, part_size)
        if part_size
        else _with_single_part(messages)
    )
    sorted_json = sort_array(collect_list(struct("place", "json")))["json"]
    document = concat(lit('{"messages":['), array_join(sorted_json, ","), lit("]}"))
    return parts.groupBy("conv_id", "part").agg(
        document.alias("json"),
        count("*").alias("n_messages"),
        count_if(col("place.step") % 2 == 1).alias("n_calls"),
        sort_array(array_distinct(flatten(collect_set("problems")))).alias("problems"),
    )


def _with_single_part(messages: DataFrame) -> DataFrame:
    return messages.withColumn("part", lit(0).cast("bigint"))


def _split_into_parts(messages: DataFrame, part_size: int) -> DataFrame:
    """Assign a ``part`` number to each message.

    Only oversized conversations are sorted, using range partitioning. The window function runs over
    one row per chunk.
    """
    sizes = messages.groupBy("conv_id").count()
    oversized, n_oversized = ScratchStorage().store_counted(
        sizes.where(col("count") > part_size)
    )
    if not n_oversized:
        return _with_single_part(messages)
    short_df, long_df = (
        FactTable(messages).lookup(
            Dimension(oversized, ["conv_id"], how, True, counts="count")
        )
        for how in ("left_anti", "left_semi")
    )
    indexed = materialize(with_row_number(long_df, ["conv_id", "place"], "at"))
    starts = materialize(indexed.groupBy("conv_id").agg(F.min("at").alias("start")))
    indexed = lookup(indexed, starts, "conv_id", nulls_match=True)
    indexed = indexed.withColumn("stretch", expr(f"(at - start) div {part_size}"))

    first_user_row = expr("min(at) FILTER (WHERE role = 'user' AND stretch > 0) AS cut")
    n_splits = count("cut").over(Window.partitionBy("conv_id").orderBy("stretch"))
    splits = (
        indexed.groupBy("conv_id", "stretch")
        .agg(first_user_row)
        .withColumn("n_cuts", n_splits)
    )
    indexed = lookup(
        indexed, materialize(splits), "conv_id", "stretch", nulls_match=True
    )
    split_df = indexed.selectExpr(
        *messages.columns, "n_cuts - if(at < cut, 1, 0) AS part"
    )
    return _with_single_part(short_df).unionByName(split_df)


def _to_canonical_json(**fields: Column) -> Column:
    """Serialise the non-null fields as JSON with sorted keys. VARIANT values sort their own keys."""
    return to_json(
        make_struct(**dict(sorted(fields.items()))), {"ignoreNullFields": "true"}
    )


def _collect_problems(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _get_field(value: Column, name: str, sql_type: str) -> Column:
    return try_variant_get(value, f"$.{name}", sql_type)


def _call_key(call_id: Column) -> Column:
    return make_struct(conv_id=col("conv_id"), id=call_id)


def _has_wrong_type(expected_prefix: str, value: Column, name: str) -> Column:
    """Check whether a field is non-null and its JSON text does not start with ``expected_prefix``."""
    return ~left(to_json(_get_field(value, name, "variant")), lit(1)).isin(
        expected_prefix, "n"
    )


def _find_unknown_fields(value: Column, known_fields: list[str]) -> Column:
    fields = try_variant_get(value, "$", "map<string, variant>")
    unknown_fields = map_filter(fields, lambda name, _: ~name.isin(known_fields))
    return let(unknown_fields, lambda extra: when(size(extra) > 0, extra))


def _has_extreme_number(json: Column) -> Column:
    without_strings = regexp_replace(json, JSON_STRING, "")
    return json.rlike(EXTREME_NUMBER) & without_strings.rlike(EXTREME_NUMBER)


def _extract_text_messages(turns: DataFrame) -> DataFrame:
    """Extract the text outside tool calls and results, skipping turns that contain only calls."""
    role, text = col("role"), col("text")
    has_calls = (role == "assistant") & text.contains(CALL_START)
    stripped_text = when(has_calls, regexp_replace(text, TOOL_CALL_PATTERN, ""))
    return (
        turns.withColumn("content", coalesce(stripped_text, text))
        .where((role != "tool") & (~has_calls | has_word(col("content"))))
        .withColumn("json", _to_canonical_json(role=role, content=col("content")))
        .withColumn("problems", array().cast("array<string>"))
    )


def _extract_calls(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    def parse_call(body: Column) -> Column:
        return let(try_parse_json(body), lambda call: _parse_call_fields(call, body))

    ordered = _order_topologically(
        transform(regexp_extract_all("text", lit(TOOL_CALL_PATTERN)), parse_call)
    )
    calls = turns.select("conv_id", "place", posexplode(ordered).alias("rank", "call"))
    name = col("name")
    arguments = col("arguments")
    is_malformed = col("id").isNull() | name.isNull()
    violations = (
        when(name == tool, find_violations(arguments, schema))
        for tool, schema in tools.items()
    )
    schema_problems = coalesce(
        *violations, _collect_problems(unknown_tool=name.isNotNull())
    )
    call_problems = _collect_problems(
        malformed_call=is_malformed,
        cyclic_dependency=col("is_stuck"),
        unknown_member=~is_malformed & isnotnull("extra"),
        mistyped_member=col("is_mistyped"),
        extreme_number=~is_malformed & col("is_extreme"),
    )
    return calls.select("conv_id", "place", "rank", "call.*").select(
        "conv_id",
        col("place").withField("step", 2 * col("rank") + 1).alias("place"),
        _call_key(col("id")).alias("key"),
        "name",
        "depends_on",
        _to_canonical_json(
            role=lit("tool_call"),
            id=col("id"),
            name=name,
            arguments=when(~is_malformed, arguments),
            depends_on=when(size("depends_on") > 0, col("depends_on")),
            content=when(is_malformed, col("raw")),
            extra=when(~is_malformed, col("extra")),
            raw=when(~is_malformed & col("is_extreme"), col("raw")),
        ).alias("json"),
        concat(call_problems, schema_problems).alias("problems"),
    )


def _parse_call_fields(call: Column, raw: Column) -> Column:
    as_array, as_string = (
        _get_field(call, "depends_on", sql_type)
        for sql_type in ("array<string>", "string")
    )
    dependencies = array_distinct(array_compact(coalesce(as_array, array(as_string))))
    # Some logs store the arguments as a JSON-encoded string; reading them as text handles both forms.
    arguments = _get_field(call, "arguments", "string")
    return make_struct(
        id=_get_field(call, "id", "string"),
        name=_get_field(call, "name", "string"),
        arguments=coalesce(
            try_parse_json(arguments),
            _get_field(call, "arguments", "variant"),
            parse_json(lit("{}")),
        ),
        depends_on=sort_array(dependencies),
        extra=_find_unknown_fields(call, CALL_MEMBERS),
        raw=raw,
        is_mistyped=_has_wrong_type('"', call, "name")
        | _has_wrong_type("[", call, "depends_on"),
        is_extreme=_has_extreme_number(raw) | _has_extreme_number(arguments),
        is_stuck=lit(False),
    )


def _order_topologically(calls: Column) -> Column:
    """Sort one turn's calls layer by layer with Kahn's algorithm. Calls blocked by a cycle go last.

    Calls from earlier turns are already ordered, so only same-turn dependencies can block a call.
    """

    def schedule_ready_calls(state: Column, pending_ids: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return arrays_overlap(call["depends_on"], pending_ids)

        ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
        return make_struct(
            placed=concat(state["placed"], ready),
            waiting=F.filter(state["waiting"], is_blocked),
            n_before=size(state["waiting"]),
        )

    def process_layer(state: Column, _: Column) -> Column:
        pending_ids = array_compact(state["waiting"]["id"])
        should_continue = size(state["waiting"]).between(1, state["n_before"] - 1)
        return when(
            should_continue,
            let(pending_ids, lambda ids: schedule_ready_calls(state, ids)),
        ).otherwise(state)

    def append_blocked_calls(state: Column) -> Column:
        blocked = transform(
            state["waiting"], lambda call: call.withField("is_stuck", lit(True))
        )
        return concat(state["placed"], blocked)

    def sort_calls(pending: Column) -> Column:
        initial_state = make_struct(
            placed=F.slice(pending, 1, 0), waiting=pending, n_before=size(pending) + 1
        )
        return aggregate(pending, initial_state, process_layer, append_blocked_calls)

    return let(calls, sort_calls)


def _extract_results(turns: DataFrame) -> DataFrame:
    parsed = with_struct_fields(turns, make_struct(result=try_parse_json("text")))
    key = _call_key(_get_field(col("result"), "id", "string"))
    content = _get_field(col("result"), "content", "variant")
    return parsed.withColumns({"key": key, "content": content})


def _build_call_lookup(
    calls: DataFrame, results: DataFrame, scratch: ScratchStorage
) -> Dimension:
    """Build a lookup table of the first call and first result for each id.

    Keys are unique, so hash joins against it stay many-to-one even when ids are duplicated.
    """
    entries = calls.select(
        "key", struct("place", "name").alias("first_call")
    ).unionByName(
        results.select("key", col("place").alias("first_result")),
        allowMissingColumns=True,
    )
    first_occurrences = (
        when(isnotnull("key.id"), F.min(name)).alias(name)
        for name in ("first_call", "first_result")
    )
    lookup_df = entries.groupBy("key").agg(*first_occurrences, count("*").alias("uses"))
    lookup_df, metrics = write_with_metrics(
        scratch.store, lookup_df, share=F.max("uses") / F.sum("uses")
    )
    hinted_df = lookup_df.hint("shuffle_hash")
    return Dimension(
        hinted_df, ["key"], counts="uses", top_share=metrics["share"] or 0.0
    )


def _link_calls(calls: DataFrame, call_lookup: Dimension) -> DataFrame:
    sort_key = col("place")
    first_sort_key = col("first_call.place")
    calls = calls.withColumn("at", struct("conv_id", "place"))
    dependencies = calls.select(
        "conv_id", "place", "at", explode("depends_on").alias("needed")
    )
    unmet = (
        FactTable(dependencies.withColumn("key", _call_key(col("needed"))))
        .lookup(call_lookup._replace(counts=None, top_share=1.0))
        .where(
            first_sort_key.isNull()
            | (first_sort_key.dropFields("step") > sort_key.dropFields("step"))
        )
        .select("at", lit(True).alias("is_unmet"))
        .distinct()
    )
    problems = _collect_problems(
        unmet_dependency=col("is_unmet"),
        duplicate_id=first_sort_key != sort_key,
        no_result=(first_sort_key == sort_key) & col("first_result").isNull(),
    )
    linked = FactTable(calls).lookup(call_lookup).join(unmet, "at", "left")
    linked = linked.withColumn("problems", concat("problems", problems))
    return linked.withColumn("role", lit("tool_call"))


def _link_results(results: DataFrame, call_lookup: Dimension) -> DataFrame:
    sort_key = col("place")
    call = col("first_call")
    role = col("role")
    is_malformed = col("key.id").isNull()
    is_linked = call.isNotNull() & (col("first_result") == sort_key)
    linked_sort_key = call["place"].withField("step", call["place"]["step"] + 1)
    fields = {name: col(name) for name in ("content", "extra", "raw")}
    fields |= {"id": col("key.id"), "name": call["name"]}
    preserved_fields = make_struct(
        extra=when(~is_malformed, _find_unknown_fields(col("result"), RESULT_MEMBERS)),
        raw=when(~is_malformed & _has_extreme_number(col("text")), col("text")),
    )
    malformed_json = when(
        is_malformed, _to_canonical_json(role=role, content=col("text"))
    )
    linked = FactTable(with_struct_fields(results, preserved_fields)).lookup(
        call_lookup
    )
    return linked.select(
        "conv_id",
        "role",
        when(is_linked, linked_sort_key).otherwise(sort_key).alias("place"),
        malformed_json.otherwise(_to_canonical_json(role=role, **fields)).alias("json"),
        _collect_problems(
            malformed_result=is_malformed,
            orphan_result=~is_malformed & call.isNull(),
            duplicate_result=col("first_result") != sort_key,
            early_result=is_linked & (sort_key["turn"] < call["place"]["turn"]),
            unknown_member=isnotnull("extra"),
            extreme_number=isnotnull("raw"),
        ).alias("problems"),
    )
