"""Chat formatting: link tool calls to their results and serialize conversations as canonical JSON.

Uses only native Spark expressions. The input has one row per message and follows ``MESSAGE_SCHEMA``: a message may
contain ``tool_calls``, and a message with the role ``tool`` is the result of the call in its ``tool_call_id``. Ids
are scoped to a conversation. Invalid messages are kept, with their validation errors listed in ``faults``:

=======================  ======================================================================
``missing_id``           A call has no id.
``duplicate_id``         An earlier call has the same id. Results link to that earlier call.
``unknown_tool``         The tool is not one of the provided tools.
``malformed_arguments``  The arguments are not valid JSON and are serialized as a JSON string.
``invalid_arguments``    The arguments do not conform to the tool's schema.
``circular_dependency``  The call is part of a dependency cycle or transitively depends on one.
``unmet_dependency``     The call depends on one that is missing or only in a later message.
``unanswered_call``      No result matches the call's id.
``orphan_result``        No call matches the result's id. The result is not reordered.
``duplicate_result``     An earlier result answers the same call.
=======================  ======================================================================
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitstock.llm.json_schema import JsonSchema, conforms_to_schema
from kitstock.llm.runtime import skew_join, checkpoint_to_scratch
from kitstock.operators.ordered import OrderedGroups

MESSAGE_SCHEMA = (
    "conv_id long, turn long, role string, text string, tool_call_id string, "
    "tool_calls array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
)

_COMPACT_JSON_OPTIONS = {"ignoreNullFields": "true"}


def link_tool_calls(messages: DataFrame, tools: Mapping[str, JsonSchema]) -> DataFrame:
    """Return each message's ``conv_id``, 0-based ``position``, ``role``, canonical JSON ``message`` and ``faults``.

    ``tools`` maps tool names to the JSON Schemas of their arguments. Messages are ordered by turn, except that
    results directly follow the message that made the call. Calls within a message are sorted topologically by
    ``depends_on``, and their results follow the same order. The JSON is compact, with sorted keys and no null fields.

    Rows are deduplicated, and rows with a null ``conv_id`` are dropped. Null turns sort first, and ties within a turn
    are broken by a content hash. Extra columns are ignored. Empty input produces empty output.
    """
    content_cols = ["role", "text", "tool_call_id", "tool_calls"]
    sort_key = F.struct(
        "turn", F.xxhash64(F.to_json(F.struct(*content_cols))).alias("tie")
    ).alias("at")
    messages = checkpoint_to_scratch(
        messages.filter("conv_id is not null")
        .select("conv_id", sort_key, *content_cols)
        .distinct()
    )
    calls = checkpoint_to_scratch(_explode_ordered_calls(messages, tools))
    call_index = checkpoint_to_scratch(_build_call_index(calls, messages)).hint(
        "shuffle_hash"
    )

    linked = skew_join(
        messages.withColumn("id", _response_call_id()),
        call_index,
        ["conv_id", "id"],
        "left",
    )
    linked = linked.join(_validate_calls(calls, call_index), ["conv_id", "at"], "left")
    result_faults = _fault_names(
        orphan_result=F.expr("role = 'tool' and call is null"),
        duplicate_result=F.expr("answered_at < at"),
    )
    serialized = linked.select(
        "conv_id",
        F.coalesce("call.at", "at").alias("follows"),
        F.col("call.step").alias("step"),
        "at",
        "role",
        _message_json().alias("message"),
        F.array_sort(
            F.array_union(result_faults, F.coalesce("call_faults", F.array()))
        ).alias("faults"),
    )
    ordered_groups = OrderedGroups.of(
        checkpoint_to_scratch(serialized), ["conv_id"], ["follows", "step", "at"]
    )
    numbered = ordered_groups.with_running_sum(number=F.lit(1)).rows
    return numbered.selectExpr(
        "conv_id", "number - 1 as position", "role", "message", "faults"
    )


def to_transcripts(linked: DataFrame, max_messages: int = 256) -> DataFrame:
    """Aggregate :func:`link_tool_calls` output into one ``{"messages": [...]}`` ``transcript`` per conversation.

    To bound row size, conversations longer than ``max_messages`` are split across rows numbered by ``part``.
    """
    parts = linked.groupBy(
        "conv_id", F.expr(f"position div {int(max_messages)}").alias("part")
    )
    sorted_messages = F.array_sort(F.collect_list(F.struct("position", "message")))[
        "message"
    ]
    return parts.agg(
        F.count("*").alias("n_messages"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("faults")))).alias(
            "faults"
        ),
        F.concat(
            F.lit('{"messages":['), F.array_join(sorted_messages, ","), F.lit("]}")
        ).alias("transcript"),
    )


def _explode_ordered_calls(
    messages: DataFrame, tools: Mapping[str, JsonSchema]
) -> DataFrame:
    """Return one row per call, with its ``step`` within the message and the ``faults`` detectable without a join."""
    exploded = messages.select(
        "conv_id",
        "at",
        F.posexplode(_sort_topologically("tool_calls")).alias("step", "call"),
    )
    calls = exploded.select("conv_id", "at", "step", "call.*").withColumn(
        "parsed", F.try_parse_json("arguments")
    )
    arguments_valid = F.when(F.isnull("parsed"), True)
    for name, schema in tools.items():
        arguments_valid = arguments_valid.when(
            F.col("name") == name, conforms_to_schema(F.col("parsed"), schema)
        )
    faults = _fault_names(
        missing_id=F.isnull("id"),
        unknown_tool=F.isnull("name") | ~F.col("name").isin(list(tools)),
        malformed_arguments=F.isnull("parsed"),
        invalid_arguments=~arguments_valid,
        circular_dependency=F.col("is_stuck"),
    )
    return calls.withColumn("faults", faults).drop("parsed", "is_stuck")


def _sort_topologically(calls: str) -> Column:
    """Sort calls with Kahn's algorithm. Each pass emits the calls with no pending dependencies, in input order."""

    def normalize_call(call: Column, is_stuck: bool) -> Column:
        dependencies = F.array_sort(
            F.array_distinct(F.array_compact(call["depends_on"]))
        )
        fields = [call[name].alias(name) for name in ("id", "name", "arguments")]
        return F.struct(
            *fields, dependencies.alias("depends_on"), F.lit(is_stuck).alias("is_stuck")
        )

    def emit_ready_calls(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return F.coalesce(
                F.arrays_overlap(call["depends_on"], state["pending"]["id"]),
                F.lit(False),
            )

        resolved = F.concat(
            state["done"], F.filter(state["pending"], lambda call: ~is_blocked(call))
        )
        return F.struct(
            resolved.alias("done"),
            F.filter(state["pending"], is_blocked).alias("pending"),
        )

    def finish(state: Column) -> Column:
        resolved = F.transform(
            state["done"], lambda call: normalize_call(call, is_stuck=False)
        )
        return F.concat(
            resolved,
            F.transform(
                state["pending"], lambda call: normalize_call(call, is_stuck=True)
            ),
        )

    pending = F.filter(calls, lambda call: call.isNotNull())
    return F.aggregate(
        calls,
        F.struct(F.slice(calls, 1, 0).alias("done"), pending.alias("pending")),
        emit_ready_calls,
        finish,
    )


def _response_call_id() -> Column:
    return F.expr("if(role = 'tool', tool_call_id, null)")


def _build_call_index(calls: DataFrame, messages: DataFrame) -> DataFrame:
    """Index the first ``call`` and ``answered_at`` by ``(conv_id, id)``. Keys are unique, so joins never fan out."""
    requests = calls.select(
        "conv_id", "id", F.struct("at", "step", "name").alias("call")
    )
    responses = messages.select(
        "conv_id", _response_call_id().alias("id"), F.col("at").alias("answered_at")
    )
    by_id = (
        requests.unionByName(responses, allowMissingColumns=True)
        .filter("id is not null")
        .groupBy("conv_id", "id")
    )
    return by_id.agg(
        F.min("call").alias("call"), F.min("answered_at").alias("answered_at")
    )


def _validate_calls(calls: DataFrame, call_index: DataFrame) -> DataFrame:
    """Return the ordered ``calls`` and all their faults for each message that has tool calls."""
    link_faults = _fault_names(
        duplicate_id=F.expr("call.at != at or call.step != step"),
        unanswered_call=F.isnull("answered_at"),
    )
    linked = skew_join(calls, call_index, ["conv_id", "id"], "left").select(
        "conv_id",
        "at",
        F.struct("step", "id", "name", "arguments", "depends_on").alias("made"),
        F.concat("faults", link_faults).alias("faults"),
    )
    dependencies = calls.select("conv_id", "at", F.explode("depends_on").alias("id"))
    unmet_deps = skew_join(dependencies, call_index, ["conv_id", "id"], "left").filter(
        "call is null or call.at > at"
    )
    unmet_deps = unmet_deps.select(
        "conv_id", "at", _fault_names(unmet_dependency=F.lit(True)).alias("faults")
    )
    by_message = linked.unionByName(unmet_deps, allowMissingColumns=True).groupBy(
        "conv_id", "at"
    )
    return by_message.agg(
        F.sort_array(F.collect_list("made")).alias("calls"),
        F.flatten(F.collect_set("faults")).alias("call_faults"),
    )


def _message_json() -> Column:
    """Serialize a message as canonical JSON. Fields are listed alphabetically; variants sort keys at every depth."""

    def build_call_struct(call: Column) -> Column:
        arguments = F.coalesce(
            F.try_parse_json(call["arguments"]), call["arguments"].try_cast("variant")
        )
        dependencies = F.when(F.size(call["depends_on"]) > 0, call["depends_on"])
        id_and_name = [call[name].alias(name) for name in ("id", "name")]
        return F.struct(
            arguments.alias("arguments"), dependencies.alias("depends_on"), *id_and_name
        )

    calls = F.transform("calls", build_call_struct).alias("tool_calls")
    fields = (
        F.col("text").alias("content"),
        F.col("call.name").alias("name"),
        "role",
        "tool_call_id",
        calls,
    )
    return F.to_json(F.struct(*fields), _COMPACT_JSON_OPTIONS)


def _fault_names(**conditions: Column) -> Column:
    """Return an array with the names of the conditions that are true."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
