"""Prepare chat transcripts for training by linking, ordering and validating tool calls.

A message may contain several calls, and a call may reference another call's result as
``${call_id}`` in its arguments. Results are logged in arrival order. This module joins each result
to its call, places it directly after that call, and topologically sorts the calls in each message.
A call can depend only on its own message or an earlier one, so this orders the whole conversation
without collecting it into one task, regardless of its length. Plain messages are not shuffled.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimill.functions import tagged_json
from specimill.functions.json_schema import SchemaValidator
from specimill.llm.canonical_json import canonical, serialise
from specimill.llm.texts import make_text_udf
from specimill.operators.parsing import with_column_no_pushdown
from specimill.scratch import materialize

TOOL_ROLE = "tool"

_DEPENDENCY_PATTERN = r"\$\{([\w.:-]+)\}"
_POSITIONS_TYPE = pa.list_(pa.struct([("place", pa.int32()), ("in_cycle", pa.bool_())]))
_EVENT_COLUMNS = ["conv_id", "turn", "step", "kind", "call_id", "problems", "json"]


def link_tool_calls(messages: DataFrame, tool_schemas: dict[str, str]) -> DataFrame:
    """Return one event per message, call and result. Sort by turn and step for transcript order.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_call_id`` (the call that a
    ``tool`` message responds to) and ``tool_calls`` (an array of ``id``, ``name`` and JSON
    ``arguments``). ``tool_schemas`` maps each tool name to the JSON Schema for its arguments.

    Each event has ``conv_id``, ``turn``, ``step``, ``kind`` (message, call or result), ``call_id``,
    canonical ``json`` and ``problems``, the validation errors that make it unsuitable for training:

    * Calls: ``missing_result``, ``unknown_tool``, ``malformed_arguments`` (kept as a string),
      ``invalid_arguments:<pointer>:<keyword>``, ``dependency_cycle`` (in or downstream of a cycle;
      sorted last in its message), ``unmet_dependency`` (a dependency is missing or not earlier).
    * Results: ``missing_call`` (the result keeps its logged position).
    * Both: ``ambiguous_id`` (several calls or several results in a conversation share an id).

    No rows are dropped. Duplicate messages are preserved, and their calls are flagged as ambiguous.
    Messages with the same turn tie in the ordering. Nulls are serialized as JSON null. A null call
    id never matches, while a null ``conv_id`` is treated as a regular conversation.
    """
    messages = messages.select(
        "conv_id", "turn", "role", "text", "tool_calls", "tool_call_id"
    )
    is_result = F.col("role").eqNullSafe(TOOL_ROLE)
    results = messages.where(is_result).withColumnRenamed("tool_call_id", "call_id")
    calls = materialize(_validate_calls(_explode_ordered_calls(messages), tool_schemas))
    links = materialize(_build_call_links(calls, results))
    to_json = _JsonWriter(messages)

    ambiguous_id = F.when(F.expr("calls > 1 OR results > 1"), "ambiguous_id")
    missing_result = F.when(F.expr("coalesce(results, 0) = 0"), "missing_result")
    unmet_dependency = F.when(F.col("unmet"), "unmet_dependency")
    linked_calls = _join_links(
        calls, materialize(_with_unmet_dependencies(links, calls))
    ).withColumns(
        {
            "kind": F.lit("call"),
            "problems": F.concat(
                "problems",
                _problems_array(unmet_dependency, ambiguous_id, missing_result),
            ),
            "json": to_json("call_id", "name", "role", arguments=F.col("arguments")),
        }
    )
    has_unique_call = F.expr("calls <=> 1")
    linked_results = _join_links(results, links).withColumns(
        {
            "turn": F.when(has_unique_call, F.col("place.turn")).otherwise(
                F.col("turn")
            ),
            "step": F.when(has_unique_call, F.col("place.step") + 1).otherwise(0),
            "kind": F.lit("result"),
            "problems": _problems_array(
                ambiguous_id, F.when(F.expr("nvl(calls, 0) = 0"), "missing_call")
            ),
            "json": to_json("call_id", "role", "text"),
        }
    )
    plain_messages = messages.where(~is_result).withColumns(
        {
            "step": F.lit(0),
            "kind": F.lit("message"),
            "call_id": F.lit(None).cast("string"),
            "problems": _problems_array(),
            "json": to_json("role", "text"),
        }
    )
    events = plain_messages.select(_EVENT_COLUMNS).union(
        linked_calls.select(_EVENT_COLUMNS)
    )
    return events.union(linked_results.select(_EVENT_COLUMNS))


def topological_positions(
    ids: list[str | None], needs: list[list[str]]
) -> list[tuple[int, bool]]:
    """Return each call's zero-based position in its message and whether a cycle blocks it.

    Uses Kahn's algorithm (1962), breaking ties between ready calls by input order.
    """
    index_by_id = {call_id: index for index, call_id in enumerate(ids)}
    pending_deps = [
        {index_by_id[dep_id] for dep_id in dep_ids if dep_id in index_by_id}
        for dep_ids in needs
    ]
    dependents = defaultdict(list)
    for index, deps in enumerate(pending_deps):
        for dep in deps:
            dependents[dep].append(index)

    ready, order = [index for index, deps in enumerate(pending_deps) if not deps], []
    while ready:
        order.append(heapq.heappop(ready))
        for index in dependents[order[-1]]:
            pending_deps[index].remove(order[-1])
            if not pending_deps[index]:
                heapq.heappush(ready, index)
    order += [index for index, deps in enumerate(pending_deps) if deps]
    positions = {index: position for position, index in enumerate(order)}
    return [(positions[index], bool(deps)) for index, deps in enumerate(pending_deps)]


class _JsonWriter:
    """Serializes string columns and already-canonical JSON columns into one canonical object."""

    def __init__(self, df: DataFrame):
        self._quoted = make_text_udf(df.sparkSession, serialise, pa.string())

    def quoted(self, name: str) -> Column:
        return F.when(F.isnull(name), "null").otherwise(self._quoted(name))

    def __call__(self, *text_columns: str, **json_columns: Column) -> Column:
        values = {name: self.quoted(name) for name in text_columns} | json_columns
        members = [
            F.concat(F.lit(f'"{name}":'), values[name]) for name in sorted(values)
        ]
        return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def _problems_array(*problems: Column) -> Column:
    return F.array_compact(F.array(*problems)).cast("array<string>")


def _call_join_key(id_column: str = "call_id") -> Column:
    return F.struct("conv_id", F.col(id_column).alias("call_id")).alias("key")


def _join_links(events: DataFrame, links: DataFrame) -> DataFrame:
    """Left-join events to links. Links have one row per key, so they are the hash join build side."""
    return events.select("*", _call_join_key()).join(
        links.hint("shuffle_hash"), "key", "left"
    )


def _explode_ordered_calls(messages: DataFrame) -> DataFrame:
    """Return one row per call with an odd ``step``, reserving the next step for its result."""

    def extract_dependencies(call: Column) -> Column:
        dep_ids = F.regexp_extract_all(
            F.coalesce(call["arguments"], F.lit("")), F.lit(_DEPENDENCY_PATTERN)
        )
        return F.array_distinct(dep_ids)

    def sort_calls(graph_json: str) -> list[tuple[int, bool]]:
        return topological_positions(**json.loads(graph_json))

    graph_json = F.to_json(F.struct(F.col("tool_calls.id").alias("ids"), "needs"))
    return (
        messages.where(F.size("tool_calls") > 0)
        .withColumn("needs", F.transform("tool_calls", extract_dependencies))
        .withColumn(
            "places",
            make_text_udf(messages.sparkSession, sort_calls, _POSITIONS_TYPE)(
                graph_json
            ),
        )
        .select(
            "conv_id",
            "turn",
            "role",
            F.inline(F.arrays_zip("tool_calls", "needs", "places")),
        )
        .selectExpr(
            *("conv_id", "turn", "role", "tool_calls.id AS call_id", "tool_calls.name"),
            *(
                "tool_calls.arguments",
                "needs",
                "2 * places.place + 1 AS step",
                "places.in_cycle",
            ),
        )
    )


def _validate_calls(calls: DataFrame, tool_schemas: dict[str, str]) -> DataFrame:
    """Canonicalize ``arguments`` and add each call's row-level validation ``problems``."""
    validator = SchemaValidator(tool_schemas)
    is_json = F.isnotnull("canonical")

    def get_schema_violations(tool: str) -> Column:
        errors = F.transform(
            validator.violations(tool, F.col("node")),
            lambda error: F.concat_ws(
                ":", F.lit("invalid_arguments"), error["pointer"], error["keyword"]
            ),
        )
        return F.when(is_json & (F.col("name") == tool), errors)

    def canonicalize_object(text: str) -> str | None:
        return canonical(text) if text.lstrip().startswith("{") else None

    canonicalize_udf = make_text_udf(
        calls.sparkSession, canonicalize_object, pa.string()
    )
    parsed = calls.withColumn("canonical", canonicalize_udf("arguments"))
    problems = _problems_array(
        F.when(
            ~F.col("name").isin(list(tool_schemas)).eqNullSafe(True), "unknown_tool"
        ),
        F.when(~is_json, "malformed_arguments"),
        F.when(F.col("in_cycle"), "dependency_cycle"),
    )
    return (
        with_column_no_pushdown(parsed, "node", tagged_json.tag(F.col("canonical")))
        .withColumn(
            "problems",
            F.concat(
                problems,
                F.coalesce(
                    *map(get_schema_violations, tool_schemas), _problems_array()
                ),
            ),
        )
        .withColumn(
            "arguments", F.coalesce("canonical", _JsonWriter(calls).quoted("arguments"))
        )
        .drop("canonical", "node")
    )


def _build_call_links(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the ``calls`` and ``results`` counts and first call position (``place``) per ``key``."""
    call_positions = calls.select(
        _call_join_key(), F.struct("turn", "step").alias("place")
    )
    return (
        call_positions.unionByName(
            results.select(_call_join_key()), allowMissingColumns=True
        )
        .where(F.isnotnull("key.call_id"))
        .groupBy("key")
        .agg(
            F.count("place").alias("calls"),
            F.count_if(F.isnull("place")).alias("results"),
            F.min("place").alias("place"),
        )
    )


def _with_unmet_dependencies(links: DataFrame, calls: DataFrame) -> DataFrame:
    """Add an ``unmet`` flag for calls with a dependency that is missing or does not precede them."""
    unmet = (
        calls.where("NOT in_cycle")
        .withColumn("need", F.explode("needs"))
        .select(
            _call_join_key().alias("caller"),
            F.struct("turn", "step").alias("own_place"),
            _call_join_key("need"),
        )
        .join(links, "key", "left")
        .where("place IS NULL OR place >= own_place")
        .selectExpr("caller AS key", "true AS unmet")
    )
    return links.join(unmet.distinct(), "key", "left")
