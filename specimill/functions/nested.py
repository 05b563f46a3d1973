"""Flatten arbitrarily nested content into JSON pointers for a search document."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from specimill.functions import tagged_json
from specimill.functions.columns import bind_once

# Wildcard for array indices, so that one search covers all elements of an array.
ANY_ELEMENT = "_"


def nested_pointers(content: Column) -> Column:
    """Map the JSON pointer of each string, number and boolean in a node to its text values.

    ``{"media": [{"type": "Image"}, {"type": "Sound"}], "dry": true}`` gives
    ``/media/_/type: [Image, Sound]`` and ``/dry: [true]``. Order and duplicates are preserved;
    nulls and empty containers are omitted. ``~`` and ``/`` in names are escaped per RFC 6901.
    """

    def expand_level(state: Column, _: Column) -> Column:
        def update_state(entries: Column) -> Column:
            scalars = F.filter(
                entries, lambda entry: ~tagged_json.is_container(entry["node"])
            )
            containers = F.filter(
                entries, lambda entry: tagged_json.is_container(entry["node"])
            )
            return _state(
                F.map_concat(state["found"], bind_once(scalars, _group_by_pointer)),
                containers,
            )

        children = _child_nodes(state["unopened"], lambda _: F.lit(ANY_ELEMENT))
        return F.when(
            F.size(state["unopened"]) > 0, bind_once(children, update_state)
        ).otherwise(state)

    def traverse(root: Column) -> Column:
        empty_map = F.create_map().cast("map<string,array<string>>")
        initial_state = _state(empty_map, F.array(_place(F.lit(""), root)))
        return F.aggregate(_depth_upper_bound(root), initial_state, expand_level)

    return bind_once(F.coalesce(content, F.lit("{}")), traverse)["found"]


def nodes_by_depth(node: Column) -> Column:
    """Return the ``pointer`` and ``node`` of each descendant, grouped by increasing depth."""

    def append_level(levels: Column, _: Column) -> Column:
        last_level = F.element_at(levels, -1)
        next_level = F.array(
            _child_nodes(last_level, lambda index: index.cast("string"))
        )
        return F.when(F.size(last_level) > 0, F.concat(levels, next_level)).otherwise(
            levels
        )

    def traverse(root: Column) -> Column:
        root_level = F.array(
            F.array(_place(F.lit(""), root).cast("struct<pointer:string,node:string>"))
        )
        return F.aggregate(_depth_upper_bound(root), root_level, append_level)

    return F.filter(
        bind_once(F.coalesce(node, F.lit("{}")), traverse), lambda _, depth: depth > 0
    )


def _depth_upper_bound(root: Column) -> Column:
    """Return a sequence from 1 to the number of opening brackets, an upper bound on the depth."""
    return F.sequence(F.lit(1), F.regexp_count(root, F.lit(r"[{\[]")))


def _state(values_by_pointer: Column, frontier: Column) -> Column:
    return F.struct(values_by_pointer.alias("found"), frontier.alias("unopened"))


def _group_by_pointer(scalars: Column) -> Column:
    def collect_values(pointer: Column, values: Column) -> Column:
        return F.filter(values, lambda _, index: scalars[index]["pointer"] == pointer)

    def build_map(values: Column) -> Column:
        pointers = F.array_distinct(scalars["pointer"])
        singletons = F.transform(values, lambda value: F.array(value))
        grouped = F.transform(pointers, lambda pointer: collect_values(pointer, values))
        value_arrays = F.when(F.size(pointers) == F.size(values), singletons).otherwise(
            grouped
        )
        return F.map_from_arrays(pointers, value_arrays)

    return bind_once(F.transform(scalars["node"], tagged_json.scalar_text), build_map)


def _child_nodes(parents: Column, format_index: Callable[[Column], Column]) -> Column:
    """Return the direct children of ``parents``; ``format_index`` maps array indices to segments."""

    def get_children(parent: Column) -> Column:
        def build_child(segment: Column, node: Column) -> Column:
            return _place(F.concat(parent["pointer"], F.lit("/"), segment), node)

        object_children = F.transform(
            F.map_entries(tagged_json.members(parent["node"])),
            lambda entry: build_child(
                escape_pointer_segment(entry["key"]), entry["value"]
            ),
        )
        array_children = F.transform(
            tagged_json.elements(parent["node"]),
            lambda node, i: build_child(format_index(i), node),
        )
        return F.coalesce(object_children, array_children, F.array())

    return F.flatten(F.transform(parents, get_children))


def escape_pointer_segment(name: Column) -> Column:
    """Escape a member name for use as a JSON pointer segment."""
    return F.replace(F.replace(name, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))


def _place(pointer: Column, node: Column) -> Column:
    return F.struct(pointer.alias("pointer"), node.alias("node"))
