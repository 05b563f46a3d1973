"""JSON Schema validation compiled to column expressions over ``tagged_json`` nodes.

Supports the validation keywords of drafts 4 to 2020-12, except dynamic references, which are
rejected rather than ignored. Annotations, including ``format``, are not validated. A ``$ref`` has
the form ``#/a/pointer`` within the same schema, and is prefixed with a name or ``$id`` to refer to
another registered schema.

References are inlined unless they are recursive or frequently used. Their targets are then
*memoized*: evaluated bottom-up against every value in the document, with each reference looking
up the result. Expression size therefore depends only on the schema, and documents may be nested
to any depth.
"""

from __future__ import annotations

import json
import operator
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

from specimill.functions import tagged_json
from specimill.functions.columns import bind_once
from specimill.functions.nested import nodes_by_depth, escape_pointer_segment
from specimill.functions.patterns import to_java_pattern

Schema = dict[str, Any] | bool

_UNSUPPORTED = {"$dynamicRef", "$recursiveRef"}
_OBJECT_KEYWORDS = (
    """required properties patternProperties additionalProperties propertyNames
    minProperties maxProperties dependencies dependentRequired dependentSchemas
    unevaluatedProperties""".split()
)
_ARRAY_KEYWORDS = """items prefixItems minItems maxItems uniqueItems contains
    unevaluatedItems""".split()
_MEMOIZATION_THRESHOLD = 8
_VIOLATIONS_TYPE = "array<struct<pointer:string,keyword:string>>"
_NO_VIOLATIONS = f"CAST(array() AS {_VIOLATIONS_TYPE})"
_EMPTY_MEMO_TABLE = f"CAST(map() AS map<string,map<string,{_VIOLATIONS_TYPE}>>)"


class SchemaError(ValueError):
    """Raised when a schema is invalid or unsupported."""


@dataclass(frozen=True)
class _ValidationContext:
    """The node being validated, the path to it, and the memoized results of its descendants."""

    node: Column
    pointer: Column
    root: str
    table: Column
    depth: int = 0
    links: tuple[tuple[str, int], ...] = ()

    def below(self, segment: Column, node: Column) -> _ValidationContext:
        pointer = F.concat(
            self.pointer, F.lit("/"), escape_pointer_segment(segment.cast("string"))
        )
        return replace(self, node=node, pointer=pointer, depth=self.depth + 1)

    def fails(self, keyword: str, condition: Column) -> Column:
        violation = F.struct(
            self.pointer.alias("pointer"), F.lit(keyword).alias("keyword")
        )
        return F.when(condition, F.array(violation))


class SchemaValidator:
    """Validates JSON nodes against schemas registered by name."""

    def __init__(self, schema_texts: dict[str, str]):
        by_name = {}
        for name, text in schema_texts.items():
            with suppress(json.JSONDecodeError):
                by_name[name] = json.loads(text)
        by_id = {
            str(schema["$id"]): schema for schema in by_name.values() if _has_id(schema)
        }
        self._schemas: dict[str, Schema] = by_id | by_name
        self._uses: Counter[str] = Counter()
        self._tabled: list[str] = []

    def violations(self, name: str, node: Column) -> Column:
        """Return the ``pointer`` and ``keyword`` of each violation of the named schema."""
        if name not in self._schemas:
            raise SchemaError(f"Schema {name!r} is not valid JSON")
        self._uses, self._tabled = Counter(), []

        def check_root(memo_table: Column) -> Column:
            ctx = _ValidationContext(
                node, F.lit(""), name, memo_table, links=((f"{name}#", 0),)
            )
            return F.array_distinct(self._check(self._schemas[name], ctx))

        try:
            violations, memoized_count = check_root(F.expr(_EMPTY_MEMO_TABLE)), 0
            while memoized_count < len(self._tabled):
                memoized_count = len(self._tabled)
                violations = bind_once(self._table_for(node, name), check_root)
            return violations
        except (AttributeError, TypeError) as error:
            raise SchemaError(
                f"Schema {name!r} has a keyword of the wrong shape"
            ) from error

    def _table_for(self, node: Column, root: str) -> Column:
        """Build the memo table of nested values' violations, keyed by pointer, then schema URI."""

        def add_level(memo_table: Column, level: Column) -> Column:
            def check_memoized_refs(item: Column) -> Column:
                ctx = _ValidationContext(
                    item["node"], item["pointer"], root, memo_table
                )
                entries = ((F.lit(uri), self._follow(uri, ctx)) for uri in self._tabled)
                return F.create_map(*(part for entry in entries for part in entry))

            level_results = F.map_from_arrays(
                level["pointer"], F.transform(level, check_memoized_refs)
            )
            return F.map_concat(level_results, memo_table)

        return F.aggregate(
            F.reverse(nodes_by_depth(node)), F.expr(_EMPTY_MEMO_TABLE), add_level
        )

    def _check(
        self, schema: Schema, ctx: _ValidationContext, parent_keyword: str = "not"
    ) -> Column:
        if isinstance(schema, bool):
            return _merge_violations([ctx.fails(parent_keyword, F.lit(not schema))])
        if unsupported := _UNSUPPORTED & schema.keys():
            raise SchemaError(
                f"Schema {ctx.root!r} uses unsupported keywords {sorted(unsupported)}"
            )
        return _merge_violations(
            [
                *_check_value_keywords(schema, ctx),
                *_check_string_keywords(schema, ctx),
                *_check_number_keywords(schema, ctx),
                *self._container_rules(schema, ctx),
                *self._combined_rules(schema, ctx),
            ]
        )

    def _holds(self, schema: Schema, ctx: _ValidationContext) -> Column:
        return F.size(self._check(schema, ctx)) == 0

    def _container_rules(
        self, schema: dict, ctx: _ValidationContext
    ) -> Iterator[Column]:
        """Yield object and array checks, parsing each container once and only when needed."""

        def if_present(
            rules: Callable[..., Iterable[Column]],
        ) -> Callable[[Column], Column]:
            return lambda children: F.when(
                children.isNotNull(), _merge_violations(rules(schema, ctx, children))
            )

        if schema.keys() & _OBJECT_KEYWORDS:
            yield bind_once(
                tagged_json.members(ctx.node), if_present(self._object_rules)
            )
        if schema.keys() & _ARRAY_KEYWORDS:
            yield bind_once(
                tagged_json.elements(ctx.node), if_present(self._array_rules)
            )

    def _object_rules(
        self, schema: dict, ctx: _ValidationContext, members: Column
    ) -> Iterator[Column]:
        def get_member_ctx(name: str | Column) -> _ValidationContext:
            return ctx.below(F.lit(name), members[name])

        def check_keys(
            predicate: Callable[[Column], Column], check: Callable[[Column], Column]
        ) -> Column:
            return F.flatten(
                F.transform(F.filter(F.map_keys(members), predicate), check)
            )

        def check_members(
            predicate: Callable[[Column], Column], subschema: Schema, keyword: str
        ) -> Column:
            return check_keys(
                predicate,
                lambda name: self._check(subschema, get_member_ctx(name), keyword),
            )

        def make_matcher(pattern: str) -> Callable[[Column], Column]:
            return lambda name: _matches_pattern(name, pattern)

        def is_undeclared(name: Column) -> Column:
            return ~_is_declared(schema, name)

        def is_unevaluated(name: Column) -> Column:
            def evaluates_property(subschema: dict, _: _ValidationContext) -> Column:
                catch_all_keywords = subschema.keys() & {
                    "additionalProperties",
                    "unevaluatedProperties",
                }
                return (
                    F.lit(True) if catch_all_keywords else _is_declared(subschema, name)
                )

            return ~self._is_evaluated(
                _drop_keyword(schema, "unevaluatedProperties"), ctx, evaluates_property
            )

        properties = schema.get("properties", {})
        patterns = schema.get("patternProperties", {})
        yield from _check_bounds(
            schema, ctx, F.size(members), "minProperties", "maxProperties"
        )
        for name in schema.get("required", []):
            yield get_member_ctx(name).fails(
                "required", ~F.map_contains_key(members, name)
            )
        for name, subschema in properties.items():
            violations = self._check(subschema, get_member_ctx(name), "properties")
            yield F.when(F.map_contains_key(members, name), violations)
        for pattern, subschema in patterns.items():
            yield check_members(make_matcher(pattern), subschema, "patternProperties")
        predicates = {
            "additionalProperties": is_undeclared,
            "unevaluatedProperties": is_unevaluated,
        }
        for keyword in filter(schema.__contains__, predicates):
            yield check_members(predicates[keyword], schema[keyword], keyword)
        if "propertyNames" in schema:
            yield check_keys(
                lambda name: ~self._holds(
                    schema["propertyNames"],
                    ctx.below(name, tagged_json.string_node(name)),
                ),
                lambda name: get_member_ctx(name).fails("propertyNames", F.lit(True)),
            )
        for keyword in ("dependencies", "dependentRequired", "dependentSchemas"):
            for name, dependency in schema.get(keyword, {}).items():
                subschema = (
                    {"required": dependency}
                    if isinstance(dependency, list)
                    else dependency
                )
                yield F.when(
                    F.map_contains_key(members, name),
                    self._check(subschema, ctx, keyword),
                )

    def _array_rules(
        self, schema: dict, ctx: _ValidationContext, elements: Column
    ) -> Iterator[Column]:
        prefix_schemas, items_keyword = _item_keywords(schema)

        def check_additional_item(node: Column, index: Column) -> Column:
            violations = self._check(
                schema[items_keyword], ctx.below(index, node), items_keyword
            )
            return _merge_violations([F.when(index >= len(prefix_schemas), violations)])

        def check_unevaluated_item(node: Column, index: Column) -> Column:
            def evaluates_item(subschema: dict, sub_ctx: _ValidationContext) -> Column:
                sub_prefix_schemas, sub_items_keyword = _item_keywords(subschema)
                if subschema.keys() & {sub_items_keyword, "unevaluatedItems"}:
                    return F.lit(True)
                matches_contains = self._holds(
                    subschema.get("contains", False), sub_ctx.below(index, node)
                )
                return (index < len(sub_prefix_schemas)) | matches_contains

            is_evaluated = self._is_evaluated(
                _drop_keyword(schema, "unevaluatedItems"), ctx, evaluates_item
            )
            item_ctx = ctx.below(index, node)
            violations = self._check(
                schema["unevaluatedItems"], item_ctx, "unevaluatedItems"
            )
            return _merge_violations([F.when(~is_evaluated, violations)])

        yield from _check_bounds(schema, ctx, F.size(elements), "minItems", "maxItems")
        for index, subschema in enumerate(prefix_schemas):
            item_ctx = ctx.below(F.lit(index), F.get(elements, index))
            yield F.when(
                F.size(elements) > index, self._check(subschema, item_ctx, "items")
            )
        if items_keyword in schema:
            yield F.flatten(F.transform(elements, check_additional_item))
        if "unevaluatedItems" in schema:
            yield F.flatten(F.transform(elements, check_unevaluated_item))
        if schema.get("uniqueItems"):
            # Variants serialize equal values identically, regardless of member order.
            values = F.try_parse_json(tagged_json.untag(ctx.node)).cast(
                "array<variant>"
            )
            distinct = F.array_distinct(
                F.transform(values, lambda value: F.to_json(value))
            )
            yield ctx.fails("uniqueItems", F.array_size(distinct) < F.size(elements))
        if "contains" in schema:
            matches = F.filter(
                elements,
                lambda node, index: self._holds(
                    schema["contains"], ctx.below(index, node)
                ),
            )
            if "minContains" not in schema:
                yield ctx.fails("contains", F.size(matches) == 0)
            yield from _check_bounds(
                schema, ctx, F.size(matches), "minContains", "maxContains"
            )

    def _combined_rules(
        self, schema: dict, ctx: _ValidationContext
    ) -> Iterator[Column]:
        if "$ref" in schema:
            yield self._follow(schema["$ref"], ctx)
        for subschema in schema.get("allOf", []):
            yield self._check(subschema, ctx, "allOf")
        if "anyOf" in schema:
            yield ctx.fails(
                "anyOf",
                ~_any(self._holds(subschema, ctx) for subschema in schema["anyOf"]),
            )
        if "oneOf" in schema:
            match_flags = [
                self._holds(subschema, ctx).cast("int") for subschema in schema["oneOf"]
            ]
            yield ctx.fails("oneOf", sum(match_flags, F.lit(0)) != 1)
        if "not" in schema:
            yield ctx.fails("not", self._holds(schema["not"], ctx))
        if "if" in schema:
            then, otherwise = (
                self._check(schema.get(keyword, True), ctx, keyword)
                for keyword in ("then", "else")
            )
            yield F.when(self._holds(schema["if"], ctx), then).otherwise(otherwise)

    def _is_evaluated(
        self,
        schema: Schema,
        ctx: _ValidationContext,
        predicate: Callable[[dict, _ValidationContext], Column],
    ) -> Column:
        """Return whether the schema or an applicable subschema evaluates a property or item.

        ``predicate`` performs this test for a single schema.
        """
        if isinstance(schema, bool):
            return F.lit(False)

        def is_evaluated_by(
            subschema: Schema, sub_ctx: _ValidationContext = ctx
        ) -> Column:
            return self._is_evaluated(subschema, sub_ctx, predicate)

        conditions = [
            predicate(schema, ctx),
            *map(is_evaluated_by, schema.get("allOf", [])),
        ]
        if "$ref" in schema:
            conditions.append(is_evaluated_by(*self._resolve(schema["$ref"], ctx)))
        for subschema in (*schema.get("anyOf", []), *schema.get("oneOf", [])):
            conditions.append(is_evaluated_by(subschema) & self._holds(subschema, ctx))
        for name, subschema in schema.get("dependentSchemas", {}).items():
            is_present = F.map_contains_key(
                tagged_json.members(ctx.node), name
            ).eqNullSafe(True)
            conditions.append(is_evaluated_by(subschema) & is_present)
        if "if" in schema:
            then, otherwise = (
                is_evaluated_by(schema.get(keyword, True))
                for keyword in ("then", "else")
            )
            matches_if = self._holds(schema["if"], ctx)
            conditions.append(
                F.when(matches_if, is_evaluated_by(schema["if"]) | then).otherwise(
                    otherwise
                )
            )
        return _any(conditions)

    def _follow(self, ref: str, ctx: _ValidationContext) -> Column:
        target, target_ctx = self._resolve(ref, ctx)
        uri, _ = target_ctx.links[-1]
        self._uses[uri] += 1
        if ctx.depth and uri not in self._tabled:
            if uri in dict(ctx.links) or self._uses[uri] > _MEMOIZATION_THRESHOLD:
                self._tabled.append(uri)
        if ctx.depth and uri in self._tabled:
            return ctx.table[ctx.pointer][uri]
        return self._check(target, target_ctx, "$ref")

    def _resolve(
        self, ref: str, ctx: _ValidationContext
    ) -> tuple[Schema, _ValidationContext]:
        root, _, pointer = ref.partition("#")
        root = root or ctx.root
        uri = f"{root}#{pointer}"
        if (uri, ctx.depth) in ctx.links:
            raise SchemaError(
                f"$ref {ref!r} in schema {ctx.root!r} leads back to itself"
            )
        try:
            target = self._schemas[root]
            for segment in (
                unquote(pointer).removeprefix("/").split("/") if pointer else []
            ):
                name = segment.replace("~1", "/").replace("~0", "~")
                target = target[int(name) if isinstance(target, list) else name]
        except (LookupError, TypeError, ValueError) as error:
            raise SchemaError(
                f"$ref {ref!r} in schema {ctx.root!r} leads nowhere"
            ) from error
        return target, replace(ctx, root=root, links=(*ctx.links, (uri, ctx.depth)))


def _has_id(schema: Any) -> bool:
    return isinstance(schema, dict) and "$id" in schema


def _drop_keyword(schema: dict, keyword: str) -> dict:
    return {name: value for name, value in schema.items() if name != keyword}


def _item_keywords(schema: dict) -> tuple[list[Schema], str]:
    """Return an array's prefix item schemas and the keyword that applies to the remaining items."""
    if isinstance(schema.get("items"), list):
        return schema["items"], "additionalItems"
    return schema.get("prefixItems", []), "items"


def _is_declared(schema: dict, name: Column) -> Column:
    pattern_matches = (
        _matches_pattern(name, pattern)
        for pattern in schema.get("patternProperties", {})
    )
    return _any([name.isin(list(schema.get("properties", {}))), *pattern_matches])


def _matches_pattern(text: Column, pattern: str) -> Column:
    try:
        return text.rlike(to_java_pattern(pattern))
    except ValueError as error:
        raise SchemaError(str(error)) from error


def _check_value_keywords(schema: dict, ctx: _ValidationContext) -> Iterator[Column]:
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        matches_type = tagged_json.kind(ctx.node).isin(allowed_types)
        if "integer" in allowed_types:
            matches_type |= (_cast_number(ctx.node) % 1).eqNullSafe(0)
        yield ctx.fails("type", ~matches_type)
    if "const" in schema:
        yield ctx.fails("const", ~_equals(ctx.node, schema["const"]))
    if "enum" in schema:
        string_nodes = [
            f"|{value}" for value in schema["enum"] if isinstance(value, str)
        ]
        non_string_matches = [
            _equals(ctx.node, value)
            for value in schema["enum"]
            if not isinstance(value, str)
        ]
        yield ctx.fails(
            "enum",
            ~_any([ctx.node.isin(string_nodes).eqNullSafe(True), *non_string_matches]),
        )


def _check_string_keywords(schema: dict, ctx: _ValidationContext) -> Iterator[Column]:
    if schema.keys() & {"minLength", "maxLength", "pattern"}:
        text = F.when(
            tagged_json.kind(ctx.node) == "string", tagged_json.scalar_text(ctx.node)
        )
        yield from _check_bounds(schema, ctx, F.length(text), "minLength", "maxLength")
        if "pattern" in schema:
            yield ctx.fails("pattern", ~_matches_pattern(text, schema["pattern"]))


def _check_number_keywords(schema: dict, ctx: _ValidationContext) -> Iterator[Column]:
    for keyword, exclusive_keyword, violates_inclusive, violates_exclusive in (
        ("minimum", "exclusiveMinimum", operator.lt, operator.le),
        ("maximum", "exclusiveMaximum", operator.gt, operator.ge),
    ):
        # The exclusive keyword is a boolean modifier in draft 4 and a numeric bound in later drafts.
        if keyword in schema:
            violates_bound = (
                violates_exclusive
                if schema.get(exclusive_keyword) is True
                else violates_inclusive
            )
            yield ctx.fails(
                keyword,
                _apply_numeric_predicate(ctx.node, violates_bound, schema[keyword]),
            )
        if not isinstance(schema.get(exclusive_keyword, False), bool):
            yield ctx.fails(
                exclusive_keyword,
                _apply_numeric_predicate(
                    ctx.node, violates_exclusive, schema[exclusive_keyword]
                ),
            )
    if "multipleOf" in schema:
        has_remainder = _apply_numeric_predicate(
            ctx.node,
            lambda number, divisor: number % divisor != 0,
            schema["multipleOf"],
        )
        yield ctx.fails("multipleOf", has_remainder)


def _check_bounds(
    schema: dict,
    ctx: _ValidationContext,
    count: Column,
    min_keyword: str,
    max_keyword: str,
) -> Iterator[Column]:
    if min_keyword in schema:
        yield ctx.fails(min_keyword, count < schema[min_keyword])
    if max_keyword in schema:
        yield ctx.fails(max_keyword, count > schema[max_keyword])


def _equals(node: Column, value: Any) -> Column:
    """Return whether a node equals a JSON value. The result is never null.

    Numbers are compared by value, and member order is ignored.
    """
    if value is None:
        return node.isNull()
    if isinstance(value, bool):
        return node.eqNullSafe(str(value).lower())
    if isinstance(value, str):
        return node.eqNullSafe(tagged_json.string_node(F.lit(value)))
    if isinstance(value, list):
        children = tagged_json.elements(node)
        matches = [
            _equals(F.get(children, index), item) for index, item in enumerate(value)
        ]
    elif isinstance(value, dict):
        children = tagged_json.members(node)
        matches = [
            F.map_contains_key(children, k) & _equals(children[k], item)
            for k, item in value.items()
        ]
    else:
        return _apply_numeric_predicate(node, operator.eq, value).eqNullSafe(True)
    return reduce(operator.and_, matches, F.size(children).eqNullSafe(len(value)))


def _cast_number(node: Column, data_type: str = "double") -> Column:
    is_number = tagged_json.kind(node) == "number"
    return F.when(is_number, tagged_json.scalar_text(node).try_cast(data_type))


def _apply_numeric_predicate(
    node: Column, predicate: Callable[[Column, Column], Column], operand: float
) -> Column:
    """Apply ``predicate`` to the node's numeric value and ``operand``.

    Uses decimals if both values fit, so that 0.3 is a multiple of 0.1, and doubles otherwise.
    """
    literal = F.lit(str(operand))
    decimals = _cast_number(node, "decimal(38,18)"), literal.try_cast("decimal(38,18)")
    doubles = _cast_number(node), literal.cast("double")
    fits_decimal = (decimals[0].cast("double") == doubles[0]) & (
        decimals[1].cast("double") == doubles[1]
    )
    return F.when(fits_decimal, predicate(*decimals)).otherwise(predicate(*doubles))


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def _merge_violations(violation_arrays: Iterable[Column]) -> Column:
    """Concatenate arrays of violations, skipping null arrays."""
    return F.flatten(
        F.array_compact(F.array(F.expr(_NO_VIOLATIONS), *violation_arrays))
    )
