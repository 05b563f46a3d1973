"""Parse and rebuild JSON while preserving its numeric literals.

Spark's parsers turn ``1.50`` into ``1.5`` and ``5.0`` into ``5``, but numbers are indexed and
compared by their original text. ``tag`` therefore encodes each number ``n`` as the string ``"n|"``
and each string value ``"s"`` as ``"|s"``. ``from_json`` can then split any level into *nodes*
losslessly, and a node's first character identifies its type:

    |text   string         {...}   object, still tagged      true, false   boolean
    1.50|   number         [...]   array, still tagged       SQL null      null

The input must be valid JSON; use ``json_text.parse_strict`` to check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from specimill.functions import json_text
from specimill.functions.columns import bind_once

# Possessive quantifiers keep matching linear and avoid stack overflows on long inputs.
_STRING_BODY = r'(?>[^"\\]*)(?:\\.[^"\\]*)*+'
_MEMBER_NAME = rf'"{_STRING_BODY}"\s*+:'
_NUMBER = r"-?\d[\d.eE+-]*+"
_NEXT_VALUE = rf'\G((?:[^"\d-]++|{_MEMBER_NAME})*+)(?:"({_STRING_BODY})"|({_NUMBER}))'
_NEXT_TAGGED_VALUE = (
    rf'\G((?:[^"]++|{_MEMBER_NAME})*+)"(?:({_NUMBER})\|"|\|({_STRING_BODY})("))'
)

_BRACKET_OR_RUN = r'(?s)[{}\[\]]|(?:"(?:[^"\\]++|\\.)*+"|[^"{}\[\]]++)++'
# Pair each token with its nesting depth, computed as a prefix sum with doubling strides.
_WITH_DEPTHS = """pieces -> zip_with(pieces, aggregate(
        transform(sequence(0, int(log2(size(pieces)))), power -> shiftleft(1, power)),
        transform(pieces, piece -> int(piece IN ('{', '[')) - int(piece IN ('}', ']'))),
        (sums, stride) -> transform(sums, (sum, at) -> sum + nvl(get(sums, at - stride), 0))),
    (piece, depth) -> named_struct('text', piece, 'depth', depth - int(piece IN ('{', '['))))"""
_IF_IN_TOP_TWO_LEVELS = "piece -> if(piece.depth <= 2, piece.text, '')"
_INNER_CONTAINERS_AS_STRINGS = r"""piece -> CASE
    WHEN piece.depth > 1
        THEN regexp_replace(translate(piece.text, '\t\r\n', ''), r'["\\]', r'\\$0')
    WHEN piece.depth = 1 AND piece.text IN ('{', '[') THEN concat('"', piece.text)
    WHEN piece.depth = 1 AND piece.text IN ('}', ']') THEN concat(piece.text, '"')
    ELSE piece.text END"""

_KIND_BY_FIRST_CHAR = (
    "map('|', 'string', '{', 'object', '[', 'array', 't', 'boolean', 'f', 'boolean')"
)


def tag(text: Column) -> Column:
    """Convert the text of a JSON object or array to a tagged node."""
    return F.regexp_replace(text, _NEXT_VALUE, '$1"$3|$2"')


def untag(node: Column) -> Column:
    """Convert an object or array node back to plain JSON text."""
    return F.regexp_replace(node, _NEXT_TAGGED_VALUE, "$1$2$4$3$4")


def kind(node: Column) -> Column:
    """Return the type: ``string``, ``number``, ``null``, ``boolean``, ``object`` or ``array``."""
    json_type = F.coalesce(
        F.expr(_KIND_BY_FIRST_CHAR)[F.substring(node, 1, 1)], F.lit("number")
    )
    return F.when(node.isNull(), "null").otherwise(json_type)


def is_container(node: Column) -> Column:
    """Return whether the node is an object or an array."""
    return node.startswith("{") | node.startswith("[")


def is_string_or_number(node: Column) -> Column:
    """Return whether the node is a string or a number."""
    return node.startswith("|") | node.endswith("|")


def members(node: Column) -> Column:
    """Return an object's child nodes keyed by member name, or null for other types."""
    parsed = _split(node, "map<string,string>")
    return F.when(node.startswith("{"), json_text.deduplicate_map_keys(parsed))


def elements(node: Column) -> Column:
    """Return an array's child nodes, or null for other types."""
    return F.when(node.startswith("["), _split(node, "array<string>"))


def _split(node: Column, data_type: str) -> Column:
    """Parse one level, quoting inner containers if they exceed the parser's 1000-level limit."""
    quoted = _rewrite_by_depth(node, _INNER_CONTAINERS_AS_STRINGS)
    return F.coalesce(
        json_text.parse(node, data_type), json_text.parse(quoted, data_type)
    )


def _rewrite_by_depth(text: Column, sql_lambda: str) -> Column:
    """Rewrite each token (a bracket or the text between brackets) based on its nesting depth."""
    tokens = bind_once(
        F.regexp_extract_all(text, F.lit(_BRACKET_OR_RUN), 0), _WITH_DEPTHS
    )
    return F.array_join(F.call_function("transform", tokens, F.expr(sql_lambda)), "")


def scalar_text(node: Column) -> Column:
    """Return a scalar's text: the decoded string, original numeric literal, ``true`` or ``false``."""
    return F.when(node.startswith("|"), F.substr(node, F.lit(2))).otherwise(
        F.substring_index(node, "|", 1)
    )


def string_node(text: Column) -> Column:
    """Build a string node."""
    return F.concat(F.lit("|"), text)


def object_node(nodes: Column) -> Column:
    """Build an object node from a map in the format that ``members`` returns."""

    def serialize_member(entry: Column) -> Column:
        node = entry["value"]
        value_json = F.when(~is_string_or_number(node), node).otherwise(
            json_text.quoted(node)
        )
        return json_text.format_member(entry["key"], value_json)

    return json_text.format_object(F.transform(F.map_entries(nodes), serialize_member))


def truncate_nesting(text: Column) -> Column:
    """Empty the containers below the top two levels of tagged or plain JSON text."""
    return _rewrite_by_depth(text, _IF_IN_TOP_TWO_LEVELS)


def parse_shallow(text: Column, data_type: str) -> Column:
    """Parse the top two levels of an object or array of objects; null unless all the text is valid.

    A member of the wrong type is null. Variants do not support duplicate keys or very deep
    nesting, so text that fails to parse is retried after ``truncate_nesting``.
    """
    validation_schema = (
        "array<struct<_:string>>"
        if data_type.startswith("array")
        else "struct<_:string>"
    )
    is_valid = json_text.parse_strict(text, validation_schema).isNotNull()
    fallback = json_text.parse(truncate_nesting(text), data_type)
    return F.coalesce(
        json_text.parse_strict(text, data_type), F.when(is_valid, fallback)
    )
