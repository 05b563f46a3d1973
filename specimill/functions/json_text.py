"""Strict JSON parsing and simple serialization helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from specimill.functions.columns import bind_once

_MAX_PARSER_LIMIT = str(2**31 - 1)
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# A key that does not occur in real data, so the input cannot close the wrapper itself.
_WRAPPER_KEY = "frame_5d1c7b0e93a4"
_WRAPPER_PREFIX = f'{{"{_WRAPPER_KEY}":{{"value":['
_WRAPPER_SUFFIX = f'],"{_WRAPPER_KEY}":[]}}}}'
_VALUE_IF_WRAPPER_INTACT = f"""parsed -> CASE
    WHEN parsed.corrupt IS NULL
     AND map_keys(parsed.{_WRAPPER_KEY}) = array('value', '{_WRAPPER_KEY}')
     AND size(parsed.{_WRAPPER_KEY}['value']) = 1
    THEN parsed.{_WRAPPER_KEY}['value'][0] END"""

_DEDUPLICATE_KEYS_KEEP_LAST = """members -> CASE
    WHEN size(array_distinct(map_keys(members))) = size(members) THEN members
    ELSE map_from_entries(transform(
        array_distinct(map_keys(members)),
        name -> element_at(filter(map_entries(members), entry -> entry.key = name), -1))) END"""

_SHORTEST_NUMBER_REPR = r"""number -> get(filter(
    transform(
        array('%.14E', '%.15E', '%.16E'),
        form -> regexp_replace(printf(form, number), r'(\.\d+?)0*E\+?(-?)0*', '$1E$2')),
    spelling -> double(spelling) = number), 0)"""

# Maps the first three letters of a variant's SQL type to its JSON type.
_VARIANT_KINDS = """map(
    'STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',
    'VOI', 'null', 'BOO', 'boolean', 'OBJ', 'object', 'ARR', 'array')"""


def parse(text: Column, schema: str) -> Column:
    """Parse valid JSON with ``from_json``, without string or number length limits."""
    return F.from_json(text, schema, _relaxed_parser_options(schema))


def _relaxed_parser_options(schema: str) -> dict[str, str]:
    """Return options that lift the parser's limits on string length, number length and nesting.

    By default, input exceeding these limits is treated as malformed. Variants are built
    recursively, so they keep the nesting limit to prevent a stack overflow.
    ``tagged_json.parse_shallow`` handles input rejected by that limit.
    """
    limits = [
        "maxStringLen",
        "maxNumLen",
        *([] if "variant" in schema else ["maxNestingDepth"]),
    ]
    return dict.fromkeys(limits, _MAX_PARSER_LIMIT)


def parse_strict(text: Column, data_type: str) -> Column:
    """Parse text as ``data_type``; null unless it is exactly one valid JSON value of that type.

    ``from_json`` alone ignores trailing content and returns partial results for malformed input.
    To detect both, the text is embedded in a wrapper that stays intact only around a single value.
    Declare members that may hold any JSON type as ``variant``.
    """
    wrapped = F.concat(F.lit(_WRAPPER_PREFIX), text, F.lit(_WRAPPER_SUFFIX))
    schema = f"{_WRAPPER_KEY} map<string, array<{data_type}>>, corrupt string"
    parsed = F.from_json(
        wrapped, schema, _STRICT_OPTIONS | _relaxed_parser_options(schema)
    )
    return bind_once(parsed, _VALUE_IF_WRAPPER_INTACT)


def variant_kind(value: Column) -> Column:
    """Return a variant's JSON type, or null if the value is missing.

    The type is ``string``, ``number``, ``null``, ``boolean``, ``object`` or ``array``.
    """
    return F.expr(_VARIANT_KINDS)[F.substring(F.schema_of_variant(value), 1, 3)]


def variant_string(value: Column) -> Column:
    """Return a variant's string value, or null if it holds any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def deduplicate_map_keys(members: Column) -> Column:
    """Remove the duplicate map keys that ``from_json`` preserves, keeping the last value of each."""
    return bind_once(members, _DEDUPLICATE_KEYS_KEEP_LAST)


def to_json_without_nulls(value: Column) -> Column:
    """Serialize a struct to JSON, omitting null fields."""
    return F.to_json(value, {"ignoreNullFields": "true"})


def quoted(text: Column) -> Column:
    """Encode text as a JSON string literal, or as ``null`` for null input."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def format_member(name: Column, value_json: Column) -> Column:
    """Format ``"name":value`` from an already serialized JSON value; null if the value is null."""
    return F.concat(quoted(name), F.lit(":"), value_json)


def format_object(members: Column) -> Column:
    """Build a JSON object from an array of ``format_member`` strings, skipping nulls."""
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def double_text(number: Column) -> Column:
    """Format a double using its shortest round-trip representation, e.g. ``5.0`` or ``5.0E-4``.

    Before Java 19, the JVM formats some very large and very small numbers with extra digits
    (``2.0E23`` as ``1.9999999999999998E23``), which would make objects depend on the JVM version.
    """
    default_repr = number.cast("string")
    return F.when(
        default_repr.contains("E"), bind_once(number, _SHORTEST_NUMBER_REPR)
    ).otherwise(default_repr)
