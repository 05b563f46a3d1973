"""Build and parse search documents.

A search document maps field names to lists of strings; a field's *value* is the first element.
It contains the object's content keyed by *pointers* (``/`` plus the field name), system fields,
a truncated ``sort_`` field for each of those, a few constants and a catch-all list for full-text
search. A document is *readable* if its entire text is a JSON object whose ``id`` is a list
starting with a string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from specimill.functions import json_text, tagged_json, times
from specimill.functions.columns import backticked, bind_once

# The naming rules and constant fields that the search service expects of every document.
POINTER_PREFIX = "/"
SORT_PREFIX = "sort_"
SORT_KEY_LENGTH = 1024
CATCH_ALL_FIELD = "internal.all"
CREATED_ON = "metadata/createdOn"
MODIFIED_ON = "metadata/modifiedOn"
CONSTANT_FIELDS = {
    "valid": "true",
    "aclRead": "missing",
    "aclWrite": "missing",
    "indexVersion": "1",
}

# from_json coerces non-string elements of an array<string> to text. An id that does not look
# like a coerced value must have been a JSON string.
_FIELDS_IF_STRING_ID = r"""fields -> CASE
    WHEN get(fields['id'], 0) NOT RLIKE r'^(["\[{]|([-\d.E]+|true|false)$)' THEN fields END"""


def system_fields(
    object_id: Column, object_type: Column, metadata: Column, indexed_at: int | Column
) -> dict[str, Column]:
    """Return an expression for each system field; null where the source value is missing."""
    created = metadata["createdOn"]
    modified = metadata["modifiedOn"]
    created_text = created.cast("string")
    modified_text = modified.cast("string")
    return {
        "id": object_id,
        "type": object_type,
        "objatt_type": object_type,
        "objcreated": times.compact_text(created),
        "objmodified": times.compact_text(modified),
        "dtindexed": times.compact_text(F.lit(indexed_at).cast("bigint")),
        "objatt_internal.created": created_text,
        "objatt_internal.modified": modified_text,
        CREATED_ON: created_text,
        MODIFIED_ON: modified_text,
    }


def document_map(pointer_map: Column, system_cols: dict[str, Column]) -> Column:
    """Build the full document map from system fields and a map of pointers to string lists."""
    system_map = F.map_from_arrays(
        F.lit(list(system_cols)), F.array(*system_cols.values())
    )
    non_null = F.map_filter(system_map, lambda _, value: value.isNotNull())
    system_entries = F.map_entries(
        F.transform_values(non_null, lambda _, text: F.array(text))
    )
    constants = ", ".join(
        f"'{name}', array('{text}')" for name, text in CONSTANT_FIELDS.items()
    )

    def with_sort_field(field: Column) -> Column:
        sort_key = F.array(F.substring(field["value"][0], 1, SORT_KEY_LENGTH))
        return F.array(
            field, _map_entry(F.concat(F.lit(SORT_PREFIX), field["key"]), sort_key)
        )

    def build_entries(content: Column) -> Column:
        timestamps = F.array_compact(
            F.array(system_cols[CREATED_ON], system_cols[MODIFIED_ON])
        )
        catch_all = _map_entry(
            F.lit(CATCH_ALL_FIELD),
            F.concat(F.flatten(F.map_values(content)), timestamps),
        )
        return F.concat(
            F.flatten(
                F.transform(
                    F.concat(F.map_entries(content), system_entries), with_sort_field
                )
            ),
            F.map_entries(F.expr(f"map({constants})")),
            F.filter(F.array(catch_all), lambda field: F.size(field["value"]) > 0),
        )

    return F.map_from_entries(bind_once(pointer_map, build_entries))


def _map_entry(name: Column, values: Column) -> Column:
    return F.struct(name.alias("key"), values.alias("value"))


def document_from_columns(names: Sequence[str]) -> Column:
    """Build document JSON from string columns named after its pointers and system fields.

    Produces the same document as ``document_map`` but is much faster because it builds no maps.
    """
    fields = [f"array('{text}') AS {name}" for name, text in CONSTANT_FIELDS.items()]
    for name in names:
        column = backticked(name)
        sort_column = backticked(SORT_PREFIX + name)
        sort_key = f"substring({column}, 1, {SORT_KEY_LENGTH})"
        fields.append(f"if({column} IS NULL, NULL, array({column})) AS {column}")
        fields.append(f"if({column} IS NULL, NULL, array({sort_key})) AS {sort_column}")
    pointers = [name for name in names if name.startswith(POINTER_PREFIX)]
    text_cols = ", ".join(
        backticked(name) for name in [*pointers, CREATED_ON, MODIFIED_ON]
    )
    catch_all = (
        f"if(coalesce({text_cols}) IS NULL, NULL, array_compact(array({text_cols})))"
    )
    fields.append(f"{catch_all} AS {backticked(CATCH_ALL_FIELD)}")
    return json_text.to_json_without_nulls(F.expr(f"struct({', '.join(fields)})"))


def to_pointer_map(content: Column) -> Column:
    """Convert a map of content field strings to a map of pointers to single-element lists."""
    arrays = F.transform_values(content, lambda _, text: F.array(text))
    return F.transform_keys(
        arrays, lambda name, _: F.concat(F.lit(POINTER_PREFIX), name)
    )


def parse_document(text: Column, names: Sequence[str] | None = None) -> Column:
    """Parse a document into a map of field names to lists; null if the text is not readable.

    If ``names`` is given, only those fields and ``id`` are decoded and returned.
    Members that are not lists map to null.
    """
    if names is None:
        return _parse_all_fields(text)
    return _parse_fields(text, list(dict.fromkeys(["id", *names])))


def _parse_all_fields(text: Column) -> Column:
    def parse_array(_: Column, node: Column) -> Column:
        values = json_text.parse(tagged_json.untag(node), "array<string>")
        return F.when(node.startswith("["), values)

    fields = json_text.deduplicate_map_keys(
        json_text.parse_strict(text, "map<string,array<string>>")
    )
    fallback_fields = F.transform_values(
        tagged_json.members(tagged_json.tag(text)), parse_array
    )
    fallback = F.when(document_id(text).isNotNull(), fallback_fields)
    return F.coalesce(bind_once(fields, _FIELDS_IF_STRING_ID), fallback)


def _parse_fields(text: Column, names: list[str]) -> Column:
    named_schema = ",".join(f"{backticked(name)}:variant" for name in names)
    # Spark resolves struct fields case-insensitively, so address them by position.
    aliases = [f"slot{index}" for index in range(len(names))]
    positional_schema = ",".join(f"{alias}:variant" for alias in aliases)
    parsed = tagged_json.parse_shallow(text, f"struct<{named_schema}>").cast(
        f"struct<{positional_schema}>"
    )

    def to_map(members: Column) -> Column:
        arrays = F.array(
            *(members[alias].try_cast("array<string>") for alias in aliases)
        )
        is_readable = _first_string(members[aliases[0]]).isNotNull()
        return F.when(is_readable, F.map_from_arrays(F.lit(names), arrays))

    return bind_once(parsed, to_map)


def document_id(text: Column) -> Column:
    """Extract the document id; null if and only if the text is not readable."""
    return _first_string(tagged_json.parse_shallow(text, "struct<id:variant>")["id"])


def _first_string(values: Column) -> Column:
    return bind_once(
        F.try_variant_get(values, "$[0]", "variant"), json_text.variant_string
    )


def get_field_value(document: Column, name: str | Column) -> Column:
    """Return a field's first value from a parsed document; null if it is missing or empty."""
    return F.get(document[name], 0)


def modified_on(document: Column) -> Column:
    """Return the last-modified time of a parsed document's source object, in epoch milliseconds."""
    return get_field_value(document, MODIFIED_ON).try_cast("bigint")


def indexed_pointers(document: Column) -> Column:
    """Return a fully parsed document's content as a map of pointers to string lists."""
    return F.map_filter(document, lambda name, _: name.startswith(POINTER_PREFIX))


def indexed_texts(document: Column) -> Column:
    """Return a fully parsed document's flat content as a map of field names to strings."""
    values = F.transform_values(
        indexed_pointers(document), lambda _, texts: F.get(texts, 0)
    )
    return F.transform_keys(values, lambda name, _: F.substr(name, F.lit(2)))


def total_characters(document: Column) -> Column:
    """Count the characters in all values of a fully parsed document."""
    values = F.flatten(F.array_compact(F.map_values(document)))
    return F.length(F.array_join(values, "")).cast("bigint")
