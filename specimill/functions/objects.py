"""Build, parse and edit the JSON text of objects.

An object has an ``id``, a ``type``, a ``content`` and optionally ``metadata`` and ``payloads``.
It is *readable* if its entire text is a JSON object whose ``id`` is a string. Its *content fields*
are the members of ``content`` that hold a string or a number, and a field's *text* is the
string value or the original numeric literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from specimill.functions import json_text, tagged_json
from specimill.functions.columns import backticked, bind_once
from specimill.model import LoadStamp

_MEMBER_TYPES = {
    "type": "string",
    "content": "map<string,variant>",
    "metadata": (
        "struct<createdBy:string,createdOn:bigint,modifiedBy:string,modifiedOn:bigint,txnId:bigint>"
    ),
    "payloads": "array<string>",
}


def new_metadata(load_stamp: LoadStamp) -> Column:
    """Build the metadata struct for a new object from ``load_stamp``."""
    time_ms = F.lit(load_stamp.time_ms).cast("bigint")
    user = F.lit(load_stamp.user)
    return F.struct(
        time_ms.alias("createdOn"),
        user.alias("createdBy"),
        time_ms.alias("modifiedOn"),
        user.alias("modifiedBy"),
        F.lit(load_stamp.txn_id).cast("bigint").alias("txnId"),
        F.create_map().cast("map<string,string>").alias("internalMetadata"),
    )


def build_envelope(
    identifier: Column,
    object_type: Column,
    content_json: Column,
    metadata: Column | None = None,
) -> Column:
    """Wrap already serialized JSON content in an object envelope."""
    parts = [
        F.lit('{"id":'),
        json_text.quoted(identifier),
        F.lit(',"type":'),
        json_text.quoted(object_type),
        F.lit(',"content":'),
        content_json,
    ]
    if metadata is not None:
        parts += [F.lit(',"metadata":'), json_text.to_json_without_nulls(metadata)]
    return F.concat(*parts, F.lit("}"))


def object_id(text: Column) -> Column:
    """Extract the object's id, which is null if and only if the text is not readable."""
    parsed = tagged_json.parse_shallow(text, "struct<id:variant>")
    return bind_once(parsed["id"], json_text.variant_string)


def parse_object(text: Column, *members: str) -> Column:
    """Parse ``id`` and the given top-level members into a struct; null if the text is not readable.

    Other members are skipped without decoding, and a member of the wrong type is null. For arrays
    and objects inside ``content``, only the JSON type is reliable; use ``content_node`` for values.
    """
    fields_ddl = ",".join(
        ["id:variant", *(f"{name}:{_MEMBER_TYPES[name]}" for name in members)]
    )
    parsed = tagged_json.parse_shallow(text, f"struct<{fields_ddl}>")

    def normalize_if_readable(record: Column) -> Column:
        identifier = json_text.variant_string(record["id"])
        result = record.withField("id", identifier)
        if "content" in members:
            result = result.withField(
                "content", json_text.deduplicate_map_keys(record["content"])
            )
        return F.when(identifier.isNotNull(), result)

    return bind_once(parsed, normalize_if_readable)


def content_node(text: Column) -> Column:
    """Return a readable object's full content, of any JSON type, as a ``tagged_json`` node."""
    return tagged_json.members(tagged_json.tag(text))["content"]


def field_texts(text: Column) -> Column:
    """Return a map from content field name to text for a readable object."""

    def parse_content(source: Column) -> Column:
        return json_text.parse(tagged_json.tag(source), "content map<string,string>")[
            "content"
        ]

    nodes = F.coalesce(
        parse_content(text), parse_content(tagged_json.truncate_nesting(text))
    )
    fields = F.map_filter(
        json_text.deduplicate_map_keys(nodes),
        lambda _, node: tagged_json.is_string_or_number(node),
    )
    field_map = F.transform_values(
        fields, lambda _, node: tagged_json.scalar_text(node)
    )
    return F.coalesce(field_map, F.create_map())


def field_text(text: Column, content: Column, name: str) -> Column:
    """Return the text of one content field, given the object's JSON and its parsed ``content``.

    The JSON is only reparsed for numbers, to recover the original literal.
    """
    schema = f"content struct<{backticked(name)}:string>"
    node = json_text.parse(tagged_json.tag(text), schema)["content"][name]
    is_number = json_text.variant_kind(content[name]) == "number"
    return F.coalesce(
        json_text.variant_string(content[name]),
        F.when(is_number, F.substring_index(node, "|", 1)),
    )


def field_count(content: Column) -> Column:
    """Count the content fields in a parsed ``content``, returning 0 if it is null."""
    fields = F.filter(
        F.map_values(content),
        lambda value: json_text.variant_kind(value).isin("string", "number"),
    )
    return F.coalesce(F.array_size(fields), F.lit(0))


def sort_by_field_name(field_map: Column) -> Column:
    """Convert a field map to a sorted array of entries so that it can be compared with ``==``."""
    return F.sort_array(F.map_entries(field_map))


def content_digest(field_map: Column) -> Column:
    """Hash a field map with SHA-256 so that joins can compare content without shuffling it."""
    return F.unhex(F.sha2(F.to_json(sort_by_field_name(field_map)), 256))


def tidy_payloads(text: Column) -> Column:
    """Drop ``payloadsToDelete`` and empty ``payloads`` from a readable object, as updates do."""
    retained_members = F.map_filter(
        tagged_json.members(tagged_json.tag(text)),
        lambda name, node: (name != "payloadsToDelete")
        & ~((name == "payloads") & node.eqNullSafe("[]")),
    )
    # Member names may use Unicode escapes. Most objects match neither pattern and are unchanged.
    may_have_payloads = text.rlike(r"payloads|\\u00[67]")
    cleaned_json = tagged_json.untag(tagged_json.object_node(retained_members))
    return F.when(may_have_payloads, cleaned_json).otherwise(text)


def change_id(
    text: Column, old_id: Column, new_id: Column, **overrides: Column
) -> Column:
    """Replace ``old_id`` with ``new_id`` in a readable object's ``id`` and ``content.id``.

    Non-null strings in ``overrides`` replace the values of the content members they name.
    """

    def replace_id(name: Column, node: Column) -> Column:
        is_old_id = (name == "id") & (node == tagged_json.string_node(old_id))
        return F.when(is_old_id, tagged_json.string_node(new_id)).otherwise(node)

    def update_content_member(name: Column, node: Column) -> Column:
        candidates = (
            tagged_json.string_node(F.when(name == key, overrides[key]))
            for key in overrides
        )
        return F.coalesce(*candidates, replace_id(name, node))

    def update_envelope_member(name: Column, node: Column) -> Column:
        content = tagged_json.object_node(
            F.transform_values(tagged_json.members(node), update_content_member)
        )
        first_override = F.coalesce(*overrides.values(), F.lit(None))
        may_need_update = node.contains('"id"') | first_override.isNotNull()
        is_content = (name == "content") & node.startswith("{")
        return F.when(is_content & may_need_update, content).otherwise(
            replace_id(name, node)
        )

    nodes = F.transform_values(
        tagged_json.members(tagged_json.tag(text)), update_envelope_member
    )
    return tagged_json.untag(tagged_json.object_node(nodes))
