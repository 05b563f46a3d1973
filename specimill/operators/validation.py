"""Validate stored objects against the schemas registered for their types."""

from __future__ import annotations

import logging
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimill.functions import json_text, objects
from specimill.functions.columns import first_match
from specimill.functions.json_schema import SchemaError, SchemaValidator
from specimill.model import DATASET_FIELD, LINK_FIELD, NAME_FIELD, OCCURRENCE_TYPE
from specimill.operators import lookups
from specimill.operators.changes import RowSource
from specimill.operators.grouping import broadcast_if_small
from specimill.operators.parsing import (
    content_field,
    with_column_no_pushdown,
    with_parsed_object,
)
from specimill.scratch import materialize

_TYPES_PER_PLAN = 25
_LOG = logging.getLogger(__name__)
_FLAT_SCHEMA = "required array<string>, properties map<string,struct<type:string,maxLength:bigint>>"


def find_flat_violations(store: DataFrame, type_schemas: DataFrame) -> DataFrame:
    """Return ``row_key``, ``rule`` and ``field`` for each violation of the flat content rules.

    The rules are ``required``, ``type`` and ``max_length``; null fields are treated as missing.
    Objects that cannot be validated are reported as ``unreadable`` or ``unknown_type`` instead.
    """
    content = F.col("object.content")

    def build_violation(rule: Column, field: Column) -> Column:
        return F.struct(rule.alias("rule"), field.alias("field"))

    def check_required(name: Column) -> Column:
        is_missing = content[name].isNull() | F.is_variant_null(content[name])
        return build_violation(F.when(is_missing, "required"), name)

    def check_property(entry: Column) -> Column:
        value = content[entry["key"]]
        field_schema = entry["value"]
        rule = first_match(
            (
                ~json_text.variant_kind(value).isin(
                    F.lit("null"), field_schema["type"]
                ),
                "type",
            ),
        )
        too_long = F.length(json_text.variant_string(value)) > field_schema["maxLength"]
        return F.array(
            build_violation(rule, entry["key"]),
            build_violation(F.when(too_long, "max_length"), entry["key"]),
        )

    required = F.coalesce(F.array_distinct("schema.required"), F.array())
    properties = F.coalesce(F.map_entries("schema.properties"), F.array())
    skip_reason = first_match(
        (F.isnull("object"), "unreadable"), (F.isnull("type_name"), "unknown_type")
    )
    rule_violations = F.concat(
        F.transform(required, check_required),
        F.flatten(F.transform(properties, check_property)),
    )
    violations = F.when(skip_reason.isNull(), rule_violations).otherwise(
        F.array(build_violation(skip_reason, F.lit("")))
    )
    schemas = type_schemas.select(
        "type_name", F.from_json("schema_json", _FLAT_SCHEMA).alias("schema")
    )
    return (
        with_parsed_object(
            lookups.filter_non_null_rows(store), "object_json", "type", "content"
        )
        .join(
            broadcast_if_small(schemas),
            F.col("object.type") == F.col("type_name"),
            "left",
        )
        .select("row_key", F.inline(violations))
        .where(F.isnotnull("rule"))
    )


def find_schema_violations(store: RowSource, type_schemas: DataFrame) -> DataFrame:
    """Return ``row_key``, ``object_type``, ``pointer`` and ``keyword`` per JSON schema violation.

    Each schema compiles to one column expression, so the store is validated without a shuffle.
    Objects that cannot be validated get the keyword ``unreadable``, ``unknown_type`` or
    ``unusable_schema``; schema errors are logged. If there are too many types for one query plan,
    the parsed content is materialized and the types in use are validated in batches.
    """
    schemas_by_type = dict(
        type_schemas.select("type_name", "schema_json").toLocalIterator()
    )
    validator = SchemaValidator(schemas_by_type)
    object_type = F.col("object_type")

    def parse_content(df: DataFrame) -> DataFrame:
        node = F.when(F.isnotnull("object"), objects.content_node(F.col("object_json")))
        typed = with_parsed_object(
            lookups.filter_non_null_rows(df), "object_json", "type"
        )
        return with_column_no_pushdown(typed, "content", node).selectExpr(
            "row_key",
            "object IS NULL AS unreadable",
            "object.type AS object_type",
            "content",
        )

    def mark_skipped(reason: Column) -> Column:
        return F.array(F.struct(F.lit("").alias("pointer"), reason.alias("keyword")))

    def build_check(type_name: str) -> Column:
        try:
            violations = validator.violations(type_name, F.col("content"))
        except SchemaError as error:
            _LOG.warning("Objects of type %r are not validated: %s", type_name, error)
            violations = mark_skipped(F.lit("unusable_schema"))
        return F.when(object_type == type_name, violations)

    def apply_checks(df: DataFrame, *checks: Column) -> DataFrame:
        return df.select("row_key", object_type, F.inline(F.coalesce(*checks)))

    fallback = mark_skipped(
        F.when(F.col("unreadable"), "unreadable").otherwise("unknown_type")
    )
    if len(schemas_by_type) <= _TYPES_PER_PLAN:
        schema_checks = [build_check(name) for name in schemas_by_type]
        return store.transform(
            lambda df: apply_checks(parse_content(df), *schema_checks, fallback)
        )

    parsed = materialize(
        store.transform(parse_content).sortWithinPartitions(object_type)
    )
    known_types = broadcast_if_small(
        type_schemas.selectExpr("type_name AS object_type")
    )
    used_types = (
        parsed.select(object_type)
        .distinct()
        .join(known_types, "object_type", "left_semi")
        .collect()
    )
    batches = batched(sorted(name for (name,) in used_types), _TYPES_PER_PLAN)
    reports = (
        apply_checks(parsed.where(object_type.isin(*batch)), *map(build_check, batch))
        for batch in batches
    )
    unregistered = apply_checks(
        parsed.drop("content").join(known_types, "object_type", "left_anti"), fallback
    )
    return reduce(DataFrame.union, map(materialize, reports), unregistered)


def dangling_links(
    store: RowSource, modulus: int, field: str = LINK_FIELD
) -> DataFrame:
    """``id``, ``object_type`` and ``missing_id`` of sound objects whose link leads nowhere.

    Annotations and loans name their specimen in ``field``, and the store does not keep that
    specimen from being deleted, withdrawn or given a new id.
    """
    details = {"object_type": F.col("object.type"), "missing_id": content_field(field)}
    links = lookups.get_valid_object_details(
        store, modulus, "type", "content", **details
    )
    existing_ids = lookups.get_existing_ids(store, modulus).toDF("missing_id")
    dangling = links.where(F.isnotnull("missing_id")).join(
        existing_ids, "missing_id", "left_anti"
    )
    return dangling.select("id", *details)


def compute_name_limit_impact(
    store: DataFrame, modulus: int, limit: int, new_limit: int
) -> DataFrame:
    """Count, per dataset, occurrences that are invalid now or newly invalid under ``new_limit``."""
    name = json_text.variant_string(F.col("object.content")[NAME_FIELD])
    length = F.col("name_length")
    return (
        lookups.get_valid_objects(store, modulus, "type", "content")
        .where(F.col("object.type") == OCCURRENCE_TYPE)
        .withColumns(
            {"dataset_key": content_field(DATASET_FIELD), "name_length": F.length(name)}
        )
        .groupBy("dataset_key")
        .agg(
            F.count("*").alias("objects"),
            F.count_if(length.isNull() | (length > limit)).alias("invalid_now"),
            F.count_if(length.between(new_limit + 1, limit)).alias("newly_invalid"),
            F.max(length).alias("longest_name"),
        )
    )
