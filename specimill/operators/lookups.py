"""Id lookups and full scans over a store.

An id *exists* if the row at its expected key has a non-null ``object_json``. A row, and its object,
is *valid* if the object is parseable and the row key is the expected key for the object's own id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimill.functions import keys
from specimill.functions.columns import first_match
from specimill.operators.changes import RowSource
from specimill.operators.grouping import with_skew_salt
from specimill.operators.parsing import (
    with_column_no_pushdown,
    with_parsed_object,
    with_object_details,
)

LIST_DETAIL_COLUMNS = (
    """id object_type created_by created_on modified_by modified_on txn_id
    scientific_name content_fields payload_count""".split()
)


def filter_non_null_rows(store: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``object_json``, whether or not it is parseable."""
    return store.where(F.isnotnull("object_json"))


def get_existing_ids(store: RowSource, modulus: int) -> DataFrame:
    """Return every ``id`` that a lookup would find, without parsing any objects."""
    object_id = keys.id_from_key(F.col("row_key"))
    row_keys_df = store.transform(lambda df: filter_non_null_rows(df).select("row_key"))
    valid_keys_df = row_keys_df.where(
        F.col("row_key") == keys.row_key(object_id, modulus)
    )
    return valid_keys_df.select(object_id.alias("id"))


def filter_by_row_keys(store: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``object_json`` whose ``row_key`` is in ``keys_df``.

    Outer-join a batch to this instead of to the store: Spark can broadcast the keys of a small
    batch into a semi-join, whereas the outer join would shuffle the whole store.
    """
    return filter_non_null_rows(store).join(
        keys_df.select("row_key").distinct(), "row_key", "left_semi"
    )


def get_many(
    store: DataFrame, requests_df: DataFrame, modulus: int, *detail_columns: str
) -> DataFrame:
    """Look up the stored JSON and ``detail_columns`` for each ``request_id``, ``object_id`` row.

    The ``outcome`` is ``found``, ``unreadable`` or ``absent``. An object is fetched and parsed
    once per skew salt (``lane``) among its requests, however often it is requested.
    """
    keyed_df = with_column_no_pushdown(
        requests_df, "row_key", keys.row_key(F.col("object_id"), modulus)
    )
    salted_df = with_skew_salt(keyed_df, spread_by="request_id")
    fetched_df = filter_non_null_rows(store).join(
        salted_df.select("row_key", "lane").distinct(), "row_key"
    )
    outcome = first_match(
        (F.isnull("object_json"), "absent"),
        (F.isnull("id"), "unreadable"),
        otherwise="found",
    )
    details_df = with_object_details(fetched_df, "id", *detail_columns)
    return salted_df.join(details_df, ["row_key", "lane"], "left").select(
        *requests_df.columns, outcome.alias("outcome"), "object_json", *detail_columns
    )


def check_ids_exist(store: DataFrame, ids_df: DataFrame, modulus: int) -> DataFrame:
    """Return each distinct ``object_id`` with its expected ``row_key`` and a ``found`` flag."""
    distinct_ids_df = ids_df.select("object_id").dropna().distinct()
    keyed_df = with_column_no_pushdown(
        distinct_ids_df, "row_key", keys.row_key(F.col("object_id"), modulus)
    )
    found_df = filter_by_row_keys(store, keyed_df).select(
        "row_key", F.lit(True).alias("found")
    )
    return keyed_df.join(found_df, "row_key", "left").select(
        "object_id", "row_key", F.isnotnull("found").alias("found")
    )


def list_objects(store: DataFrame) -> DataFrame:
    """List every non-null object with its details and a ``readable`` flag, regardless of its key."""
    parsed_df = with_object_details(filter_non_null_rows(store), *LIST_DETAIL_COLUMNS)
    return parsed_df.select(
        "row_key", F.isnotnull("id").alias("readable"), *LIST_DETAIL_COLUMNS
    )


def list_handles(store: DataFrame) -> DataFrame:
    """Return each row's ``handle`` (its key without the salt), reading only the key column."""
    return store.select(keys.id_from_key(F.col("row_key")).alias("handle"))


def with_row_validity(store: DataFrame, modulus: int, *members: str) -> DataFrame:
    """Add the parsed ``object``, its expected key (``proper_key``) and a validity flag (``sound``)."""
    parsed_df = with_parsed_object(store, "object_json", *members)
    keyed_df = parsed_df.withColumn(
        "proper_key", keys.row_key(F.col("object.id"), modulus)
    )
    return keyed_df.withColumn(
        "sound", F.col("row_key").eqNullSafe(F.col("proper_key"))
    )


def get_valid_objects(store: DataFrame, modulus: int, *members: str) -> DataFrame:
    """Return ``id``, ``row_key``, ``object_json`` and the parsed ``object`` for each valid row."""
    valid_df = with_row_validity(store, modulus, *members).where("sound")
    return valid_df.select("object.id", "row_key", "object_json", "object")


def get_valid_object_details(
    store: RowSource, modulus: int, *members: str, **detail_columns: Column
) -> DataFrame:
    """Project ``get_valid_objects`` to ``id``, ``row_key`` and ``detail_columns``, dropping the JSON."""

    def select_details(df: DataFrame) -> DataFrame:
        details_df = get_valid_objects(df, modulus, *members).withColumns(
            detail_columns
        )
        return details_df.select("id", "row_key", *detail_columns)

    return store.transform(select_details)
