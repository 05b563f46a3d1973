"""Capacity metrics for choosing salts, key ranges and request sizes, and tracking table growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specimill.operators import estimates, profiles, specimens
from specimill.plans import id_filter
from specimill.queries.workspace import MODULUS, Workspace


def salted_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the padded and unpadded row keys of each requested id for several salt moduli."""
    requests = Workspace(spark, data_dir).table("store_requests")
    return profiles.compute_keys_by_modulus(requests, moduli=[1, 3, 10, 11, 100, 1000])


def parse_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each store row key into salt and id, with an error message if it has no valid salt."""
    return profiles.split_row_keys(Workspace(spark, data_dir).table("object_store"))


def salt_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of staged objects across salt buckets for several moduli."""
    return profiles.compute_salt_distribution(
        Workspace(spark, data_dir).pairs(), moduli=[3, 10, 100, 1000]
    )


def store_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, key bounds and health of each store region."""
    return profiles.build_region_report(
        Workspace(spark, data_dir).scan("object_store"), MODULUS
    )


def index_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the usage and size of each search index field."""
    return profiles.profile_index_fields(
        Workspace(spark, data_dir).scan("search_index")
    )


def infer_content_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the content fields observed per object type, as a basis for extending its schema."""
    return profiles.profile_content_fields(
        Workspace(spark, data_dir).scan("object_store"), MODULUS
    )


def approx_key_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the keys that split each salt bucket's current specimens into 16 equal ranges."""
    current_specimens = specimens.current_specimens(
        Workspace(spark, data_dir).table("occurrences")
    )
    return estimates.key_split_points(current_specimens, MODULUS, ranges=16)


def approx_object_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate size percentiles of the staged objects and documents."""
    pairs = Workspace(spark, data_dir).table("object_pairs")
    return estimates.size_quantiles(pairs, percents=[50, 90, 99, 100])


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values each content field would add to the index."""
    current_specimens = specimens.current_specimens(
        Workspace(spark, data_dir).table("occurrences")
    )
    return estimates.field_cardinality(specimens.with_content(current_specimens))


def approx_hot_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot ids that receive at least 0.5% of all requests. Salting cannot spread this load."""
    requests = Workspace(spark, data_dir).table("store_requests")
    return estimates.find_hot_objects(requests, MODULUS, min_share=0.005)


def approx_id_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a membership filter of stored ids and use it to check which requested ids may exist."""
    workspace = Workspace(spark, data_dir)
    id_filter.write_id_filter(workspace.store, workspace.path("id_filter"))
    requested_ids = (
        workspace.table("store_requests").select("object_id").dropna().distinct()
    )
    return id_filter.read_id_filter(spark, workspace.path("id_filter")).screen(
        requested_ids, "object_id"
    )
