"""The standard tables and their schemas.

A *database* is either the name of a catalog database or a folder containing ``<table>.parquet``
for each table. Any value containing a slash is treated as a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from specimill import files

SCHEMAS = {
    "occurrences": """
        recordid bigint, datasetkey string, basisofrecord string, publishingorgkey string,
        datasetname string, publisher string, kingdomkey bigint, phylumkey bigint, classkey bigint,
        orderkey bigint, familykey bigint, genuskey bigint, specieskey bigint,
        acceptedtaxonkey bigint, taxonkey bigint, scientificname string,
        acceptedscientificname string, kingdom string, phylum string, order_ string, family string,
        genus string, species string, genericname string, specificepithet string, taxonrank string,
        typestatus string, preparations string, decimallatitude double, decimallongitude double,
        countrycode string, year int, month int, day int, eventdate bigint, recordnumber string,
        fieldnumber string, occurrenceid string, othercatalognumbers string, institutioncode string,
        collectioncode string, catalognumber string, recordedby string, ext_multimedia string,
        class_ string, locality string, issues array<string>, lastinterpreted timestamp_ntz""",
    "object_pairs": "pair_seq bigint, co string, es string",
    "object_store": "row_key string, object_json string",
    "search_index": "doc_id string, doc_json string",
    "store_requests": """
        request_id bigint, requested_at timestamp_ntz, logged_at timestamp_ntz, verb string,
        object_id string, caller string, body string""",
    "archives": "archive_id bigint, archive_name string, descriptor_xml string",
    "archive_lines": "archive_id bigint, file_name string, line_no bigint, line_text string",
    "type_schemas": "type_name string, schema_json string, default_acl_read array<string>",
    "saved_searches": """
        search_id bigint, field_name string, search_text string, sort_field string,
        sort_desc boolean, page_num int, page_size int, facet_field string""",
    "index_replies": """
        pair_seq bigint, try_no bigint, status int, error_type string, error_reason string""",
}

# Page size is measured before compression; row group size after it, except for unflushed pages.
_COMPRESSED_PAGE_BYTES = 4 * 1024 * 1024
_COMPRESSED_ROW_GROUP_BYTES = 4 * 1024 * 1024

_REPARTITION_MIN_BYTES = 256 * 1024
_REPARTITION_MAX_BYTES_PER_CORE = 32 * 1024 * 1024


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in a folder database."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a standard table from a folder or catalog database."""
    if "/" in database:
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(database, name))
    return spark.table(f"{database}.{name}")


def compressed_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a zstd Parquet writer tuned for JSON strings, overriding the session's codec.

    Spark's defaults produce files more than twice as large. Large pages compress repeated JSON keys
    and values across many rows; small row groups let tasks split a file without a shuffle.
    """
    options = {
        "compression": "zstd",
        "parquet.page.size": _COMPRESSED_PAGE_BYTES,
        "parquet.block.size": _COMPRESSED_ROW_GROUP_BYTES + _COMPRESSED_PAGE_BYTES,
    }
    return df.write.options(**options)


def repartition_small_input(df: DataFrame, packed: bool = False) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    JSON compresses so well that a file too small to split can take minutes to parse. Inputs that
    already have enough parallelism, including any large input, are returned unchanged.
    Set ``packed`` for files from ``compressed_parquet_writer``, where one row group per core is enough.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    input_bytes = sum(
        files.size_in_bytes(spark, path)
        for path in files.list_input_files_if_few(df, cores)
    )
    max_bytes_per_core = (
        _COMPRESSED_ROW_GROUP_BYTES if packed else _REPARTITION_MAX_BYTES_PER_CORE
    )
    should_repartition = (
        _REPARTITION_MIN_BYTES <= input_bytes <= cores * max_bytes_per_core
    )
    return df.repartition(cores) if should_repartition else df
