"""Select specimen records from the occurrence table and convert them to typed objects.

The table has one row per interpretation of a record, including duplicates. A record's *current row*
is its most recently interpreted one, and a *current specimen* is a current row that is a specimen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specimill.functions import keys, objects, times
from specimill.functions.columns import first_match
from specimill.model import (
    MAX_NAME_LENGTH,
    OCCURRENCE_TYPE,
    PREFIX_SETTING,
    SPECIMEN_BASIS,
    SPECIMEN_PREFIX,
    LoadStamp,
)
from specimill.operators.grouping import first_per_key, rank_within_group
from specimill.operators.pairing import to_pairs

# The content fields of a specimen object, in order. Each comes from the source column of the
# same name in lower case, except "order", a reserved word, which comes from "order_".
CONTENT_FIELDS = """
    recordId datasetKey basisOfRecord publishingorgkey datasetName publisher kingdomKey phylumKey
    classKey orderKey familyKey genusKey speciesKey acceptedTaxonKey taxonKey scientificName
    acceptedScientificName kingdom phylum order family genus species genericName specificEpithet
    taxonRank typeStatus preparations decimalLatitude decimalLongitude countryCode year month day
    eventDate recordNumber fieldNumber occurrenceID otherCatalogNumbers institutionCode
    collectionCode catalogNumber recordedBy ext_multimedia
""".split()
SOURCE_COLUMNS = [
    "order_" if name == "order" else name.lower() for name in CONTENT_FIELDS
]


def is_specimen() -> Column:
    """Return whether an occurrence row describes a preserved specimen. Never null."""
    return F.col("basisofrecord").eqNullSafe(SPECIMEN_BASIS)


def get_id_prefix(spark: SparkSession) -> str:
    """Return the specimen id prefix, which is shared by every job in a deployment."""
    return spark.conf.get(PREFIX_SETTING, SPECIMEN_PREFIX)


def with_id(rows: DataFrame) -> DataFrame:
    """Add the object ``id`` to each occurrence row."""
    return rows.withColumn(
        "id", keys.build_object_id(get_id_prefix(rows.sparkSession), F.col("recordid"))
    )


def specimen_rows(occurrences: DataFrame) -> DataFrame:
    """Return all specimen rows with a non-null key, including duplicates and older versions."""
    return occurrences.where(is_specimen() & F.isnotnull("recordid"))


def get_specimens_without_key(occurrences: DataFrame) -> DataFrame:
    """Return specimen rows that have no key to build an id from, with a rejection ``reason``."""
    null_key_rows = occurrences.where(is_specimen() & F.isnull("recordid"))
    return null_key_rows.withColumn("reason", F.lit("no_key"))


def current_rows(occurrences: DataFrame, key: str = "recordid") -> DataFrame:
    """Return the current row of each record, with its ``id``.

    Rows are shuffled by ``key``; pass ``id`` before a join on ``id`` to avoid a second shuffle.
    """
    rows_with_id = with_id(occurrences.where(F.isnotnull("recordid")))
    return first_per_key(rows_with_id, [key], F.desc("lastinterpreted"))


def current_specimens(occurrences: DataFrame, key: str = "recordid") -> DataFrame:
    """Return the current specimen rows, excluding records that are no longer specimens.

    Non-specimen rows only supersede older versions, so just their key and timestamp are shuffled.
    """
    non_specimens = occurrences.where(~is_specimen()).select(
        "recordid", "lastinterpreted"
    )
    rows = occurrences.where(is_specimen()).unionByName(
        non_specimens, allowMissingColumns=True
    )
    return current_rows(rows, key).where(is_specimen())


def with_content(rows: DataFrame) -> DataFrame:
    """Add the ``content`` struct to occurrence rows."""
    fields = [
        f"`{source}` AS `{name}`"
        for source, name in zip(SOURCE_COLUMNS, CONTENT_FIELDS)
    ]
    content = F.expr(f"struct({', '.join(fields)})")
    event_date = times.second_text(F.col("eventdate"))
    return rows.withColumn("content", content.withField("eventDate", event_date))


def build_specimen_objects(rows: DataFrame, stamp: LoadStamp) -> DataFrame:
    """Add ``content``, ``type`` and ``metadata`` to specimen rows that already have an ``id``."""
    return with_content(rows).withColumns(
        {"type": F.lit(OCCURRENCE_TYPE), "metadata": objects.new_metadata(stamp)}
    )


def specimen_pairs(
    rows: DataFrame, stamp: LoadStamp, indexed_at: int | None = None
) -> DataFrame:
    """Return the ``id``, object (``co``) and index document (``es``) for each specimen row."""
    return to_pairs(build_specimen_objects(with_id(rows), stamp), indexed_at)


def load_stamp_from_version() -> LoadStamp:
    """Derive the load stamp from ``lastinterpreted``, so objects are identical across runs."""
    micros = times.epoch_micros(F.col("lastinterpreted"))
    return LoadStamp(time_ms=times.micros_to_millis(micros), txn_id=micros)


def validate_specimens(
    occurrences: DataFrame, max_name_length: int = MAX_NAME_LENGTH
) -> DataFrame:
    """Return all specimen rows with ``name_length`` and ``outcome`` (``valid`` or the error)."""
    outcome = first_match(
        (F.isnull("recordid"), "no_key"),
        (F.isnull("scientificname"), "no_name"),
        (F.length("scientificname") > max_name_length, "name_too_long"),
        otherwise="valid",
    )
    return occurrences.where(is_specimen()).withColumns(
        {"name_length": F.length("scientificname"), "outcome": outcome}
    )


def sample_by_dataset(
    occurrences: DataFrame, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each dataset's ``n`` current specimens.

    Rows are ranked by a hash of the record id, so the sample does not depend on input order.
    """
    if one_in <= 0:
        raise ValueError(f"one_in must be positive, not {one_in}")
    specimens = current_specimens(occurrences).select("recordid", "datasetkey")
    ranked = rank_within_group(
        specimens, "datasetkey", F.xxhash64(F.lit(seed), "recordid"), "recordid"
    )
    sampled = with_id(ranked.where((F.col("rank") - 1) * one_in < F.col("group_size")))
    return sampled.selectExpr(
        "recordid", "datasetkey", "id", "group_size AS dataset_specimens"
    )
