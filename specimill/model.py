"""Constants and types shared by objects, documents and jobs."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column

# Ids have the form <prefix>/<key>. Loaded and imported records use separate prefixes.
SPECIMEN_PREFIX = "20.5000.123.TEST"
IMPORT_PREFIX = "test"

# Spark config key that lets a deployment override the id prefix for loaded records.
PREFIX_SETTING = "spark.specimill.idPrefix"

OCCURRENCE_TYPE = "Occurrence"
SPECIMEN_BASIS = "PRESERVED_SPECIMEN"
NAME_FIELD = "scientificName"
DATASET_FIELD = "datasetKey"
MEDIA_FIELD = "ext_multimedia"
LINK_FIELD = "target"

MAX_NAME_LENGTH = 512
DEFAULT_MODULUS = 3


@dataclass(frozen=True)
class LoadStamp:
    """Audit metadata for created objects: timestamp, transaction id and user.

    A batch load uses the same values for all its objects, which makes it reproducible.
    A stream passes columns instead, so each object takes its timestamp from its own record.
    """

    time_ms: int | Column
    txn_id: int | Column
    user: str = "admin"

    @classmethod
    def at(cls, time_ms: int | None = None, txn_id: int | None = None) -> LoadStamp:
        """Create a stamp for ``time_ms`` or now. ``txn_id`` defaults to that time in microseconds."""
        time_ms = time.time_ns() // 1_000_000 if time_ms is None else time_ms
        return cls(time_ms, time_ms * 1000 if txn_id is None else txn_id)
