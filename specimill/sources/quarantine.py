"""Quarantine storage for rejected rows, so that none are silently dropped."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimill import files

_LOG = logging.getLogger(__name__)


class RejectedRowsError(RuntimeError):
    """Raised when a job rejects rows in strict mode."""


@dataclass(frozen=True)
class Quarantine:
    """A folder of rejected rows, organized into subfolders by kind and then by run.

    Jobs quarantine rows before writing anything else, so a ``strict`` quarantine fails the job
    before its targets are modified.
    """

    folder: str
    strict: bool = False

    def set_aside(self, kind: str, rejected_df: DataFrame) -> None:
        """Quarantine ``rejected_df``, which must have a ``reason`` column."""
        self._write(
            kind, rejected_df, files.unique_child_path(f"{self.folder}/{kind}", "run")
        )

    def set_aside_batch(self, kind: str, rejected_df: DataFrame, batch_id: int) -> None:
        """Idempotently quarantine a batch's rejects. The stream must be the folder's only writer."""
        write = partial(self._write, kind, rejected_df)
        files.write_batch_once(
            rejected_df.sparkSession, f"{self.folder}/{kind}", batch_id, write
        )

    def read(self, spark: SparkSession, kind: str) -> DataFrame:
        """Read the quarantined rows of the given kind across all runs."""
        return spark.read.parquet(f"{self.folder}/{kind}", recursiveFileLookup=True)

    def _write(self, kind: str, rejected_df: DataFrame, path: str) -> None:
        # Rejected rows are sparse; rebalance to avoid writing one tiny file per task.
        rejected_df.hint("rebalance").write.parquet(path)
        if self.strict or _LOG.isEnabledFor(logging.INFO):
            written_df = rejected_df.sparkSession.read.schema("reason string").parquet(
                path
            )
            count, sample_reason = written_df.agg(F.count("*"), F.min("reason")).first()
            if count and self.strict:
                raise RejectedRowsError(
                    f"Rejected {count} {kind}, one for {sample_reason!r}: {path}"
                )
            _LOG.info("Set aside %d %s in %s", count, kind, self.folder)
