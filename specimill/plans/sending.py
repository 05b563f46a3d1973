"""Jobs that send staged documents to a search service for indexing and record its responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimill import files
from specimill.operators import staged
from specimill.plans import loading
from specimill.scratch import materialize
from specimill.sources.quarantine import Quarantine
from specimill.sources.search_service import (
    ACCEPTED,
    POSTPONED,
    REFUSED,
    SearchService,
    send_documents,
    with_recorded_responses,
)
from specimill.sources.stores import SearchIndex


def send_latest(
    pairs: DataFrame,
    service: SearchService,
    quarantine: Quarantine,
    writers: int = loading.INDEX_WRITERS,
) -> None:
    """Send the latest document for each id and quarantine any that the service does not accept.

    Raises ``ConnectionError`` at the end if any document is still postponed after all retries.
    """
    _quarantine_failed_sends(
        loading.prepare_latest_documents(pairs, quarantine, writers),
        service,
        quarantine,
    )


def send_all(
    pairs: DataFrame,
    service: SearchService,
    mirror_index: SearchIndex,
    output_path: str,
    quarantine: Quarantine,
    writers: int = loading.INDEX_WRITERS,
    recorded_responses: DataFrame | None = None,
) -> DataFrame:
    """Send all readable documents and upsert each id's latest accepted one into ``mirror_index``.

    Writes three tables under ``output_path``: ``outcomes`` (also returned), ``refused`` (rejected
    documents with the service's reason) and ``postponed`` (pairs a later run can use as input).
    Passing ``recorded_responses`` replays those responses instead of calling the service.
    """
    spark = pairs.sparkSession
    files.require_absent(spark, output_path)
    documents = loading.prepare_readable_documents(pairs, quarantine, writers)
    if recorded_responses is not None:
        documents = with_recorded_responses(
            documents, recorded_responses, service.tries
        )
    results = materialize(
        send_documents(documents.repartition(writers, "write_order"), service)
    )

    outcome = F.col("outcome")
    outcomes = results.drop("doc_json", "write_order")
    outcomes.write.parquet(f"{output_path}/outcomes")
    results.where(outcome == REFUSED).drop("write_order").write.parquet(
        f"{output_path}/refused"
    )
    postponed = pairs.join(
        results.where(outcome == POSTPONED), "write_order", "left_semi"
    )
    postponed.drop("write_order").write.parquet(f"{output_path}/postponed")

    accepted = results.where(outcome == ACCEPTED)
    latest = mirror_index.put(staged.deduplicate_by_write_order(accepted, "doc_id"))
    if recorded_responses is None:
        # Parallel writers may deliver an id's documents out of order, so resend the latest one.
        duplicate_ids = accepted.groupBy("doc_id").count().where("count > 1")
        _quarantine_failed_sends(
            latest.join(duplicate_ids, "doc_id", "left_semi").coalesce(writers),
            service,
            quarantine,
        )
    return spark.read.schema(outcomes.schema).parquet(f"{output_path}/outcomes")


def _quarantine_failed_sends(
    documents: DataFrame, service: SearchService, quarantine: Quarantine
) -> None:
    results = send_documents(documents.select("doc_id", "doc_json"), service)
    failed = materialize(results.where(F.col("outcome") != ACCEPTED))
    reason = F.concat_ws(": ", "outcome", "error_type", "error_reason")
    quarantine.set_aside("documents", failed.withColumn("reason", reason))
    if postponed_count := failed.where(F.col("outcome") == POSTPONED).count():
        raise ConnectionError(
            f"The search service did not take {postponed_count} documents"
        )
