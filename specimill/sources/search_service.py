"""Client for sending documents to a search service's HTTP bulk API."""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from http import HTTPStatus
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from specimill.shipping import ship_package
from specimill.sources.bulk_actions import format_index_action

DEFAULT_PORT = 9200
DEFAULT_TRIES = 4
ACCEPTED = "accepted"
POSTPONED = "postponed"
REFUSED = "refused"

_TIMEOUT_SECONDS = 120
_RETRYABLE_STATUSES = (
    None,
    HTTPStatus.TOO_MANY_REQUESTS,
    HTTPStatus.SERVICE_UNAVAILABLE,
)
_OUTCOME_SCHEMA = pa.schema(
    [("tries", pa.int32()), ("outcome", pa.string()), ("status", pa.int32())]
    + [("error_type", pa.string()), ("error_reason", pa.string())]
)


class BulkItemResponse(NamedTuple):
    """The bulk response for one document. A missing status means no response was received."""

    status: int | None = None
    error_type: str | None = None
    error_reason: str | None = None

    @property
    def outcome(self) -> str:
        """Whether the document was accepted, refused, or postponed (retryable)."""
        if self.status in _RETRYABLE_STATUSES:
            return POSTPONED
        return ACCEPTED if 200 <= self.status <= 299 else REFUSED


def post(url: str, body: bytes) -> dict:
    """POST a bulk request and return the parsed JSON response."""
    request = urllib.request.Request(
        url, body, {"Content-Type": "application/x-ndjson"}
    )
    with urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
        return json.load(response)


@dataclass(frozen=True)
class SearchService:
    """A client that writes to an index via any of ``nodes``, e.g. ``search-1`` or ``https://a:443``.

    Pass a custom ``transport`` instead of ``post`` if the service requires authentication.
    """

    nodes: Sequence[str]
    index: str
    port: int = DEFAULT_PORT
    tries: int = DEFAULT_TRIES
    request_bytes: int = 5 * 1024 * 1024
    first_pause_seconds: float = 2.0
    transport: Callable[[str, bytes], dict] = post

    def __post_init__(self) -> None:
        if not self.nodes or self.tries < 1:
            raise ValueError("A search service needs at least one node and one try")

    def ask(self, actions: list[bytes], attempt: int) -> list[BulkItemResponse]:
        """Send one bulk request. Each retry backs off exponentially and uses the next node.

        A node failure marks all documents as retryable. A non-retryable request-level error is raised.
        """
        time.sleep(self.first_pause_seconds * (2 ** (attempt - 1) - 1))
        node = self.nodes[
            (TaskContext.get().partitionId() + attempt - 1) % len(self.nodes)
        ]
        try:
            items = self.transport(self._bulk_url(node), b"".join(actions))["items"]
        except OSError as error:
            if (
                isinstance(error, HTTPError)
                and error.code < 500
                and error.code not in _RETRYABLE_STATUSES
            ):
                raise
            return [BulkItemResponse(None, type(error).__name__, str(error))] * len(
                actions
            )
        results = [
            (item["index"]["status"], item["index"].get("error", {})) for item in items
        ]
        return [
            BulkItemResponse(status, error.get("type"), error.get("reason"))
            for status, error in results
        ]

    def _bulk_url(self, node: str) -> str:
        url = urlsplit(node.rstrip("/") if "://" in node else f"http://{node}")
        address = url.netloc if url.port else f"{url.netloc}:{self.port}"
        return f"{url.scheme}://{address}{url.path}/{quote(self.index, safe='')}/_bulk"


def with_recorded_responses(
    documents_df: DataFrame, responses_df: DataFrame, max_attempts: int
) -> DataFrame:
    """Attach responses keyed by ``pair_seq`` and ``try_no`` to simulate the service in a dry run."""
    entries = F.collect_set(
        F.struct("try_no", F.struct(*BulkItemResponse._fields).alias("reply"))
    )
    in_range_df = responses_df.where(F.col("try_no").between(1, max_attempts))
    recorded_df = in_range_df.groupBy("pair_seq").agg(entries.alias("recorded"))
    return documents_df.join(recorded_df, "pair_seq", "left")


def send_documents(documents_df: DataFrame, service: SearchService) -> DataFrame:
    """Send ``doc_id`` and ``doc_json`` rows, adding ``tries``, ``outcome`` and the last response.

    Documents are sent when the result is evaluated, and postponed ones are retried. Each partition
    is one writer. Rows from ``with_recorded_responses`` use those responses, and nothing is sent.
    """
    ship_package(documents_df.sparkSession)
    document_schema = documents_df.drop("recorded").schema

    def send_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in _split_bulk_requests(batches, service.request_bytes):
            outcomes = pa.RecordBatch.from_pylist(
                _send_with_retries(request, service), _OUTCOME_SCHEMA
            )
            columns = [
                *request.select(document_schema.names).columns,
                *outcomes.columns,
            ]
            yield pa.record_batch(
                columns, [*document_schema.names, *_OUTCOME_SCHEMA.names]
            )

    action = F.concat(
        format_index_action(F.col("doc_id"), F.col("doc_json")), F.lit("\n")
    )
    actions_df = documents_df.withColumn("action", action.cast("binary"))
    return actions_df.mapInArrow(
        send_partition,
        StructType([*document_schema, *from_arrow_schema(_OUTCOME_SCHEMA)]),
    )


def _split_bulk_requests(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into requests of at most ``max_bytes``; an oversized action gets its own request."""
    for batch in filter(len, batches):
        start = size = 0
        for index, action in enumerate(batch["action"]):
            if index > start and size + len(action.as_buffer()) > max_bytes:
                yield batch[start:index]
                start, size = index, 0
            size += len(action.as_buffer())
        yield batch[start:]


def _send_with_retries(request: pa.RecordBatch, service: SearchService) -> list[dict]:
    outcomes, pending = [{}] * len(request), list(range(len(request)))
    for attempt in range(1, service.tries + 1):
        responses = _get_responses(request.take(pending), attempt, service)
        for index, response in zip(pending, responses, strict=True):
            outcomes[index] = {
                "tries": attempt,
                "outcome": response.outcome,
                **response._asdict(),
            }
        if not (
            pending := [
                index for index in pending if outcomes[index]["outcome"] == POSTPONED
            ]
        ):
            break
    return outcomes


def _get_responses(
    request: pa.RecordBatch, attempt: int, service: SearchService
) -> list[BulkItemResponse]:
    if "recorded" not in request.schema.names:
        return service.ask(request["action"].to_pylist(), attempt)
    return [
        next(
            (
                BulkItemResponse(**entry["reply"])
                for entry in recorded or ()
                if entry["try_no"] == attempt
            ),
            BulkItemResponse(),
        )
        for recorded in request["recorded"].to_pylist()
    ]
