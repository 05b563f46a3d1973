"""Streaming jobs that process store requests."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from specimill import files
from specimill.functions import keys, times
from specimill.model import LoadStamp
from specimill.operators import indexing, lookups, replay
from specimill.scratch import materialize
from specimill.sources.keyed_table import KeyedTable
from specimill.sources.quarantine import Quarantine
from specimill.sources.stores import ObjectStore, SearchIndex
from specimill.streaming.runner import StreamConfig, in_step, open_or_create_table

_JOURNAL_SCHEMA = (
    "request_id bigint, verb string, object_id string, row_key string, outcome string"
)
_BODY_SCHEMA = "request_id bigint, verb string, body string"
_HIGH_WATERMARK_FILE = "_highest_request.json"
_RATE_KEYS = ["hour_start", "salt"]
_RATE_SCHEMA = """
    hour_start timestamp_ntz, salt int, requests bigint, read_requests bigint,
    write_requests bigint, late_requests bigint, last_batch bigint"""


def open_write_journal(spark: SparkSession, config: StreamConfig) -> KeyedTable:
    """Open the journal that records the ``outcome`` of every well-formed create, update and delete."""
    return config.table(spark, "journal", _JOURNAL_SCHEMA, ["request_id"])


def stream_requests(
    spark: SparkSession,
    config: StreamConfig,
    store_path: str,
    index_path: str,
    quarantine: Quarantine,
    indexed_at: int | None = None,
) -> StreamingQuery:
    """Update the store and index as if all requests so far had been applied in ``request_id`` order.

    A late request can change the outcome of all later requests for its id. Each batch therefore
    replays the affected ids from its own earliest request onward, so its cost scales with lateness
    rather than with the stream's age. The stream must be the only writer of those ids.
    Documents are timestamped with ``indexed_at``, which defaults to the batch's processing time.
    """
    body_log = _BodyLog(spark, f"{config.state_folder}/bodies")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(replay.with_flaw(batch_df))
        malformed_df = validated_df.where(F.isnotnull("flaw")).withColumnRenamed(
            "flaw", "reason"
        )
        quarantine.set_aside_batch("requests", malformed_df, batch_id)

        writes_df = validated_df.where(
            F.isnull("flaw") & F.col("verb").isin(*replay.WRITE_VERBS)
        )
        min_request_id, max_request_id = writes_df.agg(
            F.min("request_id"), F.max("request_id")
        ).first()
        if min_request_id is None:
            return
        body_log.add(batch_id, replay.once_each(writes_df), max_request_id)

        store = ObjectStore(spark, store_path)
        index = SearchIndex(spark, index_path)
        journal = open_write_journal(spark, config)
        live_keys = config.table(spark, "filled_keys", "row_key string", ["row_key"])
        with in_step(
            live_keys, store, lambda: lookups.filter_non_null_rows(store.read())
        ):
            # Write the journal first, since a replay uses it to recover the store's previous state.
            history_df = journal.read().where(F.col("request_id") >= min_request_id)
            outcomes_df = materialize(
                _replay_requests(writes_df, history_df, live_keys, store.modulus)
            )
            journal.put(outcomes_df)

            last_writes_df = materialize(replay.last_writes(outcomes_df))
            bodies_df = body_log.since(min_request_id, batch_id).join(
                last_writes_df, "request_id", "semi"
            )
            changes_df = store.merge(replay.store_changes(last_writes_df, bodies_df))
            live_keys.merge(changes_df)
            indexed_at_ms = LoadStamp.at(indexed_at).time_ms
            index.merge(indexing.index_changes(changes_df, indexed_at_ms, index.nested))
            config.tidy(batch_id, journal, live_keys, targets=[store, index])

    return config.start(config.read(spark, "store_requests"), process_batch)


class _BodyLog:
    """A per-batch log of all write bodies, retained because a late request can make any one current.

    Each batch folder records the ``request_id`` high watermark, which bounds how far back a late
    batch has to read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def add(self, batch_id: int, writes_df: DataFrame, max_request_id: int) -> None:
        def write(folder: str) -> None:
            writes_df.select("request_id", "verb", "body").write.parquet(folder)
            _, previous_max = next(
                self._newest_first(batch_id - 1), (None, max_request_id)
            )
            files.write_json(
                self._spark,
                f"{folder}/{_HIGH_WATERMARK_FILE}",
                max(max_request_id, previous_max),
            )

        files.write_batch_once(self._spark, self._folder, batch_id, write)

    def since(self, min_request_id: int, batch_id: int) -> DataFrame:
        batches = takewhile(
            lambda entry: entry[1] >= min_request_id, self._newest_first(batch_id)
        )
        bodies_df = self._spark.read.schema(_BODY_SCHEMA).parquet(
            *(folder for folder, _ in batches)
        )
        return bodies_df.where(F.col("request_id") >= min_request_id)

    def _newest_first(self, batch_id: int) -> Iterator[tuple[str, int]]:
        for folder in (
            files.batch_output_path(self._folder, i) for i in range(batch_id, -1, -1)
        ):
            if files.exists(self._spark, folder):
                yield folder, files.read_json(
                    self._spark, f"{folder}/{_HIGH_WATERMARK_FILE}"
                )


def _replay_requests(
    writes_df: DataFrame, history_df: DataFrame, live_keys: KeyedTable, modulus: int
) -> DataFrame:
    """Compute outcomes for ``writes_df`` and recompute those in ``history_df`` for the same ids.

    Each id's initial state is inferred from its first request in ``history_df`` or, if it has none,
    taken from the store.
    """
    ids_df = writes_df.select("object_id").distinct()
    affected_df = materialize(
        ids_df.withColumn("row_key", keys.row_key(ids_df.object_id, modulus))
    )
    replay_df = materialize(history_df.join(affected_df, "row_key", "semi"))
    object_existed = F.col("outcome").isin("conflict", "updated", "deleted")
    prior_state_df = replay_df.groupBy("row_key").agg(
        F.min_by(object_existed, "request_id").alias("filled")
    )
    stored_keys_df = live_keys.read(only=affected_df)
    initial_keys_df = stored_keys_df.join(prior_state_df, "row_key", "full").where(
        "filled IS NOT FALSE"
    )
    all_writes_df = writes_df.unionByName(replay_df, allowMissingColumns=True)
    return replay.serve_checked(all_writes_df, initial_keys_df, modulus)


def stream_rates(
    spark: SparkSession, config: StreamConfig, target_path: str, modulus: int
) -> StreamingQuery:
    """Maintain distinct request counts per hour and salt in the table at ``target_path``.

    A request is late if it was logged over an hour after it was made. Each row records the last
    batch that updated it, which prevents double counting when a batch is replayed.
    """
    verb = F.col("verb")
    conditions = {
        "requests": F.lit(True),
        "read_requests": verb.isin(*replay.READ_VERBS),
        "write_requests": verb.isin(*replay.WRITE_VERBS),
        "late_requests": F.expr("logged_at - requested_at > INTERVAL 1 HOUR"),
    }
    open_or_create_table(spark, target_path, _RATE_SCHEMA, _RATE_KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rates = KeyedTable(spark, target_path)
        increments_df = (
            config.first_arrivals(batch_df, batch_id, ["request_id"])
            .groupBy(
                times.hour_start(F.col("requested_at")).alias("hour_start"),
                keys.salt(F.col("object_id"), modulus).alias("salt"),
            )
            .agg(
                *(
                    F.count_if(condition).alias(f"more_{name}")
                    for name, condition in conditions.items()
                )
            )
        )
        totals = {
            name: F.expr(f"coalesce({name}, 0) + more_{name}") for name in conditions
        }
        rates.put(
            increments_df.join(rates.read(), _RATE_KEYS, "left")
            .where(~F.col("last_batch").eqNullSafe(batch_id))
            .withColumns({**totals, "last_batch": F.lit(batch_id).cast("bigint")})
        )
        config.tidy(batch_id, rates)

    requests_df = config.read(spark, "store_requests").drop("caller", "body")
    return config.start(
        requests_df.dropna(subset=["requested_at", "object_id"]), process_batch
    )
