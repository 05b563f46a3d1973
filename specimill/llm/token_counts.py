"""Count tokens for a public tokenizer without encoding whole documents.

A tokenizer first splits text into pre-tokens (roughly words), and merges never cross pre-token
boundaries. Each distinct pre-token in the corpus is therefore tokenized once. Its token count is
then joined to the per-document pre-token frequencies and summed.

The most frequent pre-tokens make up most of any text and would cause partition skew. A bounded
number of them are broadcast and joined map-side; only the rest are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimill.llm.pre_tokens import SplitTokenizer
from specimill.llm.texts import make_text_udf, readable
from specimill.scratch import materialize

_MAX_COMMON_BYTES = 64
_DISTINCT_PER_FLUSH = 500_000
_FREQUENCIES_TYPE = pa.struct(
    [("common_tokens", pa.int64()), ("others", pa.map_(pa.string(), pa.int32()))]
)


def count_tokens(
    docs: DataFrame, tokenizer: SplitTokenizer, max_broadcast_pre_tokens: int = 200_000
) -> DataFrame:
    """Return each ``doc_id`` with the ``n_bytes`` (UTF-8) and ``n_tokens`` of its ``text``.

    No tokens are added, and there is no truncation or padding. Special token strings follow the
    tokenizer library's defaults. Null text is treated as empty. Rows with the same id, including
    null, are summed as one document.

    ``max_broadcast_pre_tokens`` caps the broadcast vocabulary size and does not affect the counts.
    """
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    vocabulary = materialize(_build_vocabulary(docs, tokenizer_bc))
    common_bc = spark.sparkContext.broadcast(
        _collect_common_pre_tokens(vocabulary, max_broadcast_pre_tokens)
    )

    def join_common_pre_tokens(text: str) -> tuple[int, list[tuple[str, int]]]:
        get_token_count = common_bc.value.get
        total = 0
        unmatched = []
        for pre_token, frequency in Counter(
            tokenizer_bc.value.pre_tokens(text)
        ).items():
            if token_count := get_token_count(pre_token):
                total += token_count * frequency
            else:
                unmatched.append((pre_token, frequency))
        return total, unmatched

    frequencies = make_text_udf(spark, join_common_pre_tokens, _FREQUENCIES_TYPE)(
        "text"
    )
    byte_count = F.coalesce(F.octet_length("text"), F.lit(0))
    # Carry per-document totals in an extra row with frequency 0, keyed by id to avoid join skew.
    totals_row = F.struct(
        F.col("doc_id").cast("string"), F.lit(0), "it.common_tokens", "size"
    )
    unmatched_rows = F.transform(
        F.map_entries("it.others"),
        lambda entry: F.struct(entry["key"], entry["value"], F.lit(0), F.lit(0)),
    )
    rows_type = (
        "array<struct<pre_token:string,frequency:int,common_tokens:long,size:int>>"
    )
    row_tokens = F.col("common_tokens") + F.coalesce(
        F.col("frequency") * F.col("pieces"), F.lit(0)
    )
    return (
        docs.select("doc_id", byte_count.alias("size"), frequencies.alias("it"))
        .select(
            "doc_id",
            F.inline(
                F.concat(
                    F.array(totals_row).cast(rows_type), unmatched_rows.cast(rows_type)
                )
            ),
        )
        .join(vocabulary, "pre_token", "left")
        .groupBy("doc_id")
        .agg(F.sum("size").alias("n_bytes"), F.sum(row_tokens).alias("n_tokens"))
    )


def _build_vocabulary(
    docs: DataFrame, tokenizer_bc: Broadcast[SplitTokenizer]
) -> DataFrame:
    """Return each distinct ``pre_token`` with its ``occurrences`` and token count (``pieces``)."""
    token_count_udf = make_text_udf(
        docs.sparkSession, lambda text: tokenizer_bc.value.pieces(text), pa.int64()
    )

    def flush_counts(counts: Counter[str]) -> pa.RecordBatch:
        columns = [
            pa.array(list(counts), pa.string()),
            pa.array(list(counts.values()), pa.int64()),
        ]
        counts.clear()
        return pa.record_batch(columns, ["pre_token", "n"])

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(tokenizer_bc.value.pre_tokens(text.as_py()))
                if len(counts) >= _DISTINCT_PER_FLUSH:
                    yield flush_counts(counts)
        yield flush_counts(counts)

    return (
        docs.select(readable("text").alias("text"))
        .mapInArrow(count_pre_tokens, "pre_token string, n long")
        .groupBy("pre_token")
        .agg(F.sum("n").alias("occurrences"))
        .withColumn("pieces", token_count_udf("pre_token"))
    )


def _collect_common_pre_tokens(vocabulary: DataFrame, limit: int) -> dict[str, int]:
    """Collect token counts for up to ``limit`` frequent short pre-tokens, in whole frequency bands."""
    short_pre_tokens = vocabulary.where(
        F.octet_length("pre_token") <= _MAX_COMMON_BYTES
    )
    banded = short_pre_tokens.withColumn("band", F.floor(4 * F.log2("occurrences")))
    band_sizes = sorted(banded.groupBy("band").count().collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in band_sizes)
    top_bands = [
        band for (band, _), total in zip(band_sizes, cumulative_sizes) if total <= limit
    ]
    selected = (
        banded.where(F.col("band").isin(top_bands))
        .select("pre_token", "pieces")
        .toArrow()
    )
    return dict(zip(*selected.to_pydict().values()))
