"""Run a table of saved searches against the rows of an index in a single pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specimill.functions import documents
from specimill.operators.changes import RowSource
from specimill.operators.grouping import (
    LEADING_ROWS,
    broadcast_if_small,
    top_n_candidates,
    rank_within_group,
)
from specimill.operators.parsing import with_column_no_pushdown, with_parsed_document
from specimill.scratch import materialize

DEFAULT_PAGE_SIZE = 10

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

_MAX_FIELDS_PARSED_BY_NAME = 100


def _select_field_searches(
    searches: DataFrame, output_field: Column, *extra_cols: Column
) -> DataFrame:
    """Select the single-field searches, with the field to return per hit as ``shown_field``."""
    return searches.where(F.col("field_name") != documents.CATCH_ALL_FIELD).select(
        "search_id",
        "field_name",
        "search_text",
        output_field.alias("shown_field"),
        *extra_cols,
    )


def _parse_searched_fields(field_searches: DataFrame, index: RowSource) -> DataFrame:
    """Return ``doc_id`` and ``document``, pruned to the fields used unless there are too many."""
    used_fields = (
        field_searches.select(F.explode(F.array("field_name", "shown_field")))
        .dropna()
        .distinct()
    )
    names = sorted(row[0] for row in used_fields.take(_MAX_FIELDS_PARSED_BY_NAME + 1))
    projection = names if len(names) <= _MAX_FIELDS_PARSED_BY_NAME else None
    return index.transform(
        lambda df: with_parsed_document(df, "doc_json", projection).drop("doc_json")
    )


def _find_exact_matches(field_searches: DataFrame, parsed_docs: DataFrame) -> DataFrame:
    """Join each search to the ``doc_id`` and output ``value`` of its exact matches."""
    return (
        parsed_docs.select("*", F.explode("document").alias("field_name", "texts"))
        .withColumn("search_text", F.explode(F.array_distinct("texts")))
        .join(broadcast_if_small(field_searches), ["field_name", "search_text"])
        .withColumn(
            "value", documents.get_field_value(F.col("document"), F.col("shown_field"))
        )
        .drop("document", "texts", "field_name", "search_text", "shown_field")
    )


def field_pages(searches: DataFrame, index: RowSource) -> DataFrame:
    """Return the requested page of each field search, with 1-based ``hit_no`` and ``total_hits``.

    Hits are ordered by the sortable copy of ``sort_field`` as a string, nulls last, then by
    ``doc_id``. Shallow pages shuffle only the top hits. Deep pages shuffle all hits and rank them
    in blocks, so that no search sends all of its hits to a single task.
    """
    page_size = F.coalesce("page_size", F.lit(DEFAULT_PAGE_SIZE)).cast("bigint")
    offset = F.coalesce("page_num", F.lit(0)) * page_size
    field_searches = _select_field_searches(
        searches,
        F.concat(F.lit(documents.SORT_PREFIX), "sort_field"),
        F.col("sort_desc").eqNullSafe(True).alias("descending"),
        (offset + 1).alias("first_hit"),
        (offset + page_size).alias("last_hit"),
    )
    hits = _find_exact_matches(
        field_searches, materialize(_parse_searched_fields(field_searches, index))
    )
    totals = hits.groupBy("search_id").agg(F.count("*").alias("total_hits"))

    value = F.col("value")
    is_shallow = F.col("last_hit") <= LEADING_ROWS
    order = [
        F.when(F.col("descending"), value).desc_nulls_last(),
        value.asc_nulls_last(),
        "doc_id",
    ]
    top_hits = top_n_candidates(hits.where(is_shallow), "search_id", *order)
    return (
        rank_within_group(
            top_hits.unionByName(hits.where(~is_shallow)), "search_id", *order
        )
        .where("rank BETWEEN first_hit AND last_hit")
        .select(
            "search_id",
            F.col("rank").alias("hit_no"),
            "doc_id",
            value.alias("sort_value"),
        )
        .join(totals, "search_id")
    )


def facet_counts(searches: DataFrame, index: RowSource) -> DataFrame:
    """Count the ``hits`` of each field search per value of its ``facet_field``."""
    facet_searches = _select_field_searches(
        searches.dropna(subset="facet_field"), F.col("facet_field")
    )
    return (
        _find_exact_matches(
            facet_searches, _parse_searched_fields(facet_searches, index)
        )
        .where(F.isnotnull("value"))
        .groupBy("search_id", F.col("value").alias("facet_value"))
        .agg(F.count("*").alias("hits"))
    )


def words(text: Column) -> Column:
    """Tokenize text into lowercase sequences of letters and decimal digits."""
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.array_remove(F.split(F.lower(F.array_join(tokens, " ")), " "), "")


def rank_free_text_hits(
    searches: DataFrame, index: RowSource, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` hits per free-text search by BM25 ``score`` on the catch-all field."""
    query_terms = searches.where(
        F.col("field_name") == documents.CATCH_ALL_FIELD
    ).select(
        "search_id",
        F.explode(F.array_distinct(words(F.col("search_text")))).alias("word"),
    )
    postings = materialize(_build_postings(index, query_terms.select("word")))
    corpus_stats = postings.where(F.col("word") == "").agg(
        F.count("*"), F.avg("length")
    )
    document_count, mean_length = corpus_stats.first()

    doc_freq = F.col("count")
    term_freq = F.col("repeats")
    idf = F.log(1 + (document_count - doc_freq + 0.5) / (doc_freq + 0.5))
    weights = (
        postings.groupBy("word")
        .count()
        .join(query_terms, "word")
        .withColumn("rarity", idf)
    )
    relative_length = F.try_divide("length", F.lit(mean_length).cast("double"))
    term_score = (
        F.col("rarity")
        * term_freq
        / (term_freq + BM25_K1 * (1 - BM25_B + BM25_B * relative_length))
    )
    # Floating-point sums are order-dependent, so round the score and break ties by doc_id.
    rank_window = Window.partitionBy("search_id").orderBy(
        F.round("score", 6).desc(), "doc_id"
    )
    return (
        postings.join(broadcast_if_small(materialize(weights)), "word")
        .groupBy("search_id", "doc_id")
        .agg(F.sum(term_score).alias("score"))
        .select(
            "search_id",
            F.row_number().over(rank_window).alias("hit_no"),
            "doc_id",
            "score",
        )
        .where(F.col("hit_no") <= top_n)
    )


def _build_postings(index: RowSource, query_terms: DataFrame) -> DataFrame:
    """Return each readable document's query term frequencies (``repeats``) and word ``length``.

    Every document also gets an empty-string sentinel posting, used to compute corpus statistics.
    """
    text = F.concat_ws(" ", F.col("document")[documents.CATCH_ALL_FIELD])
    sentinel_term = query_terms.sparkSession.range(1, numPartitions=1).select(F.lit(""))
    lookup_terms = broadcast_if_small(query_terms.union(sentinel_term))

    def extract_matching_tokens(df: DataFrame) -> DataFrame:
        readable = with_parsed_document(
            df, "doc_json", [documents.CATCH_ALL_FIELD]
        ).dropna(subset="document")
        return (
            with_column_no_pushdown(readable, "words", words(text))
            .withColumn("length", F.size("words"))
            .select(
                "doc_id", "length", F.explode(F.array_append("words", "")).alias("word")
            )
            .join(lookup_terms, "word", "left_semi")
        )

    return (
        index.transform(extract_matching_tokens)
        .groupBy("doc_id", "length", "word")
        .agg(F.count("*").alias("repeats"))
    )
