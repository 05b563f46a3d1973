"""Queries that run each operator with its standard settings on a directory of corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specimill.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    neighbours,
    pre_tokens,
    secret_scan,
    tables,
    token_counts,
    toxicity,
    toxicity_training,
    url_filter,
)

TOXIC_FROM_SCORE = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
STANDARD_MIX = mixing.MixConfig(
    mixing.round_robin_weights([5, 2, 1]), share=1.0, max_repeats=3
)
URL_RULES = {
    "org/": url_filter.ALLOW,
    "example.org/es/": url_filter.BLOCK,
    "example.org/en/1": url_filter.BLOCK,
    "com/fr/": url_filter.ALLOW,
    "com/de/": url_filter.BLOCK,
}


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the labelled training split."""
    docs = tables.scan(spark, data_dir, "documents")
    labels = tables.read(spark, data_dir, "labels").where(~tables.is_held_out())
    return toxicity.score_toxicity(
        docs, toxicity_training.fit_toxicity_model(docs, labels)
    ).select(
        "doc_id",
        tables.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM_SCORE).cast("int").alias("predicted"),
        F.array_join("words", " ").alias("words"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and closest match."""
    docs = tables.scan(spark, data_dir, "documents")
    items = tables.read(spark, data_dir, "benchmark")
    best_match = F.get("matches", 0)
    return decontamination.find_benchmark_items(docs, items).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").alias("n_items"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "edits", "first_word", "end_word")
        ),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = tables.read(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target under the standard mix."""
    plan = mixing.plan_mix(tables.scan(spark, data_dir, "documents"), STANDARD_MIX)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = tables.scan(spark, data_dir, "documents")
    model = language.fit_language_model(docs.where(~tables.is_held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id", tables.is_held_out().alias("held_out"), "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-rule counts and a digest."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    base_spans = F.filter(
        "spans", lambda span: span["rule"] < len(secret_scan.BASE_RULES)
    )
    return secret_scan.find_secrets(tables.scan(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_spans(rule.kind).alias(f"n_{rule.kind}")
            for rule in secret_scan.BASE_RULES
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the standard URL rules, falling back to rules mined from weak labels."""
    pages = tables.read(spark, data_dir, "pages")
    listed_rules = url_filter.create_listed_rules(spark, URL_RULES)
    mined_rules = url_filter.mine_rules(url_filter.weak_labels(pages, listed_rules))
    return url_filter.classify_urls(pages, listed_rules, mined_rules)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    tokenizer = pre_tokens.load_tokenizer(spark, TOKENIZER_FILE)
    counts = token_counts.count_tokens(
        tables.scan(spark, data_dir, "documents"), tokenizer
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count, at Jaccard >= 0.75 on five-word shingles."""
    docs = tables.read(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(docs, count_links=True).select(
        "doc_id", "n_shingles", "component_id", "component_size", "n_links"
    )
