"""Build a training mix from raw documents in five ``specimill.llm`` stages.

Each stage takes a session, the previous stage's output, and the standard tables directory. It
returns documents with the same columns, which are materialized before the next stage starts.
Extra columns pass through regardless of name, and empty input produces empty output. Rows with
the same ``doc_id`` and text are treated identically in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimill.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    secret_scan,
    tables,
)
from specimill.llm.queries import STANDARD_MIX
from specimill.scratch import new_scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents without letters, or in a script that none of the declared languages uses.

    Undeclared languages and gibberish in a known script are kept, as they share trigrams with the
    declared languages. Null and empty texts are dropped. Rows with a null ``lang`` are excluded
    from model fitting but are not dropped for that reason.
    """
    return language.keep_known_languages(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Documents with no words or no id are always kept.
    """
    return near_duplicates.deduplicate_by_group(
        docs, near_duplicates.near_duplicate_groups(docs)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a verbatim or edited benchmark item. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, tables.read(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder and recompute ``n_chars``.

    No documents are dropped. A null text stays null and has a null length.
    """
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so each source contributes its target share of words.

    A null source is treated like any other source. Documents with no words are never sampled.
    """
    return mixing.apply_mix(docs, STANDARD_MIX)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in ``sf_dir``, with one row per sampled copy."""
    docs = tables.scan(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs
