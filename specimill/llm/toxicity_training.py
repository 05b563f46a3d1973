"""Train a toxicity lexicon and its term weights from labelled documents."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimill.llm.lexicon import Term
from specimill.llm.near_duplicates import near_duplicate_groups
from specimill.llm.texts import make_text_udf
from specimill.llm.toxicity import (
    SEED_TERMS,
    ToxicityModel,
    lexicon_term,
    logistic,
    extract_words,
)
from specimill.operators.grouping import broadcast_if_small
from specimill.scratch import materialize

_STEM_LENGTHS = range(3, 11)
_MAX_TERM_LENGTH = 40
# A stem is redundant if a single word accounts for more than this share of its toxic occurrences.
_MAX_SINGLE_FORM_SHARE = 0.7
# A candidate's toxic rate must exceed the base rate by this fraction of (1 - base rate).
_MIN_TOXIC_ASSOCIATION = 0.2
# Expected number of candidates that pass by chance; training assigns them low weights.
_EXPECTED_FALSE_POSITIVE_TERMS = 150
_REGULARIZATION_STRENGTH = 0.1
_TRAINING_STEPS = 500
# Terms that raise the odds by less than about 5% are pruned from the fitted lexicon.
_MIN_TERM_WEIGHT = 0.05

_HIT_TYPE = pa.struct(
    [
        ("word", pa.string()),
        ("term", pa.int32()),
        ("edits", pa.int32()),
        ("force", pa.float64()),
    ]
)
_FEATURES_TYPE = pa.struct([("length", pa.float64()), ("hits", pa.list_(_HIT_TYPE))])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seeds: Sequence[str] = SEED_TERMS,
    max_benign_words: int = 50_000,
    max_sample_rows: int = 50_000,
) -> ToxicityModel:
    """Fit a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Every word and stem that is statistically significant across those documents is a candidate,
    and is pruned only by its fitted weight. Near-duplicates with the same label count once per
    word. Weights are fitted on a deterministic sample of at most ``max_sample_rows`` documents.
    The sample's non-toxic texts also supply an allowlist of the ``max_benign_words`` most frequent
    words that only fuzzy-match a term.

    Null labels and ids are ignored, an id with both labels is treated as toxic, and identical
    texts with the same label are deduplicated. Without labels, the model keeps the seed terms.
    """

    def join_texts(df: DataFrame) -> DataFrame:
        return docs.select("doc_id", "text").join(broadcast_if_small(df), "doc_id")

    doc_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    by_text = join_texts(materialize(doc_labels)).groupBy(F.xxhash64("text"), "toxic")
    deduped = materialize(
        by_text.agg(F.min("doc_id").alias("doc_id")).select("doc_id", "toxic")
    )
    grouped = materialize(
        deduped.join(_find_near_duplicates(join_texts(deduped)), "doc_id", "left")
    )

    prior = ToxicityModel.of_seeds(seeds)
    significant_terms = _select_significant_terms(join_texts(grouped))
    new_terms = [term for term in significant_terms if term not in prior.terms]
    new_weights = np.zeros((len(new_terms), prior.weights.shape[1]))
    prior = ToxicityModel(
        (*prior.terms, *new_terms), np.vstack([prior.weights, new_weights])
    )

    bucket = F.pmod(F.xxhash64("doc_id"), max(1, deduped.count()))
    sample = (
        deduped.where(bucket < max_sample_rows)
        .orderBy(bucket, "doc_id")
        .limit(max_sample_rows)
    )
    return _fit_on_sample(prior, join_texts(sample), max_benign_words)


def _find_near_duplicates(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` that has a near-duplicate, with its cluster id as ``family``."""
    duplicates = near_duplicate_groups(docs).where("component_size > 1")
    return duplicates.groupBy("doc_id").agg(F.min("component_id").alias("family"))


def _select_significant_terms(labelled_docs: DataFrame) -> list[Term]:
    """Select all words and stems significantly associated with toxic documents, using a G-test.

    The test assumes independent observations, so each near-duplicate cluster (``family``) counts
    as one document containing the words of all its members.
    """

    def extract_distinct_words(text: str) -> list[str]:
        return list(
            {
                word
                for token in set(text.lower().split())
                for word in extract_words(token)
            }
        )

    def g_test_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    words_udf = make_text_udf(
        labelled_docs.sparkSession, extract_distinct_words, pa.list_(pa.string())
    )

    def explode_words_where(condition: str) -> DataFrame:
        word = F.explode(words_udf("text")).alias("word")
        return labelled_docs.where(condition).select("family", "toxic", word)

    vocabulary = materialize(
        explode_words_where("family IS NULL")
        .union(explode_words_where("family IS NOT NULL").distinct())
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("uses"))
    )
    vocab_size, toxic_total, total = vocabulary.agg(
        F.count("*"), F.sum("toxic"), F.sum("uses")
    ).first()
    if not toxic_total or toxic_total == total:
        return []

    toxic_count = F.col("toxic")
    term_count = F.col("uses")
    base_rate = toxic_total / total
    log_likelihood_ratio = g_test_term(toxic_count, term_count * base_rate)
    log_likelihood_ratio += g_test_term(
        term_count - toxic_count, term_count * (1 - base_rate)
    )
    is_associated = toxic_count > term_count * (
        base_rate + _MIN_TOXIC_ASSOCIATION * (1 - base_rate)
    )
    significant_terms = (
        vocabulary.withColumn("cut", F.explode(F.lit([0, *_STEM_LENGTHS])))
        .where(f"if(cut = 0, length(word) <= {_MAX_TERM_LENGTH}, length(word) >= cut)")
        .selectExpr(
            "if(cut = 0, word, left(word, cut)) AS letters", "cut > 0 AS is_stem", "*"
        )
        .groupBy("letters", "is_stem")
        .agg(
            F.sum(toxic_count).alias("toxic"),
            F.sum(term_count).alias("uses"),
            F.max(toxic_count).alias("top_form"),
        )
        .where(f"top_form <= {_MAX_SINGLE_FORM_SHARE} * toxic OR NOT is_stem")
        .where(
            is_associated
            & (
                log_likelihood_ratio
                >= math.log(max(vocab_size / _EXPECTED_FALSE_POSITIVE_TERMS, 20))
            )
        )
        .select("letters", "is_stem")
    )
    return [lexicon_term(*row) for row in sorted(significant_terms.collect())]


def _fit_on_sample(
    prior: ToxicityModel, sample: DataFrame, max_benign_words: int
) -> ToxicityModel:
    """Fit the model on a sample, treating fuzzy matches in non-toxic texts as benign words.

    Benign words seen in only one text are still included in the fit, as a proxy for benign words
    missing from the sample.
    """
    broadcast_prior = sample.sparkSession.sparkContext.broadcast(prior)
    features_udf = make_text_udf(
        sample.sparkSession,
        lambda text: broadcast_prior.value.evidence(text),
        _FEATURES_TYPE,
    )
    examples = materialize(
        sample.select("doc_id", "toxic", features_udf("text").alias("it"))
    )
    hits = examples.select("doc_id", "toxic", F.inline("it.hits"))
    benign_hits = hits.where(
        f"edits > 0 AND toxic = 0 AND length(word) <= {_MAX_TERM_LENGTH}"
    )
    benign_hits = materialize(
        benign_hits.groupBy("word").agg(F.count_distinct("doc_id").alias("texts"))
    )

    feature_index = (F.col("term") * prior.weights.shape[1] + F.col("edits")).alias(
        "feature"
    )
    sparse_features = (
        hits.join(benign_hits, "word", "left")
        .where("texts IS NULL OR texts <= 1 - toxic")
        .groupBy("doc_id", feature_index)
        .agg(F.round(F.sum("force"), 6).alias("force"))
    )
    docs = examples.groupBy("doc_id", "toxic").agg(F.max("it.length").alias("length"))
    weights, bias, length_weight = _fit_logistic_regression(
        prior,
        docs.toArrow().sort_by("doc_id"),
        sparse_features.toArrow().sort_by(
            [("doc_id", "ascending"), ("feature", "ascending")]
        ),
    )
    most_frequent = (
        benign_hits.orderBy(F.desc("texts"), "word").limit(max_benign_words).toArrow()
    )
    benign_words = frozenset(most_frequent["word"].to_pylist())
    keep_mask = weights.max(axis=1) >= _MIN_TERM_WEIGHT
    terms = tuple(compress(prior.terms, keep_mask))
    return ToxicityModel(terms, weights[keep_mask], bias, length_weight, benign_words)


def _fit_logistic_regression(
    prior: ToxicityModel, docs: pa.Table, sparse_features: pa.Table
) -> tuple[np.ndarray, float, float]:
    """Fit a logistic regression with L2 regularization towards the prior.

    Return the term weights, bias and length weight. Term weights are constrained to be
    non-negative and the length weight non-positive, so length alone cannot raise the score.
    """
    row_indices = np.searchsorted(
        docs["doc_id"].to_numpy(), sparse_features["doc_id"].to_numpy()
    )
    feature_indices = sparse_features["feature"].to_numpy()
    values = sparse_features["force"].to_numpy()
    is_toxic = docs["toxic"].to_numpy()
    lengths = docs["length"].to_numpy()
    initial_weights = np.append(prior.weights, [0, prior.bias])

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        term_logits = np.bincount(
            row_indices, weights[feature_indices] * values, len(docs)
        )
        errors = logistic(term_logits - weights[-2] * lengths + weights[-1]) - is_toxic
        term_gradient = np.bincount(
            feature_indices, errors[row_indices] * values, prior.weights.size
        )
        l2_gradient = _REGULARIZATION_STRENGTH * (weights - initial_weights)
        return np.append(term_gradient, [-errors @ lengths, errors.sum()]) + l2_gradient

    # Rprop: each weight has its own step size, which grows while its gradient keeps the same sign.
    weights, step_sizes, prev_gradient = (
        initial_weights,
        np.full(len(initial_weights), 0.05),
        0,
    )
    for _ in range(_TRAINING_STEPS):
        gradient = compute_gradient(weights)
        sign_agreement = gradient * prev_gradient
        step_sizes = np.clip(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
            1e-6,
            0.2,
        )
        prev_gradient = np.where(sign_agreement < 0, 0, gradient)
        weights = weights - step_sizes * np.sign(prev_gradient)
        weights[:-1] = np.maximum(weights[:-1], 0)

    # Offset the change in bias so that seeds absent from the training data keep their prior odds.
    unseen_seeds = (initial_weights > 0) & (
        np.bincount(feature_indices, minlength=len(initial_weights)) == 0
    )
    weights[unseen_seeds] += prior.bias - weights[-1]
    return weights[:-2].reshape(prior.weights.shape), weights[-1], -weights[-2]
