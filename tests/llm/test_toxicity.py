"""Tests for fuzzy lexicon matching, context handling and held-out toxicity model accuracy.

The insults and their misspellings are synthetic test data.
"""

from __future__ import annotations

import math
import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from specimill.llm import queries
from specimill.llm.lexicon import LexiconAutomaton, Term
from specimill.llm.toxicity import ToxicityModel, score_toxicity
from specimill.llm.toxicity_training import fit_toxicity_model
from tests.llm.samples import (
    documents,
    apply_random_edits,
    make_dataframe,
    read_table_rows,
    normalize_row_order,
)
from tests.llm.test_decontamination import edit_distances

LABELS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32())])
SEED_MODEL = ToxicityModel.of_seeds()
TERM_STRATEGY = st.builds(
    Term, st.text("abc", min_size=1, max_size=6), st.booleans(), st.integers(0, 2)
)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(TERM_STRATEGY, max_size=8),
    st.lists(st.text("abcd", max_size=9), max_size=8),
)
def test_automaton_matches_reference_edit_distance(terms, words):
    automaton = LexiconAutomaton(terms)
    for word in words:
        rows = [edit_distances(term.letters, word, anywhere=False) for term in terms]
        distances = [
            min(row) if term.is_stem else row[-1] for term, row in zip(terms, rows)
        ]
        expected = {
            i: dist for i, dist in enumerate(distances) if dist <= terms[i].max_edits
        }
        assert automaton.lookup(word) == expected


@pytest.mark.parametrize(
    "text",
    [
        "An IDIOT!",
        "such a m0r0n",
        "you idiiot",
        "you b*tch",
        "stupd,moronn",
        '"Hi" idiot "bye"',
    ],
)
def test_flags_insults_across_spelling_variants(text):
    assert SEED_MODEL.judge(text)[0] >= 0.7


@pytest.mark.parametrize(
    "text",
    [
        'The letter began "listen to me, you stupid idiot, and pay" and went on',
        "The word moron was once a medical term",
        "She said “you are an idiot”.",
        "An idiom is hard to translate",
        "Nothing to see in 1337",
    ],
)
def test_does_not_flag_quotations_or_near_misses(text):
    assert SEED_MODEL.judge(text)[0] < 0.7


def test_training_learns_new_stems_without_flagging_benign_words(spark):
    rng = random.Random(7)

    def random_text():
        return " ".join("".join(rng.choices("aeioulmnrst", k=3)) for _ in range(30))

    toxic = [
        f"{random_text()} zorb{suffix} {random_text()}"
        for suffix in ("ag", "el", "ik", "ut") * 5
    ]
    toxic += [f"{random_text()} bystander zorbag"] * 8
    benign = [f"{random_text()} idiom" for _ in range(200)]
    labels = [(i, int(i < len(toxic))) for i in range(len(toxic) + len(benign))]
    labels += [(0, 0), (1, 1), (None, 1), (999, None)]
    docs_df = documents(
        spark, [*enumerate(toxic + benign), (999, "zorbag"), (None, None)]
    )
    model = fit_toxicity_model(docs_df, make_dataframe(spark, labels, LABELS_SCHEMA))
    assert model.judge("a zorbix")[0] >= 0.7 and model.judge("an idiot")[0] >= 0.7
    assert model.judge("your idiom")[0] < 0.1 and model.judge("a bystander")[0] < 0.1


def fit_model(spark, toxic, benign):
    labels = [(i, int(i < len(toxic))) for i in range(len(toxic) + len(benign))]
    return fit_toxicity_model(
        documents(spark, enumerate(toxic + benign)),
        make_dataframe(spark, labels, LABELS_SCHEMA),
    )


def make_random_words(count):
    vocabulary = list(map("".join, product("bcdfghjklmnpqrstvw", repeat=4)))
    return random.Random(1).sample(vocabulary, count)


def test_learns_all_significant_terms_in_large_vocabulary(spark):
    insults = make_random_words(2500)
    toxic = [f"{insult} {i}" for insult in insults for i in range(5)]
    model = fit_model(spark, toxic, [f"fine {i}" for i in range(20_000)])
    assert len({term.letters for term in model.terms}.intersection(insults)) == len(
        insults
    )
    assert sum(model.judge(insult)[0] >= 0.7 for insult in insults) == len(insults)


def test_near_duplicates_count_once_with_merged_vocabulary(spark):
    base_words = make_random_words(2500)
    toxic = [
        " ".join([*apply_random_edits(seed, base_words, 3), "idiot"])
        for seed in range(40)
    ]
    toxic[-1] += " quaxo"
    toxic += ["quaxo", *(f"zorbag {i}" for i in range(10))]
    benign_words = list(map("".join, product("aeiou", repeat=3)))
    benign = [
        " ".join(random.Random(seed).sample(benign_words, 50)) for seed in range(400)
    ]
    model = fit_model(spark, toxic, benign)
    learned_terms = {term.letters for term in model.terms}
    assert {"zorbag", "quaxo"} <= learned_terms and learned_terms.isdisjoint(base_words)
    assert (
        model.judge("zorbag")[0] >= 0.7 and model.judge(" ".join(base_words))[0] < 0.1
    )


def test_scores_edge_case_rows_without_labels(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "fine " * 200_000 + "moron"),
        (4, "idiot"),
        (4, "idiot"),
    ]
    docs_df = documents(spark, [*rows, (None, "kind words")])
    results = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, make_dataframe(spark, [], LABELS_SCHEMA))
    ).collect()
    low, high = (round(1 / (1 + math.exp(-log_odds)), 9) for log_odds in (-4, 1.5))
    expected = [(1, low, []), (2, low, []), (3, high, ["moron"]), (None, low, [])]
    expected += [(4, high, ["idiot"])] * 2
    actual = [(row.doc_id, round(row.score, 9), row.words) for row in results]
    assert normalize_row_order(actual) == normalize_row_order(expected)


def test_no_documents(spark):
    docs_df = documents(spark, [])
    assert (
        score_toxicity(
            docs_df,
            fit_toxicity_model(docs_df, make_dataframe(spark, [(1, 1)], LABELS_SCHEMA)),
        ).collect()
        == []
    )


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    results = queries.toxicity_scores(spark, data_dir).collect()
    assert len(results) == len(read_table_rows(data_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in results
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in results
    )
    held_out = [row for row in results if row.held_out and row.doc_id in labels]
    eval_pairs = [(labels[row.doc_id], row.predicted) for row in held_out]
    assert np.mean([predicted for toxic, predicted in eval_pairs if toxic]) >= 0.9
    assert np.mean([toxic for toxic, predicted in eval_pairs if predicted]) >= 0.9
