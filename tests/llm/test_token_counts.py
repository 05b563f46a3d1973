"""Test pre-token-based counts against full-text encoding with the tokenizer's own library."""

from __future__ import annotations

import json
import os
import random
from functools import partial

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from specimill.llm import queries
from specimill.llm.pre_tokens import load_tokenizer
from specimill.llm.token_counts import count_tokens
from tests.llm.samples import documents, read_table_rows


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_tokenizer(spark, queries.TOKENIZER_FILE)


def expected_token_counts(tokenizer_file, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    if tokenizer_file.endswith(".model"):
        encode = SentencePieceProcessor(model_file=path).encode
    else:
        encode = partial(Tokenizer.from_file(path).encode, add_special_tokens=False)
    return sorted(
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "name, common_pre_tokens",
    [
        *((queries.TOKENIZER_FILE, count) for count in (0, 30, 200_000)),
        *((name, 30) for name in ("word_bpe_49k.json", "piece_bpe_32k.model")),
    ],
)
def test_counts_agree_with_tokenizer_library(scattered_spark, name, common_pre_tokens):
    rng = random.Random(4)
    fragments = [*" \t\n\r\x00\x1c\x85\xa0\u2028'!é中😀²٣", "  "]
    fragments += ["'s", "'LL", "word", "12", "<|endoftext|>", "<s>", "▁"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)]
    code_points = [*range(0x80, 0xD800), *range(0xE000, 0x33500)]
    rare_chars = (map(chr, rng.sample(code_points, 9)) for _ in range(400))
    texts += [
        "".join(f"a{char}'s 1{char}" for char in characters)
        for characters in rare_chars
    ]
    texts += [
        None,
        "",
        "<|endoftext",
        "x" * 20_000,
        " " * 3000,
        "many words, " * 50_000,
    ]
    docs_df = documents(scattered_spark, enumerate(texts))
    actual = count_tokens(
        docs_df, load_tokenizer(scattered_spark, name), common_pre_tokens
    ).collect()
    assert sorted(actual) == expected_token_counts(name, enumerate(texts))


def test_sums_counts_for_duplicate_ids(spark, tokenizer):
    docs_df = documents(
        spark, [(1, "one two"), (1, "one two"), (None, "three"), (None, None)]
    )
    assert set(count_tokens(docs_df, tokenizer).collect()) == {(1, 14, 4), (None, 5, 1)}


def test_no_documents(spark, tokenizer):
    assert count_tokens(documents(spark, []), tokenizer).collect() == []


def test_rejects_tokenizer_without_pre_tokenizer(spark, tmp_path):
    (tmp_path / "whole.json").write_text(json.dumps({"pre_tokenizer": None}))
    with pytest.raises(ValueError, match="does not split"):
        load_tokenizer(spark, "whole.json", str(tmp_path))


def test_document_token_counts_query(spark, corpus):
    expected = expected_token_counts(
        queries.TOKENIZER_FILE, read_table_rows(corpus, "documents", "doc_id", "text")
    )
    actual_df = queries.document_token_counts(spark, corpus)
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert sorted(actual_df.collect()) == sorted(
        (*row, row[2] > 512) for row in expected
    )
