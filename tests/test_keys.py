"""Tests for IDs, salts and row keys."""

from __future__ import annotations

from bisect import bisect_right
from functools import partial

import pytest
from pyspark.errors import SparkRuntimeException

from specimill.functions import keys
from tests.brute_force.basics import salt
from tests.helpers import evaluate
from tests.odd_tables import IDS, TEXTS

# String.hashCode() & 0xfffffff, as a JVM computes it.
KNOWN_HASHES = {
    "20.5000.123.TEST/2916087871": 146697261,
    "20.5000.123.TEST/699168": 151301915,
    "a": 97,
    "ü€": 16176,
    "𝒜x": 54941265,
    "": 0,
}


def test_hash_matches_java_hash_code_masked_to_28_bits(spark):
    assert evaluate(spark, keys.text_hash, [*KNOWN_HASHES, None]) == [
        *KNOWN_HASHES.values(),
        None,
    ]


def test_hash_uses_utf16_code_units_at_encoding_boundaries(spark):
    texts = [*TEXTS, *map(chr, (0x7F, 0x80, 0x7FF, 0x800, 0xFFFF, 0x10000, 0x10FFFF))]
    assert evaluate(spark, keys.text_hash, texts) == [
        salt(text, 2**28) for text in texts
    ]


@pytest.mark.parametrize(
    ("modulus", "key"), [(1, "0:a"), (10, "7:a"), (11, "09:a"), (1000, "097:a")]
)
def test_salt_is_zero_padded_to_max_salt_width(spark, modulus, key):
    assert evaluate(spark, partial(keys.row_key, modulus=modulus), ["a", None]) == [
        key,
        None,
    ]


def test_id_round_trips_through_row_key(spark):
    assert (
        evaluate(spark, lambda col: keys.id_from_key(keys.row_key(col, 100)), IDS)
        == IDS
    )


def test_id_from_key_returns_whole_key_without_separator(spark):
    assert evaluate(spark, keys.id_from_key, ["nosep", "1:a:b", ":"]) == [
        "nosep",
        "a:b",
        "",
    ]


def test_salt_prefix_must_be_a_32_bit_integer(spark):
    salts = {"007:a": 7, "+1:": 1, "-2147483648:a": -(2**31), "2147483648:a": None}
    salts |= dict.fromkeys(["1", " 1:a", "1.0:a", ":a", "٣:a"])
    assert evaluate(spark, keys.salt_from_key, list(salts)) == list(salts.values())


def test_strict_parsing_fails_on_a_malformed_key(spark):
    parse_strict = partial(keys.salt_from_key, strict=True)
    assert evaluate(spark, parse_strict, ["2:a"]) == [2]
    with pytest.raises(
        SparkRuntimeException, match="Expected key in form .* Received: nosep"
    ):
        evaluate(spark, parse_strict, ["2:a", "nosep"])


@pytest.mark.parametrize("modulus", [0, -3])
def test_modulus_must_be_positive(spark, modulus):
    with pytest.raises(ValueError, match="must be positive"):
        evaluate(spark, partial(keys.row_key, modulus=modulus), ["a"])


@pytest.mark.parametrize("modulus", [1, 3, 10, 11, 100])
def test_region_assignment_follows_split_key_boundaries(spark, modulus):
    row_keys = [
        "",
        "0:a",
        "1",
        "10:a",
        "09:a",
        "9:a",
        "99:z",
        "3:",
        "-1:a",
        "x",
        "1x",
        ":",
    ]
    expected = [bisect_right(keys.region_split_keys(modulus), key) for key in row_keys]
    assert (
        evaluate(spark, partial(keys.region_of, modulus=modulus), row_keys) == expected
    )
