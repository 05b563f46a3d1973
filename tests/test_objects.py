"""Tests for parsing and editing object JSON. The malformed inputs are synthetic."""

from __future__ import annotations

import json
import random
import struct

import pytest
from pyspark.sql import functions as F

from specimill.functions import json_text, objects, tagged_json, times
from specimill.operators import indexing
from specimill.operators.parsing import (
    with_parsed_document,
    with_parsed_object,
    with_object_details,
)
from tests.brute_force.basics import (
    canonical,
    format_double,
    fields,
    loads,
    read_object,
)
from tests.helpers import as_dict, evaluate
from tests.odd_tables import JSON_CORRUPTIONS, JSON_VALUES


@pytest.mark.parametrize("members", [(), ("type", "content", "metadata", "payloads")])
def test_parsing_requires_well_formed_object_with_string_id(spark, members):
    text = '{"id":"a","type":"T","content":{"id":"inner"}}'
    texts = [text, f" {text}\n", *(corrupt(text) for corrupt in JSON_CORRUPTIONS)]
    ids = evaluate(spark, lambda col: objects.parse_object(col, *members)["id"], texts)
    assert ids == ["a", "a", *[None] * len(JSON_CORRUPTIONS)]


def test_parsing_matches_python_for_single_character_mutations(spark):
    text = r'{"id":"a\"1","content":{"n":-1.50e3,"s\\":":5,","l":[0,{"x":true}],"z":null},"t":7}'
    mutations = {
        text[:position] + char + text[position + num_removed :]
        for position in range(len(text) + 1)
        for num_removed in (0, 1)
        for char in ["", *"\"\\{}[]:,.-+0e|/' \t\n\x00\x0c\xa0\u2028𝒜"]
    }
    df = with_parsed_object(
        spark.createDataFrame(sorted(mutations), "string"), "value", "content"
    )
    parsed_struct = F.struct(
        "object.id",
        objects.field_texts(F.col("value")),
        objects.field_count(df.object.content),
    )
    actual = as_dict(df.where(F.isnotnull("object")).select("value", parsed_struct))
    valid = {raw: obj for raw in mutations if (obj := read_object(raw))}
    assert actual == {
        raw: (obj["id"], fields(obj), len(fields(obj))) for raw, obj in valid.items()
    }


def test_type_mismatch_in_one_member_does_not_affect_others(spark):
    text = '{"content":"text","metadata":{"txnId":"x","createdOn":5},"id":"a","payloads":{}}'
    (parsed,) = evaluate(
        spark,
        lambda col: objects.parse_object(col, "content", "metadata", "payloads"),
        [text],
    )
    assert (parsed.id, parsed.content, parsed.payloads) == ("a", None, None)
    assert (parsed.metadata.createdOn, parsed.metadata.txnId) == (5, None)


def test_field_texts_keeps_only_strings_and_verbatim_numbers(spark):
    content = '{"a":1.50,"b":1e3,"c":-0,"d":"5|","e":"x\\u003d","f":true,"g":null,"h":[1],"a":5.0}'
    assert evaluate(
        spark, objects.field_texts, [f'{{"id":"x","content":{content}}}']
    ) == [{"a": "5.0", "b": "1e3", "c": "-0", "d": "5|", "e": "x="}]


def test_tag_untag_round_trip_is_lossless(spark):
    texts = [
        f'{{"k\\":" : {value},"list":[ {value}, {value}]}}' for value in JSON_VALUES
    ]
    assert (
        evaluate(spark, lambda col: tagged_json.untag(tagged_json.tag(col)), texts)
        == texts
    )


def test_large_json_is_parsed_without_truncation(spark):
    content = {"escapes": '"\\\n' * 300_000, **{f"n{i}": i for i in range(5_000)}}
    (actual,) = evaluate(
        spark, objects.field_texts, [json.dumps({"id": "a", "content": content})]
    )
    assert actual == {name: str(value) for name, value in content.items()}


def test_parsing_handles_long_numbers_deep_nesting_and_duplicate_keys(spark):
    def make_nested_json(depth):
        return '[{"\\"]":' * depth + "1.50" + "}]" * depth

    values = [
        "9" * 1001,
        '{"k":1,"k":2}',
        *(make_nested_json(depth) for depth in (550, 10_000)),
    ]
    texts = [
        f'{{"content":{{"x":{v},"scientificName":"Abies"}},"id":"a"}}' for v in values
    ]
    store_df = spark.createDataFrame(texts, "string").toDF("object_json")
    details_df = with_object_details(
        store_df, "id", "scientific_name", "content_fields"
    )
    assert details_df.drop("object_json").collect() == [
        ("a", "Abies", 2),
        *[("a", "Abies", 1)] * 3,
    ]
    assert (
        evaluate(spark, objects.field_texts, texts)[1:]
        == [{"scientificName": "Abies"}] * 3
    )

    updated = evaluate(
        spark, lambda col: objects.change_id(col, F.lit("a"), F.lit("b")), texts
    )
    assert updated == [text.replace('"a"', '"b"') for text in texts]
    assert (
        evaluate(spark, objects.object_id, [f'{{"id":{v}}}' for v in values])
        == [None] * 4
    )

    documents_df = spark.createDataFrame(
        [f'{{"x":{v},"id":["a"]}}' for v in values], "string"
    )
    for field_names in (None, []):
        parsed_df = with_parsed_document(documents_df, "value", field_names)
        assert parsed_df.selectExpr("document['id'][0]").collect() == [("a",)] * 4


def test_large_string_is_parsed_and_indexed_without_truncation(spark):
    text = F.concat(
        F.lit('{"id":"a","content":{"x":"'), F.repeat("y", 21_000_000), F.lit('"}}')
    )
    df = spark.createDataFrame([("y",)], ["y"]).select(text.alias("object_json"))
    indexed_df = with_parsed_document(
        indexing.with_search_document(df, indexed_at=0), "doc_json"
    )
    lengths = indexed_df.selectExpr(
        "length(document['/x'][0])", "length(document['sort_/x'][0])"
    )
    assert lengths.collect() == [(21_000_000, 1024)]


@pytest.mark.parametrize(
    ("members", "kept"),
    [
        ('"payloads":[ ],"payloadsToDelete":["a"]', ""),
        ('"p\\u0061yloadsToDelete":null', ""),
        (
            '"payloads":[{"size":1.0}],"payloadsToDelete":[]',
            ',"payloads":[{"size":1.0}]',
        ),
        ('"content":{"payloads":[],"n":1.50}', ',"content":{"payloads":[],"n":1.50}'),
        ('"payloads":"[]","type":null', ',"payloads":"[]","type":null'),
    ],
)
def test_update_drops_only_empty_payloads_and_payloads_to_delete(spark, members, kept):
    (cleaned,) = evaluate(spark, objects.tidy_payloads, [f'{{"id":"a",{members}}}'])
    assert canonical(loads(cleaned)) == canonical(loads(f'{{"id":"a"{kept}}}'))


def test_change_id_replaces_only_matching_object_and_content_ids(spark):
    template = '{"id":"%s","content":{"id":"%s","target":"old","n":1.50},"metadata":{"id":"old"}}'
    updated = evaluate(
        spark,
        lambda col: objects.change_id(col, F.lit("old"), F.lit("$1")),
        [template % ("old", "old"), template % ("old", "other")],
    )
    assert updated == [template % ("$1", "$1"), template % ("$1", "other")]


def test_doubles_are_formatted_with_shortest_representation(spark):
    rng = random.Random(1)
    numbers = [0.0, 5.0, -0.25, 0.001, 0.0005, 9999999.0, 1e7, 2e23]
    numbers += [rng.uniform(-180, 180) for _ in range(100)]
    numbers += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(100)]
    formatted = evaluate(spark, json_text.double_text, numbers, "double")
    assert formatted[:8] == "0.0 5.0 -0.25 0.001 5.0E-4 9999999.0 1.0E7 2.0E23".split()
    assert formatted == [format_double(number) for number in numbers]


def test_timestamps_are_floored_and_use_utc_proleptic_gregorian(spark):
    epoch_millis = [-1500, 1615689000999, -12219292800001, -(2**63), None]
    assert evaluate(spark, times.second_text, epoch_millis, "bigint") == [
        "1969-12-31 23:59:58",
        "2021-03-14 02:30:00",
        "1582-10-14 23:59:59",
        "-292275055-05-16 16:47:04",
        None,
    ]
    assert evaluate(
        spark, times.compact_text, [-1, 1643375628829, 2**63 - 1], "bigint"
    ) == [
        "19691231235959999",
        "20220128131348829",
        "+2922789940817071255807",
    ]
