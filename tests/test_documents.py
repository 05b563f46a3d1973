"""Test objects and search documents against their full expected JSON, using synthetic records."""

from __future__ import annotations

import json

import pytest

from specimill.functions import documents
from specimill.model import LoadStamp
from specimill.operators import indexing, specimens
from specimill.sources.tables import SCHEMAS
from tests.brute_force.answers import canonicalize_json, flatten_by_pointer
from tests.brute_force.basics import loads
from tests.helpers import as_dict, evaluate
from tests.odd_tables import JSON_CORRUPTIONS

LOAD_STAMP = LoadStamp(time_ms=1643375628829, txn_id=42)


def test_specimen_maps_to_expected_object_and_document(spark):
    media = "𝒜" * 1030
    record = {
        "recordid": 7,
        "order_": "Pinales",
        "decimallatitude": 5.0,
        "eventdate": -1500,
    }
    record |= {
        "catalognumber": "0012",
        "ext_multimedia": media,
        "locality": "not selected",
    }
    occurrences_df = spark.createDataFrame([record], SCHEMAS["occurrences"])
    pair = specimens.specimen_pairs(occurrences_df, LOAD_STAMP, indexed_at=0).first()

    content = {"recordId": 7, "order": "Pinales", "decimalLatitude": 5.0}
    content |= {"eventDate": "1969-12-31 23:59:58", "catalogNumber": "0012"}
    content |= {"ext_multimedia": media}
    assert json.loads(pair.co) == {
        "id": "20.5000.123.TEST/7",
        "type": "Occurrence",
        "content": content,
        "metadata": {
            "createdOn": 1643375628829,
            "createdBy": "admin",
            "modifiedOn": 1643375628829,
            "modifiedBy": "admin",
            "txnId": 42,
            "internalMetadata": {},
        },
    }
    sortable_fields = {
        **{f"/{name}": str(value) for name, value in content.items()},
        "id": "20.5000.123.TEST/7",
        "type": "Occurrence",
        "objatt_type": "Occurrence",
        "objcreated": "20220128131348829",
        "objmodified": "20220128131348829",
        "dtindexed": "19700101000000000",
        "objatt_internal.created": "1643375628829",
        "objatt_internal.modified": "1643375628829",
        "metadata/createdOn": "1643375628829",
        "metadata/modifiedOn": "1643375628829",
    }
    assert json.loads(pair.es) == {
        **{name: [text] for name, text in sortable_fields.items()},
        **{f"sort_{name}": [text[:1024]] for name, text in sortable_fields.items()},
        "valid": ["true"],
        "aclRead": ["missing"],
        "aclWrite": ["missing"],
        "indexVersion": ["1"],
        "internal.all": [*map(str, content.values()), "1643375628829", "1643375628829"],
    }


def test_document_rebuilt_from_stored_json_matches_staged_document(work):
    pairs_df = specimens.specimen_pairs(
        specimens.current_specimens(work.table("occurrences")), LOAD_STAMP
    )
    stored_df = pairs_df.withColumnRenamed("co", "object_json")
    rebuilt_df = indexing.with_search_document(stored_df, LOAD_STAMP.time_ms).select(
        "doc_id", "doc_json"
    )
    staged_docs, rebuilt_docs = (
        {key: canonicalize_json(text) for key, text in as_dict(df).items()}
        for df in (pairs_df.select("id", "es"), rebuilt_df)
    )
    assert staged_docs and rebuilt_docs == staged_docs


def test_nested_content_is_flattened_to_any_depth(spark):
    contents = [
        '{"media":[{"type":"Image","size":1.50},{"type":"Sound"},{"type":"Image"}],"dry":true}',
        '{"a/b":{"~":[[1,[2]],{"_":3},null,{}]},"a":{"b":"[not a list"},"none":null}',
        '{"deep":' * 40 + '"end"' + "}" * 40,
        '[1,{"a":false}]',
    ]
    rows = [
        (f'{{"id":"{i}","content":{content}}}',) for i, content in enumerate(contents)
    ]
    stored_df = spark.createDataFrame(rows, ["object_json"])
    docs_df = indexing.with_search_document(stored_df, 0, nested=True).select(
        "doc_id", "doc_json"
    )
    pointer_fields = [
        {
            name: values
            for name, values in json.loads(text).items()
            if name.startswith("/")
        }
        for _, text in sorted(docs_df.collect())
    ]
    assert pointer_fields[0] == {
        "/media/_/type": ["Image", "Sound", "Image"],
        "/media/_/size": ["1.50"],
        "/dry": ["true"],
    }
    assert pointer_fields == [
        flatten_by_pointer(loads(content)) for content in contents
    ]


@pytest.mark.parametrize("names", [None, ["type"]])
def test_parse_document_requires_valid_json_with_string_as_first_id(spark, names):
    ids = ["a/1", "7", "true", "[x]", "", "-1.5E3"]
    valid_docs = [json.dumps({"id": [doc_id, 5], "type": ["T"]}) for doc_id in ids]
    invalid_ids = ["[7]", "[1e400]", "[true]", '[["a"]]', "[null]", '"a"']
    invalid_docs = [f'{{"id":{id_json}}}' for id_json in invalid_ids]
    invalid_docs += [corrupt(valid_docs[0]) for corrupt in JSON_CORRUPTIONS]
    parsed_ids = evaluate(
        spark,
        lambda text: documents.get_field_value(
            documents.parse_document(text, names), "id"
        ),
        valid_docs + invalid_docs,
    )
    assert parsed_ids == ids + [None] * len(invalid_docs)
