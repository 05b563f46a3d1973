"""Tests for JSON Schema keywords. Each case maps JSON strings to their expected violations.

All schemas, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import json

import pytest

from specimill.operators import validation

RECURSIVE_SCHEMA = {
    "required": ["name"],
    "properties": {"parts": {"items": {"$ref": "#"}}},
}
NODE_REF = {"$ref": "#/$defs/node"}
BINARY_NODE_SCHEMA = {
    "type": "object",
    "properties": {"left": NODE_REF, "right": NODE_REF},
}
# Each definition references the next twice, so inlining every $ref would blow up exponentially.
CHAINED_REF_DEFS = {
    str(step): {"prefixItems": [{"$ref": f"#/$defs/{step + 1}"}] * 2}
    for step in range(14)
} | {"14": {"type": "string"}}
CASES = {
    "kinds": (
        {"items": {"type": ["integer", "null"]}},
        {
            "[1, 2.0, null, 1e2]": [],
            '[1.5, "1", true]': ["/0 type", "/1 type", "/2 type"],
        },
    ),
    "strings": (
        {"items": {"minLength": 2, "maxLength": 3, "pattern": "^[A-Z𝒜]+$"}},
        {
            '["𝒜𝒜𝒜", 5]': [],
            '["A", "ABCD", "ab"]': ["/0 minLength", "/1 maxLength", "/2 pattern"],
        },
    ),
    "numbers": (
        {"items": {"minimum": -90, "exclusiveMaximum": 90, "multipleOf": 0.1}},
        {
            '[-90, 0.3, "100"]': [],
            "[-90.1, 90, 0.35]": ["/0 minimum", "/1 exclusiveMaximum", "/2 multipleOf"],
        },
    ),
    "values": (
        {"items": {"enum": ["1", 2, None, {"a": [1]}]}},
        {
            '["1", 2.0, null, {"a":[1.0]}]': [],
            '[1, "2", {}]': ["/0 enum", "/1 enum", "/2 enum"],
        },
    ),
    "members": (
        {
            "properties": {"a/b": {"const": 1}},
            "patternProperties": {"^x": {"type": "string"}},
            "additionalProperties": False,
            "propertyNames": {"maxLength": 3},
            "dependentRequired": {"x1": ["x2"]},
            "maxProperties": 2,
        },
        {
            '{"x1": "", "x2": ""}': [],
            '{"a/b": null, "x1": 1}': ["/a~1b const", "/x1 type", "/x2 required"],
            '{"y": 1, "xxxx": "", "x": ""}': [
                " maxProperties",
                "/xxxx propertyNames",
                "/y additionalProperties",
            ],
        },
    ),
    "lists": (
        {
            "prefixItems": [{"type": "string"}],
            "uniqueItems": True,
            "contains": {"type": "number"},
        },
        {
            '["1", 1]': [],
            "[1, 1.0]": [" uniqueItems", "/0 type"],
            '["a", {"a":1,"b":2}, {"b":2,"a":1}]': [" contains", " uniqueItems"],
        },
    ),
    "combinations": (
        {
            "allOf": [{"type": "object"}],
            "anyOf": [{"required": ["name"]}, {"required": ["key"]}],
            "oneOf": [{"required": ["year"]}, {"required": ["date"]}],
            "not": {"required": ["secret"]},
            "if": {"required": ["lat"]},
            "then": {"required": ["lon"]},
        },
        {
            '{"key": 1, "year": 1}': [],
            '{"year": 1, "date": 1}': [" anyOf", " oneOf"],
            '{"key": 1, "year": 1, "secret": 1, "lat": 1}': [" not", "/lon required"],
        },
    ),
    "links": (
        {
            "$defs": {"code": {"maxLength": 2}},
            "properties": {
                "country": {"$ref": "#/$defs/code"},
                "by": {"$ref": "Agent"},
            },
        },
        {'{"country": "abc", "by": {}}': ["/by/name required", "/country maxLength"]},
    ),
    "recursion": (
        RECURSIVE_SCHEMA,
        {
            '{"name": 1, "parts": [{"name": 1}]}': [],
            '{"name":1,"parts":[{"name":1,"parts":[{"name":1},{}]}]}': [
                "/parts/0/parts/1/name required"
            ],
        },
    ),
    "branching recursion": (
        {"$defs": {"node": BINARY_NODE_SCHEMA}, **NODE_REF},
        {
            '{"left":{},"right":' * 12 + "{}" + "}" * 12: [],
            '{"left":{"right":' * 20 + "7" + "}}" * 20: ["/left/right" * 20 + " type"],
        },
    ),
    "recursion through choices": (
        {"oneOf": [{"type": "number"}, {"type": "array", "items": {"$ref": "#"}}]},
        {
            "[1, [[2], [[3]]]]": [],
            '[1, [[2], [["3"]]]]': [" oneOf"],
            "[[null]]": [" oneOf"],
        },
    ),
    "much used links": (
        {"$defs": CHAINED_REF_DEFS, "$ref": "#/$defs/0"},
        {
            "[" * 14 + '""' + "]" * 14: [],
            '["",' * 14 + "5" + "]" * 14: ["/1" * 14 + " type"],
        },
    ),
    "patterns that Java spells otherwise": (
        {
            "prefixItems": [
                {"pattern": p} for p in ("^[^[]+$", "^[a&&b]{2}{$", r"^\s[^]$", "^a$")
            ]
        },
        {
            r'["a]", "&b{", "\u00a0\n", "a"]': [],
            r'["a[", "ab", "ab", "a\n"]': [
                f"/{position} pattern" for position in range(4)
            ],
        },
    ),
    "unevaluated members": (
        {
            "$defs": {"named": {"properties": {"name": True}}},
            "$ref": "#/$defs/named",
            "anyOf": [
                {"properties": {"year": {"type": "number"}}},
                {"patternProperties": {"^x": {}}},
            ],
            "if": {"required": ["lat"], "properties": {"lat": True}},
            "then": {"properties": {"lon": True}},
            "unevaluatedProperties": False,
        },
        {
            '{"name": 1, "year": 1, "x1": 1, "lat": 1, "lon": 1}': [],
            '{"year": "1", "lon": 1}': [
                f"/{key} unevaluatedProperties" for key in ("lon", "year")
            ],
        },
    ),
    "unevaluated elements": (
        {
            "allOf": [{"prefixItems": [True]}],
            "contains": {"const": 7},
            "unevaluatedItems": {"type": "string"},
        },
        {'[1, 7, "a"]': [], "[1, 7, 2]": ["/2 type"]},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_violations_report_json_pointer_and_keyword(spark, case):
    schema, expected = CASES[case]
    schema_rows = [("T", json.dumps(schema)), ("Agent", '{"required": ["name"]}')]
    store_rows = [
        (content, f'{{"id":"a","type":"T","content":{content}}}')
        for content in expected
    ]
    violations = validation.find_schema_violations(
        spark.createDataFrame(store_rows, ["row_key", "object_json"]),
        spark.createDataFrame(schema_rows, ["type_name", "schema_json"]),
    )
    actual = {content: [] for content in expected}
    for row in sorted(violations.collect()):
        actual[row.row_key].append(f"{row.pointer} {row.keyword}")
    assert actual == expected


def test_invalid_schema_is_reported_without_blocking_other_types(spark, caplog):
    errors = {
        '{"$ref": "#"}': "leads back to itself",
        '{"$ref": "#/$defs/none"}': "leads nowhere",
        '{"$dynamicRef": "#node"}': "unsupported keywords",
        '{"patternProperties": {"(": true}}': "not a regular expression",
        '{"required": true}': "wrong shape",
        '{"type": "obj': "not valid JSON",
    }
    schema_rows = [
        (f"T{i}", schema) for i, schema in enumerate(['{"type": "array"}', *errors])
    ]
    store_rows = [
        (name, f'{{"id":"a","type":"{name}","content":{{}}}}')
        for name, _ in schema_rows
    ]
    violations = validation.find_schema_violations(
        spark.createDataFrame(store_rows, ["row_key", "object_json"]),
        spark.createDataFrame(schema_rows, ["type_name", "schema_json"]),
    )
    keywords = [row.keyword for row in sorted(violations.collect())]
    assert keywords == ["type", *["unusable_schema"] * len(errors)]
    assert all(message in caplog.text for message in errors.values())


def test_validation_supports_many_registered_types(spark):
    schema_rows = [(f"T{i}", f'{{"maximum": {i}}}') for i in range(1001)]
    type_suffixes = [*range(0, 1001, 25), "unknown"]
    store_rows = [
        (str(s), f'{{"id":"a","type":"T{s}","content":60}}') for s in type_suffixes
    ]
    violations = validation.find_schema_violations(
        spark.createDataFrame([*store_rows, ("cut", "{")], ["row_key", "object_json"]),
        spark.createDataFrame(schema_rows, ["type_name", "schema_json"]),
    )
    maximum_violations = dict.fromkeys(["0", "25", "50"], "maximum")
    actual = {row.row_key: row.keyword for row in violations.collect()}
    assert actual == maximum_violations | {
        "unknown": "unknown_type",
        "cut": "unreadable",
    }
