"""Generate small standard tables covering the edge cases that their data contracts allow.

All names, IDs and text values, including the malformed ones, are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

from specimill.sources.tables import SCHEMAS
from tests.brute_force.basics import (
    PREFIX,
    canonical,
    build_document,
    key_of,
    read_object,
    salt,
    specimen_object,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "timestamp_ntz": pa.timestamp("us"),
}

# This time falls in the daylight saving gap in New York, the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2021, 3, 14, 2, 30)

TEXTS = [
    *(
        "",
        " ",
        "Abies alba",
        " abies  ALBA ",
        "ABIES alba",
        "Picea abies",
        "123",
        "true",
        "null",
    ),
    *(
        'say "hi"',
        "back\\slash\\",
        "tab\there",
        "two\r\nlines",
        "nul\x00\x1f",
        "|pipe|",
        "a,b;c",
    ),
    *(
        "é",
        "e\u0301",
        "İstanbul ΟΔΟΣ",
        "𝒜x",
        "Ｚ",
        "\u2028\x85",
        '{"id":5}',
        '":5,',
        "$1 \\0 %s",
    ),
    *("x" * 128, "x" * 129, "𝒜" * 512, "y" * 513, "𐐨" * 1030),
]
IDS = [
    *(
        f"{PREFIX}{number}"
        for number in (*range(1, 25), -3, 900, "007", "ab12", "5\n", 10**20)
    ),
    *(f"test/{suffix}" for suffix in (1, 2, 3, 4, "", "a:b", 'q"x', "b\\s", "𝒜", " 1")),
    *("specimens/2", "specimens/4", "", " ", "ü€", ":", "Test/1"),
]
DATASETS = [
    "d1",
    "d1",
    "d1",
    "d2",
    "D1",
    "",
    None,
    "a/b=c%20+",
    "données 𝒜",
    "..",
    "k" * 300,
    "7",
]
JSON_VALUES = [
    *map(json.dumps, TEXTS),
    *("5", "-0", "5.0", "1.50", "5.0E-4", "1e3", "12345678901234567890123", "1E400"),
    *(
        "null",
        "true",
        "[]",
        '[1.10,{"id":"x"}]',
        "{}",
        '{"payloadsToDelete":["a"],"payloads":[]}',
    ),
    *('{"k":1,"k":2}', "9" * 1001),
]
JSON_CORRUPTIONS = [
    lambda text: None,
    lambda text: "",
    lambda text: "null",
    lambda text: text[:-1],
    lambda text: text[: len(text) // 2],
    lambda text: text + "x",
    lambda text: text + "}",
    lambda text: text + text,
    lambda text: f"{text},{text}",
    lambda text: f"[{text}]",
    lambda text: text + '],"more":[1',
    lambda text: text.replace('"id"', "'id'"),
    lambda text: text.replace('"id"', '"ID"'),
    lambda text: text[:-1] + ',"id":7}',
    lambda text: text[:-1] + ',"id":[7]}',
    lambda text: text[:-1] + ',"more":NaN}',
    lambda text: text[:-1] + ',"more":01}',
    lambda text: text[:-1] + ',"more":"raw\ttab"}',
    lambda text: text[:-1] + ",}",
]
MEDIA_TEXTS = [
    None,
    "[]",
    '[ {\n "type" : "StillImage", "format" : null, "identifier" : "a\\u003db", "size": 1.50 } ]',
    '[{"type":"Sound","creator":" x ","tags":[["deep"],true]},{"type":"Sound"},{},{"a/b~":5}]',
    '[{"type":5,"license":{"url":"u","url":"v"}}]',
    '[{"type":"Sound"},null]',
    '[{"type":"Sound"},"text"]',
    '[{"type":"Sound"}] x',
    '[{"type":"Sou',
    '{"type":"Sound"}',
]


def arrow_schema(table: str) -> pa.Schema:
    """Convert a standard table's declared schema to an Arrow schema."""
    columns = (column.split() for column in SCHEMAS[table].split(","))
    return pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write a standard table's rows to Parquet, filling missing columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(table)), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all standard tables to ``folder``; omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Generate random edge-case tables from ``seed`` and write them to ``folder``."""
    rng = random.Random(seed)
    occurrences = _generate_occurrences(rng)
    store = _generate_store(rng, occurrences)
    archives, lines = _generate_archives(rng)
    return write_tables(
        folder,
        occurrences=occurrences,
        object_store=[
            {"row_key": key, "object_json": text} for key, text in store.items()
        ],
        search_index=[
            {
                "doc_id": doc_id,
                "doc_json": _generate_document_json(
                    rng, _pick_or_generate_object_json(rng, store, doc_id)
                ),
            }
            for doc_id in rng.sample(IDS, 40)
        ],
        object_pairs=_generate_pairs(rng, store),
        store_requests=_generate_requests(rng),
        archives=archives,
        archive_lines=lines,
        type_schemas=_build_type_schemas(),
        saved_searches=_generate_searches(rng),
        index_replies=_generate_replies(rng),
    )


def _generate_occurrences(rng):
    values_by_column = {
        "basisofrecord": ["PRESERVED_SPECIMEN"] * 9
        + ["preserved_specimen", "FOSSIL", None],
        "datasetkey": DATASETS[:-3],
        "scientificname": [*TEXTS, None, None, None],
        "recordedby": [*TEXTS, None],
        "order_": ["Pinales", None],
        "kingdom": ["Plantae", "Fungi", "", None],
        "taxonkey": [*range(12), None],
        "acceptedtaxonkey": [*range(-1, 14), None, None],
        "year": [2014, -5, 99999, None],
        "decimallatitude": [
            0.0,
            -0.0,
            5.0,
            59.02985,
            5e-4,
            0.001,
            1e7,
            2e23,
            float("nan"),
            None,
        ],
        "decimallongitude": [
            -0.25,
            2.0**-44,
            1.2345678901234567e-9,
            float("-inf"),
            None,
        ],
        "eventdate": [
            -1500,
            -1,
            0,
            999,
            1615689000500,
            -22901443200001,
            28369612800000,
            None,
        ],
        "occurrenceid": [
            *(f"OCC-{n}" for n in range(40)),
            " occ-1 ",
            "s.n.",
            "a:b:1",
            None,
        ],
        "othercatalognumbers": [None] * 6
        + ["occ-2|occ-3", "s.n.||OCC-4", "٣", "occ-3|occ-5"],
        "institutioncode": ["A", "a1", None],
        "collectioncode": ["b", None],
        "catalognumber": ["1", "s.n.", None],
        "ext_multimedia": MEDIA_TEXTS,
        "issues": [None, [], ["A", None, "A"]],
    }
    timestamps = [
        DST_GAP_TIMESTAMP + timedelta(microseconds=offset)
        for offset in (0, 1, 999, 1000, 10**11)
    ]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 59, 999500))
    rows = []
    for record_id in [*range(-3, 45), 2**63 - 1, None]:
        for timestamp in rng.sample(timestamps, rng.choice([1, 1, 2, 4])):
            row = {
                name: rng.choice(values) for name, values in values_by_column.items()
            }
            rows += [
                row | {"recordid": record_id, "lastinterpreted": timestamp}
            ] * rng.choice([1, 1, 3])
    rng.shuffle(rows)
    return rows


def _generate_object_json(rng, object_id):
    def serialize_object(members):
        included = [(name, text) for name, text in members if text is not None]
        rng.shuffle(included)
        padding = rng.choice(["", "", " ", "\r\n\t"])
        return (
            "{"
            + f",{padding}".join(
                f'"{name}"{padding}:{padding}{text}' for name, text in included
            )
            + "}"
        )

    field_names = [
        "scientificName",
        "recordedBy",
        "count",
        "Count",
        'a/b \\"c\\"',
        "",
        "recordedBy",
    ]
    content = [
        (name, rng.choice(JSON_VALUES)) for name in field_names if rng.random() < 0.7
    ]
    content.append(
        ("datasetKey", rng.choice([*map(json.dumps, DATASETS), "7", "7.0", None]))
    )
    content.append(("id", rng.choice([json.dumps(object_id), '"other"', "4", None])))
    content.append(("target", rng.choice([json.dumps(rng.choice(IDS)), "1.50", None])))
    timestamps = ["0", "-1", "1000", "2000", "1615689000500", "null", None]
    metadata = [
        (name, rng.choice(timestamps)) for name in ("createdOn", "modifiedOn", "txnId")
    ]
    metadata += [
        (name, rng.choice(['"kim"', None])) for name in ("createdBy", "modifiedBy")
    ]
    types = ['"Occurrence"'] * 6 + [
        '"Note é/x"',
        '"Secret"',
        '"occurrence"',
        '""',
        "null",
        None,
    ]
    payloads = ["[ ]", '[{"name":"a","size":1.0},{}]', "null", '"[]"', None]
    id_json = json.dumps(object_id, ensure_ascii=rng.random() < 0.5)
    return serialize_object(
        [
            (rng.choice(["id", "\\u0069d"]), id_json),
            ("type", rng.choice(types)),
            (
                "content",
                rng.choice(
                    [serialize_object(content)] * 12
                    + ["{}", '"text"', '[{"a":1}]', None]
                ),
            ),
            (
                "metadata",
                rng.choice([serialize_object(metadata)] * 8 + ["null", "[1]", None]),
            ),
            ("payloads", rng.choice(payloads)),
            ("payloadsToDelete", rng.choice(['["a"]', "[]", None, None])),
        ]
    )


def _maybe_corrupt(rng, text):
    return rng.choice(JSON_CORRUPTIONS)(text) if rng.random() < 0.2 else text


def _generate_store(rng, occurrences):
    store = {}
    for object_id in rng.choices(IDS, k=30):
        id_salt = salt(object_id)
        prefixes = [
            f"0{id_salt}:",
            f"+{id_salt}:",
            f" {id_salt}:",
            f"{id_salt}:x",
            f"{id_salt + 1}:",
            "10:",
            "",
            "-1:",
        ]
        prefixes += [
            "1.0:",
            "٣:",
            ":",
            "2147483648:",
            "-2147483648:",
            f"{id_salt:030}:",
        ]
        store[rng.choice(prefixes) + object_id] = _generate_object_json(rng, object_id)
    for object_id in rng.sample(IDS, 38):
        store[key_of(object_id)] = _generate_object_json(rng, object_id)
    store[key_of("test/4")] = _generate_object_json(rng, "test/3")
    columns = arrow_schema("occurrences").names
    for row in rng.sample(
        [row for row in occurrences if row["recordid"] is not None], 14
    ):
        source = SimpleNamespace(**{name: row.get(name) for name in columns})
        obj = specimen_object(source, time=1000, txn=1)
        store[key_of(obj["id"])] = canonical(obj)
    return {key: _maybe_corrupt(rng, text) for key, text in store.items()}


def _pick_or_generate_object_json(rng, store, object_id):
    stored_json = store.get(key_of(object_id))
    return (
        stored_json
        if read_object(stored_json) and rng.random() < 0.7
        else _generate_object_json(rng, object_id)
    )


def _generate_document_json(rng, object_json):
    overrides = [{}] * 8 + [
        {"id": [rng.choice(IDS), "second"]},
        {"id": []},
        {"metadata/modifiedOn": ["1000"]},
        {"metadata/modifiedOn": ["soon"]},
        {"metadata/createdOn": []},
        {"/scientificName": ["Abies alba", "Picea abies", "Abies alba"]},
        {"internal.all": []},
        {"valid": "no list", "Valid": None},
    ]
    document = build_document(read_object(object_json), 5) | rng.choice(overrides)
    return _maybe_corrupt(rng, json.dumps(document, indent=rng.choice([None, 1])))


def _generate_pairs(rng, store):
    texts = [
        _pick_or_generate_object_json(rng, store, object_id)
        for object_id in rng.choices(IDS, k=70)
    ]
    return [
        {
            "pair_seq": seq,
            "co": _maybe_corrupt(rng, text),
            "es": _generate_document_json(rng, text),
        }
        for seq, text in zip(rng.sample(range(-50, 500), len(texts)), texts)
    ]


def _generate_requests(rng):
    rows = []
    verbs = ["create", "update", "delete", "get", "exists"] * 4 + [
        "create",
        "GET",
        "patch",
        None,
    ]
    for request_id in [*rng.sample(range(-20, 5000), 400), 2**63 - 1]:
        object_id = IDS[0] if rng.random() < 0.3 else rng.choice([*IDS, None])
        body = _generate_object_json(
            rng, object_id if rng.random() < 0.9 else "another"
        )
        requested_at = DST_GAP_TIMESTAMP + timedelta(minutes=rng.randrange(-200, 200))
        delay = timedelta(microseconds=rng.choice([-5, 3600 * 10**6, 3600 * 10**6 + 1]))
        row = {
            "request_id": request_id,
            "requested_at": requested_at if rng.random() < 0.9 else None,
            "logged_at": requested_at + delay,
            "verb": rng.choice(verbs),
            "object_id": object_id,
            "body": _maybe_corrupt(rng, body),
        }
        rows += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def _generate_archives(rng):
    dialects = [
        ("", ",", '"'),
        (
            'fieldsTerminatedBy="\\t" fieldsEnclosedBy="" ignoreHeaderLines="1"',
            "\t",
            "",
        ),
        (
            'fieldsTerminatedBy="|" fieldsEnclosedBy="\'" ignoreHeaderLines="3"',
            "|",
            "'",
        ),
        ('fieldsTerminatedBy=" " fieldsEnclosedBy="&quot;"', " ", '"'),
        ('fieldsTerminatedBy="||" fieldsEnclosedBy="$"', "||", "$"),
        ('fieldsTerminatedBy="\\" fieldsEnclosedBy="§"', "\\", "§"),
    ]
    mutations = [lambda xml: xml] * len(dialects) + [
        lambda xml: f'<?xml version="1.0"?>\n<!-- <old> -->{xml}<!-- end -->\n',
        lambda xml: xml.replace("scientificName", "vernacularName"),
        lambda xml: xml.replace("Multimedia", "Measurement"),
        lambda xml: xml.replace("<location>", "<location>lost-", 1),
        lambda xml: xml.replace('<id index="1"/>', ""),
        lambda xml: xml.replace("location>", "place>"),
        lambda xml: xml[:-5],
        lambda xml: xml + "x",
        lambda xml: xml + xml,
        lambda xml: None,
    ]
    archives, lines = [], []
    for archive_id, mutate in enumerate(mutations, start=-1):
        attributes, delimiter, quote_char = dialects[archive_id % len(dialects)]
        core_file = rng.choice(["core.txt", "data/_core é+1.csv"])
        descriptor = f"""<archive xmlns="http://terms.example/text/">
          <extension {attributes} rowType="http://terms.example/Multimedia">
            <files><location>media.txt</location></files><coreid index="1"/>
            <field index="0" term="http://terms.example/identifier"/>
            <field index="2" term="title" default="none"></field>
          </extension>
          <core {attributes} rowType="http://terms.example/Occurrence">
            <files><location>{core_file}</location></files><id index="1"/>
            <field index="0" term="http://terms.example/scientificName"/>
            <field index="2" term="http://terms.example/countryCode" default=" X&amp;Y "/>
            <field index="9" term="http://terms.example/year"/>
            <field term="http://terms.example/basisOfRecord" default="007"/>
          </core>
        </archive>"""
        archives.append(
            {"archive_id": archive_id, "descriptor_xml": mutate(descriptor)}
        )
        for file_name in (core_file, "media.txt", "notes.txt"):
            for line_no in rng.sample(range(1, 30), 16):
                text = _generate_delimited_line(rng, delimiter, quote_char)
                lines.append(
                    dict(
                        archive_id=archive_id,
                        file_name=file_name,
                        line_no=line_no,
                        line_text=text,
                    )
                )
    return archives, lines


def _generate_delimited_line(rng, delimiter, quote_char):
    def format_field(field):
        quoted = quote_char + field.replace(quote_char, quote_char * 2) + quote_char
        return rng.choice(
            [field] * 9 + [quoted] * 9 + [quoted + "x", quote_char + field]
        )

    texts = [text.replace("\n", "") for text in TEXTS] + [
        f"a{quote_char}b{delimiter}",
        "end\r",
    ]
    row_id = rng.choice(["1", "2", "3", "", " 1", "𝒜", "a:b", f"n{rng.randrange(30)}"])
    fields = [rng.choice(texts), row_id, rng.choice(texts), "surplus"]
    return delimiter.join(
        map(format_field, fields[: rng.choice([0, 1, 2, 3, 3, 3, 3, 4])])
    )


def _build_type_schemas():
    occurrence_schema = {
        "type": "object",
        "required": ["scientificName", "scientificName"],
        "properties": {
            "id": {"type": "string"},
            "scientificName": {"type": "string", "maxLength": 512},
            "count": {"type": "number", "maxLength": 3},
        },
    }
    note_schema = {
        "required": ["count"],
        "properties": {"recordedBy": {"type": "string", "maxLength": 0}},
    }
    rows = [
        ("Occurrence", occurrence_schema, ["public"]),
        ("Note é/x", note_schema, [None, "curators", "public"]),
        ("Secret", {"required": [], "properties": {}}, ["Public"]),
        ("", {}, ["public"]),
        ("Unused", note_schema, None),
    ]
    return [
        {
            "type_name": name,
            "schema_json": json.dumps(schema),
            "default_acl_read": readers,
        }
        for name, schema, readers in rows
    ]


def _generate_searches(rng):
    field_queries = [
        ("type", "Occurrence"),
        ("aclRead", "missing"),
        ("valid", "true"),
    ] * 8
    field_queries += [
        ("/scientificName", text) for text in ("Abies alba", "Picea abies", "", None)
    ]
    field_queries += [
        ("/count", "5"),
        ("/Count", "5"),
        ("/`odd", "x"),
        ("", "x"),
        (None, "x"),
        ("id", ""),
    ]
    full_text_queries = [
        "ALBA abies abies",
        "İSTANBUL οδος",
        "d1 1000 5",
        "é",
        "e",
        "𝒜x",
        " ?! ",
        "",
        None,
    ]
    return [
        {
            "search_id": search_id,
            "field_name": name,
            "search_text": text,
            "sort_field": rng.choice(
                ["/scientificName", "/recordedBy", "id", "/none", None]
            ),
            "sort_desc": rng.choice([True, False, None]),
            "page_num": rng.choice([None, 0, 0, 0, 1, 2, -1, 2**31 - 1]),
            "page_size": rng.choice([None, 0, 3, 7, 50, 2**31 - 1]),
            "facet_field": rng.choice(
                ["/datasetKey", "/scientificName", "internal.all", None]
            ),
        }
        for search_id, (name, text) in enumerate(
            field_queries + [("internal.all", text) for text in full_text_queries]
        )
    ]


def _generate_replies(rng):
    rows = [
        {
            "pair_seq": seq,
            "try_no": try_no,
            "status": rng.choice([200, 299, 199, 300, 400, 500, *[429, 503, None] * 2]),
            "error_type": rng.choice(["busy", None]),
            "error_reason": rng.choice([*TEXTS, None]),
        }
        for seq in range(-50, 500)
        for try_no in rng.sample(range(7), rng.choice([0, 5, 7, 7]))
    ]
    return rows + rng.sample(rows, 300)
