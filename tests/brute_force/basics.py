"""Pure-Python reference data model: tables, keys, objects, documents and archive records."""

from __future__ import annotations

import json
import math
import struct
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cached_property
from types import SimpleNamespace
from xml.etree import ElementTree

import pyarrow.parquet as pq

PREFIX = "20.5000.123.TEST/"
LOAD_TIME = 1643375628829
LOAD_TXN = 1643375628829011
LATER_TIME = 1646092800000
EPOCH = datetime(1970, 1, 1)
FIELD_NAMES = """
    recordId datasetKey basisOfRecord publishingorgkey datasetName publisher kingdomKey phylumKey
    classKey orderKey familyKey genusKey speciesKey acceptedTaxonKey taxonKey scientificName
    acceptedScientificName kingdom phylum order family genus species genericName specificEpithet
    taxonRank typeStatus preparations decimalLatitude decimalLongitude countryCode year month day
    eventDate recordNumber fieldNumber occurrenceID otherCatalogNumbers institutionCode
    collectionCode catalogNumber recordedBy ext_multimedia
""".split()


class JsonNumber(str):
    """A JSON number stored as its original text."""


def loads(text):
    """The JSON value with its numbers as written, or None if the text is not valid JSON."""

    def reject_constant(name):
        raise ValueError(name)

    try:
        return json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None


def canonical(value):
    """Serialize a JSON value, normalizing key order, escapes and the order of ``internal.all``."""
    if isinstance(value, dict):
        members = {k: sorted(v) if k == "internal.all" else v for k, v in value.items()}
        serialized = (
            f"{json.dumps(name)}:{canonical(members[name])}" for name in sorted(value)
        )
        return "{" + ",".join(serialized) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    return str(value) if isinstance(value, JsonNumber) else json.dumps(value)


def is_string(value):
    return type(value) is str


def salt(text, modulus=3):
    hash_value = 0
    for (code_unit,) in struct.iter_unpack(">H", text.encode("utf-16-be")):
        hash_value = (31 * hash_value + code_unit) % 2**28
    return hash_value % modulus


def key_of(identifier):
    return f"{salt(identifier)}:{identifier}"


def read_object(text):
    value = loads(text)
    return value if isinstance(value, dict) and is_string(value.get("id")) else None


def read_document(text):
    value = loads(text)
    ids = value.get("id") if isinstance(value, dict) else None
    return value if isinstance(ids, list) and ids and is_string(ids[0]) else None


def part(obj, name):
    value = (obj or {}).get(name)
    return value if isinstance(value, dict) else {}


def fields(obj):
    return {
        name: text
        for name, text in part(obj, "content").items()
        if isinstance(text, str)
    }


def get_scientific_name(obj):
    return fields(obj).get("scientificName")


def get_metadata_int(obj, name):
    value = part(obj, "metadata").get(name)
    return int(value) if isinstance(value, JsonNumber) else None


def payload_count(obj):
    payloads = (obj or {}).get("payloads")
    return len(payloads) if isinstance(payloads, list) else None


def values(document, name):
    field_values = (document or {}).get(name)
    return field_values if isinstance(field_values, list) else []


def value(document, name):
    return next(iter(values(document, name)), None)


def get_indexed_time(document):
    try:
        return int(value(document, "metadata/modifiedOn"))
    except (TypeError, ValueError):
        return None


def get_indexed_fields(document):
    return {
        name[1:]: value(document, name) for name in document if name.startswith("/")
    }


def count_characters(document):
    return sum(len(text) for texts in document.values() for text in texts)


def to_single_line(text):
    return text.replace("\r", " ").replace("\n", " ")


def nulls_first_key(number):
    return (number is not None, number or 0)


def to_epoch_micros(timestamp):
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def format_double(number):
    if not math.isfinite(number):
        return json.dumps(number)
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return JsonNumber(repr(number))
    normalized = Decimal(repr(number)).normalize()
    first, *rest = map(str, normalized.as_tuple().digits)
    return JsonNumber(
        f"{'-' * (number < 0)}{first}.{''.join(rest) or 0}E{normalized.adjusted()}"
    )


def specimen_object(row, time=LOAD_TIME, txn=LOAD_TXN):
    content = {}
    for name, cell in zip(FIELD_NAMES, vars(row).values()):
        if cell is None:
            continue
        if name == "eventDate":
            cell = (EPOCH + timedelta(seconds=cell // 1000)).isoformat(" ")
        elif not isinstance(cell, str):
            cell = format_double(cell) if isinstance(cell, float) else JsonNumber(cell)
        content[name] = cell
    metadata = {
        "createdBy": "admin",
        "modifiedBy": "admin",
        "createdOn": JsonNumber(time),
        "modifiedOn": JsonNumber(time),
        "txnId": JsonNumber(txn),
        "internalMetadata": {},
    }
    identifier = f"{PREFIX}{row.recordid}"
    return {
        "id": identifier,
        "type": "Occurrence",
        "content": content,
        "metadata": metadata,
    }


def build_document(obj, indexed_at, pointers=None):
    def format_timestamp(millis):
        timestamp = (EPOCH + timedelta(milliseconds=millis)).isoformat(
            timespec="milliseconds"
        )
        return "".join(filter(str.isdigit, timestamp))

    pointers = pointers or {
        f"/{name}": [str(text)] for name, text in fields(obj).items()
    }
    all_values = [text for texts in pointers.values() for text in texts]
    document = {
        **pointers,
        "id": [obj["id"]],
        "dtindexed": [format_timestamp(indexed_at)],
    }
    if obj.get("type") is not None:
        document["type"] = document["objatt_type"] = [obj["type"]]
    for event in ("created", "modified"):
        if (millis := get_metadata_int(obj, f"{event}On")) is not None:
            document[f"obj{event}"] = [format_timestamp(millis)]
            document[f"objatt_internal.{event}"] = document[f"metadata/{event}On"] = [
                str(millis)
            ]
            all_values.append(str(millis))
    document |= {f"sort_{name}": [texts[0][:1024]] for name, texts in document.items()}
    document |= dict(
        valid=["true"], aclRead=["missing"], aclWrite=["missing"], indexVersion=["1"]
    )
    return document | ({"internal.all": all_values} if all_values else {})


def split_line(line, delimiter, quote):
    """Split a delimited line into cells, character by character. Return None if it is malformed."""
    cells, pos = [], 0
    while True:
        if quote and line.startswith(quote, pos):
            cell, pos = "", pos + len(quote)
            while not line.startswith(quote, pos) or line.startswith(quote * 2, pos):
                if pos >= len(line):
                    return None
                is_escaped = line.startswith(quote * 2, pos)
                cell += quote if is_escaped else line[pos]
                pos += 2 * len(quote) if is_escaped else 1
            pos += len(quote)
            if pos < len(line) and not line.startswith(delimiter, pos):
                return None
        else:
            cell = line[pos:].split(delimiter)[0]
            pos += len(cell)
        cells.append(cell)
        if pos >= len(line):
            return cells
        pos += len(delimiter)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


class Tables:
    """A folder's Parquet tables as lists of rows, plus derived views shared by many queries."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        setattr(self, name, [SimpleNamespace(**row) for row in rows])
        return getattr(self, name)

    @cached_property
    def specimen_rows(self):
        return [
            row for row in self.occurrences if row.basisofrecord == "PRESERVED_SPECIMEN"
        ]

    @cached_property
    def current_rows(self):
        sorted_rows = sorted(self.occurrences, key=lambda row: row.lastinterpreted)
        return list(
            {
                row.recordid: row for row in sorted_rows if row.recordid is not None
            }.values()
        )

    @cached_property
    def current_specimens(self):
        return [
            row
            for row in self.current_rows
            if row.basisofrecord == "PRESERVED_SPECIMEN"
        ]

    @cached_property
    def current_objects(self):
        return {obj["id"]: obj for obj in map(specimen_object, self.current_specimens)}

    @cached_property
    def store(self):
        return {row.row_key: row.object_json for row in self.object_store}

    @cached_property
    def index(self):
        return {row.doc_id: row.doc_json for row in self.search_index}

    @cached_property
    def documents(self):
        return {
            key: doc for key, text in self.index.items() if (doc := read_document(text))
        }

    @cached_property
    def sound(self):
        parsed = ((key, read_object(text)) for key, text in self.store.items())
        return {
            obj["id"]: obj for key, obj in parsed if obj and key == key_of(obj["id"])
        }

    @cached_property
    def pairs(self):
        return sorted(self.object_pairs, key=lambda pair: pair.pair_seq)

    @cached_property
    def last_staged(self):
        return {obj["id"]: pair for pair in self.pairs if (obj := read_object(pair.co))}

    @cached_property
    def requests(self):
        requests_by_id = {
            request.request_id: request for request in self.store_requests
        }
        return [requests_by_id[request_id] for request_id in sorted(requests_by_id)]

    def held(self, identifier):
        return None if identifier is None else self.store.get(key_of(identifier))

    def records(self, tag="core", row_type=None):
        """Yield core records, or extension records of a given row type, in order."""
        lines = group_by(
            self.archive_lines, lambda line: (line.archive_id, line.file_name)
        )
        for archive in sorted(self.archives, key=lambda archive: archive.archive_id):
            try:
                root = ElementTree.fromstring(archive.descriptor_xml or "")
            except ElementTree.ParseError:
                continue
            has_id = root.find("{*}core/{*}id[@index]") is not None
            if not (has_id and root.findtext("{*}core/{*}files/{*}location")):
                continue
            for table in root.findall("{*}" + tag):
                if row_type in (None, table.get("rowType", "").split("/")[-1]):
                    file_lines = lines[
                        archive.archive_id, table.findtext("{*}files/{*}location")
                    ]
                    yield from _parse_records(
                        table, sorted(file_lines, key=lambda line: line.line_no)
                    )


def _parse_records(table, lines):
    delimiter = table.get("fieldsTerminatedBy", ",").replace("\\t", "\t")
    id_column = (table.findall("{*}id") + table.findall("{*}coreid"))[0]
    for line in lines:
        if not line.line_text or line.line_no <= int(table.get("ignoreHeaderLines", 0)):
            continue
        cells = split_line(
            line.line_text, delimiter, table.get("fieldsEnclosedBy", '"')
        )
        non_empty = {str(index): cell for index, cell in enumerate(cells or []) if cell}
        terms = [
            (
                field.get("term").split("/")[-1],
                non_empty.get(field.get("index"), field.get("default")),
            )
            for field in table.findall("{*}field")
        ]
        yield SimpleNamespace(
            archive_id=line.archive_id,
            line_no=line.line_no,
            broken=cells is None,
            row_id=non_empty.get(id_column.get("index")),
            terms={
                term: text
                for term, text in terms
                if text is not None and cells is not None
            },
        )
