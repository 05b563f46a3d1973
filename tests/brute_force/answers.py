"""Reference implementations, each named after a query and producing its expected rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import datetime, timedelta
from itertools import groupby
from types import SimpleNamespace

from tests.brute_force.basics import (
    FIELD_NAMES,
    LATER_TIME,
    LOAD_TIME,
    LOAD_TXN,
    PREFIX,
    JsonNumber,
    canonical,
    count_characters,
    build_document,
    fields,
    group_by,
    get_indexed_fields,
    get_indexed_time,
    is_string,
    key_of,
    loads,
    nulls_first_key,
    to_epoch_micros,
    get_scientific_name,
    to_single_line,
    part,
    payload_count,
    read_document,
    read_object,
    salt,
    specimen_object,
    get_metadata_int,
    value,
    values,
)

# JSON columns whose formatting may vary. They are compared in canonical form.
JSON_COLUMNS = {
    "generate_object_pairs": ["co", "es"],
    "reindex_from_store": ["doc_json"],
    "flatten_nested_content": ["doc_json"],
    "bulk_action_files": ["action_line"],
    "import_archives_with_media": ["ext_multimedia"],
    "apply_store_requests": ["object_json"],
}


def canonicalize_json(text):
    return text if loads(text) is None else canonical(loads(text))


def generate_object_pairs(t):
    for row in t.specimen_rows:
        if row.recordid is not None:
            obj = specimen_object(row)
            doc = build_document(obj, LOAD_TIME)
            yield (
                *(obj["id"], canonical(obj), canonical(doc), get_scientific_name(obj)),
                *(fields(obj).get("eventDate"), LOAD_TXN, len(fields(obj))),
                *(len(doc), count_characters(doc)),
            )


def quarantine_invalid_specimens(t):
    for row in t.specimen_rows:
        length = None if row.scientificname is None else len(row.scientificname)
        outcome = _first_matching_label(
            no_key=row.recordid is None,
            no_name=length is None,
            name_too_long=(length or 0) > 512,
            valid=True,
        )
        yield row.recordid, row.lastinterpreted, row.datasetkey, length, outcome


def _first_matching_label(**conditions):
    return next(label for label, matches in conditions.items() if matches)


def specimen_content_fields(t):
    for object_id, obj in t.current_objects.items():
        for name, text in fields(obj).items():
            yield object_id, name, text, isinstance(text, JsonNumber)


def specimen_search_fields(t):
    for object_id, obj in t.current_objects.items():
        for name, texts in build_document(obj, LATER_TIME).items():
            yield from ((object_id, name, text) for text in texts)


def _parse_media(row):
    items = loads(row.ext_multimedia)
    return (
        items
        if isinstance(items, list) and all(isinstance(item, dict) for item in items)
        else None
    )


def specimen_media_items(t):
    for row in t.current_specimens:
        for position, item in enumerate(_parse_media(row) or [], start=1):
            members = map(
                item.get, ("type", "format", "identifier", "creator", "license")
            )
            strings = [member if is_string(member) else None for member in members]
            yield f"{PREFIX}{row.recordid}", position, *strings


def iter_json_leaves(node, pointer=""):
    if isinstance(node, dict):
        for name, child in node.items():
            yield from iter_json_leaves(
                child, pointer + "/" + name.replace("~", "~0").replace("/", "~1")
            )
    elif isinstance(node, list):
        for child in node:
            yield from iter_json_leaves(child, pointer + "/_")
    elif node is not None:
        yield pointer, str(node).lower() if isinstance(node, bool) else str(node)


def flatten_by_pointer(content):
    by_pointer = group_by(iter_json_leaves(content), lambda leaf: leaf[0])
    return {
        pointer: [text for _, text in leaves] for pointer, leaves in by_pointer.items()
    }


def flatten_nested_content(t):
    for row in t.current_specimens:
        obj = specimen_object(row)
        has_coordinates = None not in (row.decimallatitude, row.decimallongitude)
        content = obj["content"] | {
            "issues": row.issues,
            "hasCoordinates": has_coordinates,
        }
        if _parse_media(row) is not None:
            content |= {"media": _parse_media(row), "ext_multimedia": None}
        yield obj["id"], canonical(
            build_document(obj, LOAD_TIME, flatten_by_pointer(content))
        )


def _upsert_with_outcomes(existing, updates):
    for key, text in (existing | updates).items():
        yield key, text, _first_matching_label(
            kept=key not in updates, added=key not in existing, replaced=True
        )


def index_pair_documents(t):
    updates = {
        doc["id"][0]: pair.es for pair in t.pairs if (doc := read_document(pair.es))
    }
    return _upsert_with_outcomes(t.index, updates)


def send_documents_outcomes(t):
    replies = {
        (reply.pair_seq, reply.try_no): tuple(vars(reply).values())[2:]
        for reply in t.index_replies
    }
    index, rows = dict(t.index), []
    for pair in t.pairs:
        if not (doc := read_document(pair.es)):
            rows.append((pair.pair_seq, None, 0, "unreadable", None, None, None))
            continue
        for attempt in range(1, 5):
            status, *error = replies.get((pair.pair_seq, attempt), [None] * 3)
            accepted = status in range(200, 300)
            outcome = _first_matching_label(
                accepted=accepted, postponed=status in (None, 429, 503), refused=True
            )
            if outcome != "postponed":
                break
        if accepted:
            index[doc["id"][0]] = pair.es
        rows.append((pair.pair_seq, doc["id"][0], attempt, outcome, status, *error))
    return [(*row, index.get(row[1])) for row in rows]


def bulk_load_store(t):
    return _upsert_with_outcomes(
        t.store, {key_of(oid): pair.co for oid, pair in t.last_staged.items()}
    )


def generate_cell_files(t):
    for pair in t.pairs:
        if obj := read_object(pair.co):
            yield salt(obj["id"]), key_of(obj["id"]), "m", "m", pair.co


def bulk_action_files(t):
    for pair in t.pairs:
        if doc := read_document(pair.es):
            yield doc["id"][0], canonical(
                {"index": {"_id": doc["id"][0]}}
            ), to_single_line(pair.es)


def check_pair_consistency(t):
    for pair in t.pairs:
        obj, doc = read_object(pair.co), read_document(pair.es)
        time_fields = ("createdOn", "modifiedOn")
        status = _first_matching_label(
            unreadable_object=not obj,
            unreadable_document=not doc,
            id_differs=obj and obj["id"] != value(doc, "id"),
            time_differs=any(
                part(obj, "metadata").get(name) != value(doc, f"metadata/{name}")
                for name in time_fields
            ),
            content_differs=fields(obj) != get_indexed_fields(doc or {}),
            consistent=True,
        )
        yield pair.pair_seq, obj and obj["id"], value(doc, "id"), status


def _is_later(first, second):
    return None not in (first, second) and first > second


def preview_bulk_load(t):
    for object_id, pair in t.last_staged.items():
        staged = read_object(pair.co)
        stored = t.sound.get(object_id)
        modified_on = get_metadata_int(stored, "modifiedOn")
        effect = _first_matching_label(
            new=t.held(object_id) is None,
            replaces_damaged=not stored,
            same_content=fields(stored) == fields(staged),
            loses_edit=_is_later(modified_on, get_metadata_int(stored, "createdOn")),
            refreshes=True,
        )
        yield object_id, pair.pair_seq, effect, _is_later(
            modified_on, get_metadata_int(staged, "modifiedOn")
        )


def backfill_store_and_index(t):
    for object_id, obj in t.current_objects.items():
        store_values = (
            key_of(object_id),
            get_scientific_name(obj),
            LOAD_TIME,
            LOAD_TXN,
            len(fields(obj)),
        )
        yield object_id, *store_values, get_scientific_name(obj), LOAD_TIME, len(
            build_document(obj, LOAD_TIME)
        )


def backfill_restart(t):
    for object_id, obj in t.current_objects.items():
        name = get_scientific_name(obj)
        yield object_id, key_of(object_id), LOAD_TIME, LOAD_TXN, name, LOAD_TIME, name


def incremental_backfill(t):
    loaded_ids = {
        oid for oid in t.sound if re.fullmatch(re.escape(PREFIX) + "-?[0-9]+", oid)
    }
    for object_id in loaded_ids | t.current_objects.keys():
        new = t.current_objects.get(object_id)
        old = t.sound.get(object_id)
        outcome = _first_matching_label(
            created=not old,
            deleted=not new,
            unchanged=fields(old) == fields(new),
            updated=True,
        )
        final = old if outcome == "unchanged" else new
        keep_created_on = (
            outcome == "updated" and get_metadata_int(old, "createdOn") is not None
        )
        created_on = get_metadata_int(old if keep_created_on else final, "createdOn")
        yield (
            *(
                object_id,
                outcome,
                created_on,
                get_metadata_int(final, "modifiedOn"),
                get_metadata_int(final, "txnId"),
            ),
            *(get_scientific_name(final), final and len(fields(final))),
        )


def index_backfill_increment(t):
    index = {doc_id: t.documents.get(doc_id) for doc_id in t.index}
    for object_id, outcome, *_ in incremental_backfill(t):
        if outcome == "deleted":
            index.pop(object_id, None)
        elif outcome != "unchanged":
            index[object_id] = build_document(t.current_objects[object_id], LOAD_TIME)
    return [
        (key, get_indexed_time(doc), value(doc, "/scientificName"))
        for key, doc in index.items()
    ]


def content_field_changes(t):
    for object_id in t.sound.keys() & t.current_objects.keys():
        old = fields(t.sound[object_id])
        new = fields(t.current_objects[object_id])
        for name in old | new:
            if old.get(name) != new.get(name):
                change_type = _first_matching_label(
                    added=name not in old, removed=name not in new, changed=True
                )
                yield object_id, name, old.get(name), new.get(name), change_type


def dataset_load_coverage(t):
    for dataset, rows in group_by(
        t.current_specimens, lambda row: row.datasetkey
    ).items():
        ids = {f"{PREFIX}{row.recordid}" for row in rows}
        stored_ids = {oid for oid in ids if t.held(oid) is not None}
        indexed_ids = ids & t.index.keys()
        loaded_count = len(stored_ids & indexed_ids)
        yield dataset, len(ids), len(stored_ids), len(
            indexed_ids
        ), loaded_count, loaded_count / len(ids)


def well_formed(request):
    if request.verb in ("create", "update"):
        body = read_object(request.body)
        return bool(body) and body["id"] == request.object_id
    return request.verb in ("get", "exists", "delete") and request.object_id is not None


def serve(t, verb=None):
    """Replay requests in order, returning each one's prior state and outcome, and the final store."""
    store, writers, steps = dict(t.store), {}, []
    for request in t.requests:
        if verb not in (None, request.verb):
            continue
        step = SimpleNamespace(
            **vars(request), outcome="invalid", message=None, seen=None
        )
        steps.append(step)
        if not well_formed(request):
            continue
        step.key = key_of(request.object_id)
        step.met, step.seen = store.get(step.key), writers.get(step.key)
        outcomes = {
            "create": ("created", "conflict"),
            "update": ("missing", "updated"),
            "delete": ("missing", "deleted"),
        }
        step.outcome = outcomes.get(request.verb, ("absent", "found"))[
            step.met is not None
        ]
        if step.outcome == "conflict":
            step.message = "Object already exists: " + request.object_id
        elif step.outcome == "missing":
            step.message = "Missing object: " + request.object_id
        elif step.outcome == "deleted":
            del store[step.key]
            writers.pop(step.key, None)
        elif step.outcome == "created":
            store[step.key], writers[step.key] = request.body, request.request_id
        elif step.outcome == "updated":
            updated_obj = read_object(request.body)
            updated_obj.pop("payloadsToDelete", None)
            if updated_obj.get("payloads") == []:
                del updated_obj["payloads"]
            store[step.key], writers[step.key] = (
                canonical(updated_obj),
                request.request_id,
            )
    return SimpleNamespace(steps=steps, store=store, writers=writers)


def _response_row(step):
    return step.request_id, step.object_id, step.outcome, step.message


def _successes_by_id(t):
    successes = [
        step
        for step in serve(t).steps
        if step.outcome in ("created", "updated", "deleted")
    ]
    return group_by(successes, lambda step: step.object_id)


def store_request_outcomes(t):
    for step in serve(t).steps:
        yield step.request_id, step.verb, step.object_id, step.outcome, step.message, step.seen


def apply_store_requests(t):
    result = serve(t)
    for key, text in result.store.items():
        obj = read_object(text)
        details = (
            get_metadata_int(obj, "txnId"),
            get_scientific_name(obj),
            payload_count(obj),
        )
        yield key, result.writers.get(key), canonicalize_json(text), *details


def create_objects(t):
    for step in serve(t, "create").steps:
        yield *_response_row(step), *(
            (step.key, step.body) if step.outcome == "created" else [None] * 2
        )


def update_objects(t):
    result = serve(t, "update")
    last_writer_ids = set(result.writers.values())
    for step in result.steps:
        obj = (
            read_object(result.store[step.key])
            if step.request_id in last_writer_ids
            else None
        )
        details = (
            get_metadata_int(obj, "txnId"),
            get_scientific_name(obj),
            obj and len(fields(obj)),
            payload_count(obj),
        )
        yield *_response_row(step), bool(obj), *details


def delete_objects(t):
    for step in serve(t, "delete").steps:
        if step.outcome == "deleted":
            yield *_response_row(step), step.key, get_metadata_int(
                read_object(step.met), "txnId"
            )
        else:
            yield *_response_row(step), None, None


def upsert_objects(t):
    upserts = [
        req
        for req in t.requests
        if req.verb in ("create", "update") and well_formed(req)
    ]
    for object_id, requests in group_by(upserts, lambda req: req.object_id).items():
        stored_json = t.held(object_id)
        details = "inserted" if stored_json is None else "replaced", get_metadata_int(
            read_object(stored_json), "txnId"
        )
        yield object_id, requests[-1].request_id, len(requests), *details, key_of(
            object_id
        ), requests[-1].body


def create_and_index_objects(t):
    for step in serve(t, "create").steps:
        if step.outcome == "created":
            doc = build_document(read_object(step.body), LATER_TIME)
            yield (
                *(step.object_id, step.request_id, step.key, step.body, len(doc)),
                *(value(doc, "/scientificName"), value(doc, "objmodified")),
                step.object_id in t.index,
            )


def object_version_history(t):
    for object_id, steps in _successes_by_id(t).items():
        starts = [(None, steps[0].met)] + [
            (step.request_id, None if step.verb == "delete" else step.body)
            for step in steps
        ]
        ends = [(step.request_id, step.verb) for step in steps] + [(None, None)]
        intervals = [(*start, *end) for start, end in zip(starts, ends)]
        versions = [interval for interval in intervals if interval[1] is not None]
        for version_no, (writer_id, text, *end) in enumerate(versions, start=1):
            obj = read_object(text)
            yield object_id, version_no, writer_id, *end, get_metadata_int(
                obj, "txnId"
            ), get_scientific_name(obj)


def get_objects(t):
    for request in t.requests:
        if request.verb == "get":
            text = t.held(request.object_id)
            obj = read_object(text)
            outcome = _first_matching_label(
                absent=text is None, found=obj, unreadable=True
            )
            details = (
                (obj or {}).get("type"),
                get_metadata_int(obj, "txnId"),
                get_scientific_name(obj),
            )
            yield request.request_id, request.object_id, outcome, text, *details


def objects_exist(t):
    for object_id in {req.object_id for req in t.requests if req.verb == "exists"} - {
        None
    }:
        yield object_id, key_of(object_id), t.held(object_id) is not None


def list_objects(t):
    for key, text in t.store.items():
        if obj := read_object(text):
            metadata = part(obj, "metadata")
            yield (
                *(key, True, obj["id"], obj.get("type")),
                *(metadata.get("createdBy"), get_metadata_int(obj, "createdOn")),
                *(
                    metadata.get("modifiedBy"),
                    get_metadata_int(obj, "modifiedOn"),
                    get_metadata_int(obj, "txnId"),
                ),
                *(get_scientific_name(obj), len(fields(obj)), payload_count(obj)),
            )
        elif text is not None:
            yield key, False, *[None] * 10


def list_handles(t):
    return [(key.split(":", 1)[-1],) for key in t.store]


def salted_row_keys(t):
    for object_id in {req.object_id for req in t.requests} - {None}:
        for modulus in (1, 3, 10, 11, 100, 1000):
            bucket = salt(object_id, modulus)
            keys = [
                f"{prefix}:{object_id}"
                for prefix in (bucket, str(bucket).zfill(len(str(modulus - 1))))
            ]
            yield object_id, modulus, bucket, *keys, keys[0] == keys[1]


def parse_row_keys(t):
    for key in t.store:
        salt_match = re.match("([+-]?[0-9]+):", key)
        if salt_match and -(2**31) <= int(salt_match[1]) < 2**31:
            yield key, int(salt_match[1]), key.split(":", 1)[-1], None
        else:
            message = (
                "Expected key in form of salt:value (e.g. 123:dataset1). Received: "
                + key
            )
            yield key, None, key.split(":", 1)[-1], message


def audit_row_keys(t):
    for key, text in t.store.items():
        if not (obj := read_object(text)):
            yield key, "no_object" if text is None else "unreadable", None, None
        elif key != key_of(obj["id"]):
            salt_part, _, id_part = key.partition(":")
            problem = _first_matching_label(
                malformed_key=not re.match("[0-9]+:", key),
                id_differs=id_part != obj["id"],
                wrong_padding=(salt_part.lstrip("0") or "0") == str(salt(obj["id"])),
                wrong_salt=True,
            )
            yield key, problem, key_of(obj["id"]), obj["id"] in t.sound


def repair_store_keys(t):
    parsed_entries = [
        (key, obj)
        for key, text in sorted(t.store.items())
        if (obj := read_object(text))
    ]
    for object_id, copies in group_by(
        parsed_entries, lambda entry: entry[1]["id"]
    ).items():
        expected_key = key_of(object_id)
        source_key, _ = max(
            copies,
            key=lambda entry: (
                nulls_first_key(get_metadata_int(entry[1], "modifiedOn")),
                entry[0] == expected_key,
            ),
        )
        yield expected_key, source_key, len(copies), t.store[source_key]


def resalt_store(t):
    for object_id in t.sound:
        yield object_id, salt(
            object_id, 100
        ), f"{salt(object_id, 100):02}:{object_id}", t.held(object_id)


def migrate_id_prefix(t):
    reserved_ids = set()
    for old_id, obj in sorted(t.sound.items()):
        if old_id.startswith((PREFIX, "test/")):
            new_id = "specimens/" + old_id.split("/", 1)[1]
            can_move = new_id not in reserved_ids and t.held(new_id) is None
            reserved_ids.add(new_id)
            final_id = new_id if can_move else old_id
            content_id = fields(obj).get("id")
            yield (
                *(
                    old_id,
                    new_id,
                    "moved" if can_move else "conflict",
                    key_of(final_id),
                    final_id,
                ),
                *(
                    final_id if content_id == old_id else content_id,
                    get_metadata_int(obj, "txnId"),
                ),
            )


def rewrite_links_after_migration(t):
    id_map = {
        old: new for old, new, outcome, *_ in migrate_id_prefix(t) if outcome == "moved"
    }
    links = {oid: part(obj, "content").get("target") for oid, obj in t.sound.items()}
    links = {
        source_id: target for source_id, target in links.items() if is_string(target)
    }
    reindexed_ids = {
        id_map.get(oid, oid)
        for oid in t.sound
        if oid in id_map or links.get(oid) in id_map
    }
    for source_id, old_target in links.items():
        object_id, target = id_map.get(source_id, source_id), id_map.get(
            old_target, old_target
        )
        is_stored = t.held(target) is not None
        outcome = _first_matching_label(
            rewritten=old_target in id_map, kept=is_stored, dangling=True
        )
        indexed_target = (
            target
            if object_id in reindexed_ids
            else value(t.documents.get(object_id), "/target")
        )
        is_indexed = target in reindexed_ids or target in t.index
        yield source_id, old_target, object_id, target, outcome, indexed_target, is_indexed


def _cast_field(name, text):
    """Cast a content field to its source column's type, returning None if the cast is invalid."""
    bits = (
        64
        if name == "recordId" or name.endswith("Key") and name != "datasetKey"
        else 32
    )
    with suppress(ValueError):
        if name == "eventDate":
            timestamp = datetime.fromisoformat(text).replace(tzinfo=None, microsecond=0)
            return (
                to_epoch_micros(timestamp) // 1000
                if timestamp.isoformat(" ") == text
                else None
            )
        if name.startswith("decimal"):
            is_number = isinstance(loads(text), JsonNumber) and text == text.strip()
            return float(text) if is_number and math.isfinite(float(text)) else None
        if bits == 64 or name in ("year", "month", "day"):
            is_valid_int = (
                re.fullmatch("-?[0-9]+", text) and -(2**bits) <= 2 * int(text) < 2**bits
            )
            return int(text) if is_valid_int else None
        return text


def publish_specimen_table(t):
    for object_id, obj in t.sound.items():
        if obj.get("type") == "Occurrence":
            typed_fields = {
                name: _cast_field(name, text)
                for name, text in fields(obj).items()
                if name in FIELD_NAMES
            }
            cast_failures = list(typed_fields.values()).count(None)
            yield object_id, get_metadata_int(obj, "modifiedOn"), *map(
                typed_fields.get, FIELD_NAMES
            ), cast_failures


def withdraw_datasets(t):
    entries = [
        ("store", k, fields(read_object(v)).get("datasetKey"))
        for k, v in t.store.items()
    ]
    entries += [
        ("index", key, value(doc, "/datasetKey")) for key, doc in t.documents.items()
    ]
    retained_datasets = {row.datasetkey for row in t.occurrences} | {None}
    return [entry for entry in entries if entry[2] not in retained_datasets]


def reconcile_store_and_index(t):
    for object_id in t.sound | t.index:
        obj = t.sound.get(object_id)
        doc = t.documents.get(object_id)
        stored_time = get_metadata_int(obj, "modifiedOn")
        indexed_time = get_indexed_time(doc)
        status = _first_matching_label(
            not_indexed=object_id not in t.index,
            orphan=not obj,
            bad_document=value(doc, "id") != object_id,
            index_behind=nulls_first_key(indexed_time) < nulls_first_key(stored_time),
            index_ahead=indexed_time != stored_time,
            content_differs=fields(obj) != get_indexed_fields(doc or {}),
            in_sync=True,
        )
        yield object_id, stored_time, indexed_time, status


def repair_search_index(t):
    for object_id in t.sound | t.index:
        obj = t.sound.get(object_id)
        doc = t.documents.get(object_id)
        outcome = _first_matching_label(
            removed=not obj,
            added=object_id not in t.index,
            kept=value(doc, "id") == object_id
            and value(doc, "metadata/modifiedOn")
            == part(obj, "metadata").get("modifiedOn")
            and get_indexed_fields(doc) == fields(obj),
            rebuilt=True,
        )
        final_doc = (
            doc if outcome == "kept" else obj and build_document(obj, LATER_TIME)
        )
        output_fields = ("dtindexed", "objmodified", "/scientificName")
        yield object_id, outcome, *(value(final_doc, name) for name in output_fields)


def reindex_from_store(t):
    for object_id, obj in t.sound.items():
        doc = build_document(obj, LATER_TIME)
        sizes = len(doc), count_characters(doc), len(values(doc, "internal.all"))
        output_values = value(doc, "sort_/scientificName"), value(doc, "objmodified")
        yield object_id, canonical(doc), *sizes, *output_values


def _find_violations(t, standard):
    """Yield schema violations for stored objects.

    With ``standard``, follow JSON Schema semantics: null properties count as present, and
    property constraints apply only to JSON objects.
    """
    schemas = {row.type_name: loads(row.schema_json) for row in t.type_schemas}
    for key, text in t.store.items():
        obj = read_object(text)
        object_type = (obj or {}).get("type")
        if object_type not in schemas:
            if text is not None:
                yield key, object_type, "unknown_type" if obj else "unreadable", None
            continue
        if standard and not isinstance(obj.get("content"), dict):
            if "type" in schemas[object_type]:
                yield key, object_type, "type", None
            continue
        content = {
            k: v for k, v in part(obj, "content").items() if standard or v is not None
        }
        for name in set(schemas[object_type].get("required", [])) - content.keys():
            yield key, object_type, "required", name
        for name, rules in schemas[object_type].get("properties", {}).items():
            member = content.get(name)
            json_type = {str: "string", JsonNumber: "number"}.get(type(member))
            if name in content and json_type != rules["type"]:
                yield key, object_type, "type", name
            if is_string(member) and len(member) > int(
                rules.get("maxLength", len(member))
            ):
                yield key, object_type, "max_length", name


def validate_stored_objects(t):
    return [
        (key, rule, name or "")
        for key, _, rule, name in _find_violations(t, standard=False)
    ]


def validate_full_json_schema(t):
    for key, object_type, rule, name in _find_violations(t, standard=True):
        yield key, object_type, f"/{name}" if name else "", rule.replace(
            "max_length", "maxLength"
        )


def find_dangling_links(t):
    for object_id, obj in t.sound.items():
        target = fields(obj).get("target")
        if target is not None and t.held(target) is None:
            yield object_id, obj.get("type"), target


def schema_change_impact(t):
    occurrences = [obj for obj in t.sound.values() if obj.get("type") == "Occurrence"]
    for dataset, objects in group_by(
        occurrences, lambda obj: fields(obj).get("datasetKey")
    ).items():
        lengths = [
            len(get_scientific_name(obj))
            for obj in objects
            if is_string(get_scientific_name(obj))
        ]
        invalid_count = len(objects) - sum(length <= 512 for length in lengths)
        newly_invalid_count = sum(128 < length <= 512 for length in lengths)
        yield dataset, len(objects), invalid_count, newly_invalid_count, max(
            lengths, default=None
        )


def import_archives(t):
    created_ids = set()
    for record in t.records():
        object_id = record.row_id and "test/" + record.row_id
        name = record.terms.get("scientificName")
        outcome = _first_matching_label(
            broken=record.broken,
            no_id=object_id is None,
            invalid=name is None or len(name) > 512,
            conflict=object_id in created_ids or t.held(object_id) is not None,
            created=True,
        )
        if outcome == "created":
            created_ids.add(object_id)
        key = key_of(object_id) if outcome == "created" else None
        message = (
            "Object already exists: " + object_id if outcome == "conflict" else None
        )
        yield record.archive_id, record.line_no, object_id, name, outcome, key, message


def read_archive_files(t):
    for record in t.records():
        yield from (
            (record.archive_id, record.row_id, *term) for term in record.terms.items()
        )


def import_archives_with_media(t):
    valid_media = [
        row for row in t.records("extension", "Multimedia") if "identifier" in row.terms
    ]
    media_by_record = group_by(
        valid_media, lambda record: (record.archive_id, record.row_id)
    )
    for record in t.records():
        if record.row_id:
            items = [
                row.terms for row in media_by_record[record.archive_id, record.row_id]
            ]
            yield (
                *(record.archive_id, record.line_no, "test/" + record.row_id),
                *(record.terms.get("scientificName"), len(items)),
                *(
                    (items[0]["identifier"], canonical(items))
                    if items
                    else (None, None)
                ),
            )


def match_archive_names(t):
    def normalize(name):
        return " ".join(filter(None, (name or "").lower().split(" ")))

    taxon_rows = [
        row
        for row in t.current_rows
        if row.taxonkey is not None and normalize(row.scientificname)
    ]
    taxon_counts_by_name = defaultdict(Counter)
    for row in taxon_rows:
        taxon_counts_by_name[normalize(row.scientificname)][row.taxonkey] += 1
    for record in t.records():
        if (name := record.terms.get("scientificName")) is not None:
            taxon_counts = taxon_counts_by_name[normalize(name)]
            most_common_taxon = max(
                sorted(taxon_counts), key=taxon_counts.get, default=None
            )
            yield record.archive_id, record.line_no, name, len(
                taxon_counts
            ), most_common_taxon


def export_dataset_archives(t):
    terms = ("scientificName", "catalogNumber", "recordedBy", "eventDate")
    for object_id, obj in t.sound.items():
        if obj.get("type") == "Occurrence" and (
            dataset := fields(obj).get("datasetKey")
        ):
            cells = [dataset, object_id, *(fields(obj).get(term, "") for term in terms)]
            yield tuple(to_single_line(cell) or None for cell in cells)


def export_public_objects(t):
    public_types = {
        row.type_name
        for row in t.type_schemas
        if "public" in (row.default_acl_read or [])
    }
    for object_id, obj in t.sound.items():
        if obj.get("type") in public_types:
            yield object_id, obj["type"], to_single_line(t.held(object_id))


def _run_field_searches(t):
    for search in t.saved_searches:
        if search.field_name != "internal.all" and search.search_text is not None:
            name, text = search.field_name, search.search_text
            yield search, [
                hit for hit in t.documents.items() if text in values(hit[1], name)
            ]


def search_field_pages(t):
    for search, hits in _run_field_searches(t):
        sort_field = None if search.sort_field is None else "sort_" + search.sort_field
        by_id = sorted((doc_id, value(doc, sort_field)) for doc_id, doc in hits)
        non_null_hits = [hit for hit in by_id if hit[1] is not None]
        ordered = sorted(
            non_null_hits,
            key=lambda hit: hit[1].encode(),
            reverse=bool(search.sort_desc),
        )
        ordered += [hit for hit in by_id if hit[1] is None]
        page = search.page_num or 0
        page_size = 10 if search.page_size is None else search.page_size
        for rank, hit in enumerate(ordered, start=1):
            if page * page_size < rank <= (page + 1) * page_size:
                yield search.search_id, rank, *hit, len(hits)


def search_facet_counts(t):
    for search, hits in _run_field_searches(t):
        counts = Counter(value(doc, search.facet_field) for _, doc in hits)
        yield from (
            (search.search_id, *facet)
            for facet in counts.items()
            if facet[0] is not None
        )


def _words(text):
    runs = groupby(text or "", lambda char: char.isalpha() or char.isdecimal())
    return ["".join(run).lower() for is_word, run in runs if is_word]


def search_free_text(t):
    term_counts = {
        doc_id: Counter(
            term for text in values(doc, "internal.all") for term in _words(text)
        )
        for doc_id, doc in t.documents.items()
    }
    doc_lengths = {doc_id: counts.total() for doc_id, counts in term_counts.items()}
    avg_doc_length = sum(doc_lengths.values()) / max(len(term_counts), 1)
    for search in t.saved_searches:
        scores = Counter()
        for term in (
            set(_words(search.search_text))
            if search.field_name == "internal.all"
            else ()
        ):
            postings = {
                doc_id: counts[term]
                for doc_id, counts in term_counts.items()
                if term in counts
            }
            idf = math.log(
                1 + (len(term_counts) - len(postings) + 0.5) / (len(postings) + 0.5)
            )
            for doc_id, term_freq in postings.items():
                length_norm = 1.2 * (0.25 + 0.75 * doc_lengths[doc_id] / avg_doc_length)
                scores[doc_id] += idf * term_freq / (term_freq + length_norm)
        top_hits = sorted(scores.items(), key=lambda hit: (-round(hit[1], 6), hit[0]))[
            :10
        ]
        yield from (
            (search.search_id, rank, *hit) for rank, hit in enumerate(top_hits, start=1)
        )


def salt_balance(t):
    for modulus in (3, 10, 100, 1000):
        by_salt = group_by(t.last_staged, lambda oid: salt(oid, modulus))
        for bucket in range(modulus):
            sizes = [len(t.last_staged[oid].co.encode()) for oid in by_salt[bucket]]
            skew_ratio = (
                len(sizes) * modulus / len(t.last_staged) if t.last_staged else None
            )
            yield modulus, bucket, len(sizes), sum(sizes), skew_ratio


def store_region_report(t):
    regions = group_by(
        sorted(t.store), lambda key: sum(split <= key for split in "123")
    )
    valid_keys = set(map(key_of, t.sound))
    for region_no in range(4):
        keys = regions[region_no]
        size_bytes = sum(len((t.store[key] or "").encode()) for key in keys)
        bounds = (keys[0], keys[-1]) if keys else (None, None)
        yield region_no, len(keys), len(
            valid_keys.intersection(keys)
        ), size_bytes, *bounds


def index_field_census(t):
    field_entries = [(name, doc) for doc in t.documents.values() for name in doc]
    for name, entries in group_by(field_entries, lambda entry: entry[0]).items():
        lengths = [len(text) for _, doc in entries for text in values(doc, name)]
        sort_pairs = [
            (value(doc, "sort_" + name), value(doc, name)) for _, doc in entries
        ]
        truncated_count = sum(
            None not in pair and len(pair[0]) < len(pair[1]) for pair in sort_pairs
        )
        yield name, len(entries), len(lengths), sum(lengths), max(
            lengths, default=0
        ), truncated_count


def infer_content_schema(t):
    typed_objects = [obj for obj in t.sound.values() if obj.get("type") is not None]
    for object_type, objects in group_by(
        typed_objects, lambda obj: obj["type"]
    ).items():
        members = [member for obj in objects for member in part(obj, "content").items()]
        for name, entries in group_by(members, lambda member: member[0]).items():
            lengths = [len(val) for _, val in entries if is_string(val)]
            numeric_count = sum(isinstance(val, JsonNumber) for _, val in entries)
            populated_count = len(lengths) + numeric_count
            yield (
                *(
                    object_type,
                    name,
                    len(objects),
                    len(lengths),
                    numeric_count,
                    len(entries) - populated_count,
                ),
                *(max(lengths, default=None), populated_count == len(objects)),
            )


def _build_versioned_object(row):
    version_micros = to_epoch_micros(row.lastinterpreted)
    return specimen_object(row, version_micros // 1000, version_micros)


def stream_object_pairs(t):
    versions = {(row.recordid, row.lastinterpreted): row for row in t.specimen_rows}
    for obj in (
        _build_versioned_object(row)
        for row in versions.values()
        if row.recordid is not None
    ):
        doc = build_document(obj, get_metadata_int(obj, "modifiedOn"))
        store_values = (
            obj["id"],
            get_metadata_int(obj, "txnId"),
            get_scientific_name(obj),
            len(fields(obj)),
        )
        yield *store_values, value(doc, "objmodified"), len(doc)


def stream_specimens_to_store(t):
    for obj in map(_build_versioned_object, t.current_specimens):
        version_metadata = get_metadata_int(obj, "modifiedOn"), get_metadata_int(
            obj, "txnId"
        )
        yield key_of(obj["id"]), obj["id"], *version_metadata, get_scientific_name(
            obj
        ), len(fields(obj))


def stream_index_documents(t):
    index = {key: (None, text) for key, text in t.index.items()}
    for pair in t.pairs:
        if doc := read_document(pair.es):
            existing_doc = read_document(index.get(doc["id"][0], (None, None))[1])
            if nulls_first_key(get_indexed_time(doc)) >= nulls_first_key(
                get_indexed_time(existing_doc)
            ):
                index[doc["id"][0]] = pair.pair_seq, pair.es
    return [(key, *entry) for key, entry in index.items()]


def stream_store_requests(t):
    for object_id, steps in _successes_by_id(t).items():
        last_step = steps[-1]
        obj = None if last_step.verb == "delete" else read_object(last_step.body)
        final_state = (
            bool(obj),
            bool(obj),
            get_metadata_int(obj, "txnId"),
            get_scientific_name(obj),
        )
        yield object_id, last_step.request_id, len(steps), *final_state


def stream_request_rates(t):
    def get_group_key(request):
        hour = request.requested_at.replace(minute=0, second=0, microsecond=0)
        return hour, salt(request.object_id)

    eligible_requests = [
        req for req in t.requests if None not in (req.requested_at, req.object_id)
    ]
    for hour_and_salt, requests in group_by(eligible_requests, get_group_key).items():
        read_count = sum(req.verb in ("get", "exists") for req in requests)
        write_count = sum(
            req.verb in ("create", "update", "delete") for req in requests
        )
        late_count = sum(
            req.logged_at - req.requested_at > timedelta(hours=1) for req in requests
        )
        yield *hour_and_salt, len(requests), read_count, write_count, late_count


def duplicate_specimen_clusters(t):
    keys_by_id, ids_by_key = {}, defaultdict(list)
    for row in t.current_rows:
        match_keys = [
            row.occurrenceid or "",
            *(row.othercatalognumbers or "").split("|"),
        ]
        triple = row.institutioncode, row.collectioncode, row.catalognumber
        if None not in triple and re.search("[0-9]", row.catalognumber):
            match_keys.append(":".join(triple))
        keys_by_id[row.recordid] = {
            key.lower().strip(" ") for key in match_keys if re.search("[0-9]", key)
        }
        for key in keys_by_id[row.recordid]:
            ids_by_key[key].append(row.recordid)
    unvisited = set(keys_by_id)
    for cluster_id in sorted(keys_by_id):
        cluster, frontier = [], [cluster_id]
        while frontier:
            if (record_id := frontier.pop()) in unvisited:
                unvisited.remove(record_id)
                cluster.append(record_id)
                frontier += [
                    neighbor
                    for key in keys_by_id[record_id]
                    for neighbor in ids_by_key.pop(key, [])
                ]
        yield from ((record_id, cluster_id, len(cluster)) for record_id in cluster)


def resolve_accepted_taxa(t):
    taxa = group_by(
        [row for row in t.current_rows if row.taxonkey is not None],
        lambda row: row.taxonkey,
    )
    accepted_by_taxon = {}
    for taxon, rows in taxa.items():
        if candidates := [row for row in rows if row.acceptedtaxonkey is not None]:
            latest = max(
                candidates, key=lambda row: (row.lastinterpreted, -row.acceptedtaxonkey)
            )
            accepted_by_taxon[taxon] = latest.acceptedtaxonkey
    for taxon, rows in taxa.items():
        current, visited = taxon, set()
        while (
            accepted_by_taxon.get(current, current) != current
            and current not in visited
        ):
            visited.add(current)
            current = accepted_by_taxon[current]
        resolution = (None, None) if current in visited else (current, len(visited))
        yield taxon, len(rows), *resolution, current in visited
