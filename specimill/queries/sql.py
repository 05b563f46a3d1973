"""Expected results for many of the queries, as DuckDB SQL over views named after the tables.

Each constant is named after its query. Queries that compare JSON contents have no SQL equivalent:
DuckDB reformats numbers and accepts some malformed JSON the jobs reject, such as trailing commas.
"""

from specimill.model import SPECIMEN_BASIS, SPECIMEN_PREFIX
from specimill.operators.specimens import SOURCE_COLUMNS
from specimill.queries.workspace import INITIAL_LOAD_STAMP


def _hash_sql(text: str) -> str:
    return f"""list_reduce(
        [greatest(unicode(letter), 0)::BIGINT FOR letter IN string_split({text}, '')],
        lambda hash, point: 268435455 & if(point < 65536, hash * 31 + point,
            (hash * 31 + 55296 + ((point - 65536) >> 10)) * 31 + 56320 + (point & 1023)),
        0::BIGINT)"""


def _row_key_sql(identifier: str) -> str:
    return f"({_hash_sql(identifier)} % 3 || ':' || {identifier})"


def _readable_json_sql(text: str, id_path: str) -> str:
    json_with_id = f"if(json_type({text}, '{id_path}') = 'VARCHAR', {text}, NULL)"
    return f"if(json_valid({text}), {json_with_id}, NULL)"


def _parse_object_sql(text: str) -> str:
    return _readable_json_sql(text, "$.id")


def _parse_document_sql(text: str) -> str:
    return _readable_json_sql(text, "$.id[0]")


def _single_line_sql(text: str) -> str:
    return f"translate({text}, chr(13) || chr(10), '  ')"


_NUMBER_TYPES = "'BIGINT', 'UBIGINT', 'DOUBLE'"


def _content_field_sql(name: str) -> str:
    path = f"'$.content.{name}'"
    return f"if(json_type(object, {path}) IN ('VARCHAR', {_NUMBER_TYPES}), object ->> {path}, NULL)"


_DETAILS = f"""
    object ->> '$.id' AS id, object ->> '$.type' AS object_type,
    try_cast(object ->> '$.metadata.txnId' AS BIGINT) AS txn_id,
    try_cast(object ->> '$.metadata.modifiedOn' AS BIGINT) AS modified_on,
    {_content_field_sql("scientificName")} AS scientific_name,
    len([kind FOR kind IN json_type(object, '$.content.*')
         IF kind IN ('VARCHAR', {_NUMBER_TYPES})])::INT AS content_fields,
    if(json_type(object, '$.payloads') = 'ARRAY',
       json_array_length(object, '$.payloads')::INT, NULL) AS payload_count"""

_STORED = f"""stored AS (
    SELECT *, {_row_key_sql("id")} AS proper_key, row_key IS NOT DISTINCT FROM proper_key AS sound
    FROM (SELECT *, {_DETAILS}
          FROM (SELECT *, {_parse_object_sql("object_json")} AS object FROM object_store))
), filled AS (SELECT * FROM stored WHERE object_json IS NOT NULL)"""

_INDEXED = f"""indexed AS (SELECT *, {_parse_document_sql("doc_json")} AS document FROM search_index),
fields AS (
    SELECT doc_id, unnest(json_keys(document)) AS field,
           unnest(json_extract(document, '$.*')) ->> '$[*]' AS texts
    FROM indexed)"""

_STAGED = f"""staged AS (
    SELECT *, {_row_key_sql("id")} AS row_key
    FROM (SELECT *, {_parse_object_sql("co")} ->> '$.id' AS id, {_parse_document_sql("es")} AS document,
                 document ->> '$.id[0]' AS doc_id
          FROM object_pairs)
), last_staged AS (
    SELECT * FROM staged WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY pair_seq DESC) = 1)"""

_SPECIMENS = f"""versions AS (
    SELECT DISTINCT ON (recordid, lastinterpreted) *, '{SPECIMEN_PREFIX}/' || recordid AS id,
           {" + ".join(f'("{col}" IS NOT NULL)::INT' for col in SOURCE_COLUMNS)} AS content_fields,
           lastinterpreted = max(lastinterpreted) OVER (PARTITION BY recordid) AS is_current
    FROM occurrences WHERE recordid IS NOT NULL
), specimens AS (
    SELECT *, {_row_key_sql("id")} AS row_key, 2 * (content_fields + 10) + 5 AS document_fields
    FROM versions WHERE basisofrecord = '{SPECIMEN_BASIS}')"""

_REQUESTS = f"""requests AS (
    SELECT *, {_row_key_sql("object_id")} AS row_key,
           coalesce(verb IN ('get', 'exists', 'delete') AND object_id IS NOT NULL
                    OR verb IN ('create', 'update') AND id = object_id, false) AS well_formed
    FROM (SELECT *, {_DETAILS}
          FROM (SELECT DISTINCT ON (request_id) *, {_parse_object_sql("body")} AS object FROM store_requests))
)"""


def _request_outcomes_sql(predicate: str = "true") -> str:
    """Build outcome CTEs for matching requests. The latest create or delete determines presence."""
    return f"""{_STORED}, {_REQUESTS}, met AS (
        SELECT *, coalesce(
            last_value(CASE verb WHEN 'create' THEN true WHEN 'delete' THEN false END IGNORE NULLS)
                OVER (PARTITION BY object_id, well_formed ORDER BY request_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            row_key IN (SELECT row_key FROM filled)) AS present
        FROM requests WHERE {predicate}
    ), served AS (
        SELECT *,
               CASE WHEN NOT well_formed THEN 'invalid'
                    WHEN verb = 'create' THEN if(present, 'conflict', 'created')
                    WHEN verb IN ('update', 'delete') THEN if(present, verb || 'd', 'missing')
                    ELSE if(present, 'found', 'absent') END AS outcome,
               CASE outcome WHEN 'conflict' THEN 'Object already exists: ' || object_id
                            WHEN 'missing' THEN 'Missing object: ' || object_id END AS message,
               outcome IN ('created', 'updated', 'deleted') AS wrote
        FROM met)"""


LIST_HANDLES = (
    "SELECT substr(row_key, instr(row_key, ':') + 1) AS handle FROM object_store"
)

LIST_OBJECTS = f"""WITH {_STORED}
    SELECT row_key, id IS NOT NULL AS readable, id, object_type,
           object ->> '$.metadata.createdBy' AS created_by,
           try_cast(object ->> '$.metadata.createdOn' AS BIGINT) AS created_on,
           object ->> '$.metadata.modifiedBy' AS modified_by,
           modified_on, txn_id, scientific_name, content_fields, payload_count
    FROM filled"""

GET_OBJECTS = f"""WITH {_STORED}, {_REQUESTS}
    SELECT request_id, object_id,
           CASE WHEN object_json IS NULL THEN 'absent' WHEN f.id IS NULL THEN 'unreadable'
                ELSE 'found' END AS outcome,
           object_json, f.object_type, f.txn_id, f.scientific_name
    FROM requests LEFT JOIN filled f USING (row_key) WHERE verb = 'get'"""

OBJECTS_EXIST = f"""WITH {_STORED}, {_REQUESTS}
    SELECT DISTINCT object_id, row_key, row_key IN (SELECT row_key FROM filled) AS found
    FROM requests WHERE verb = 'exists' AND well_formed"""

CREATE_OBJECTS = f"""WITH {_request_outcomes_sql("verb = 'create'")}
    SELECT request_id, object_id, outcome, message,
           if(wrote, row_key, NULL) AS row_key, if(wrote, body, NULL) AS object_json
    FROM served"""

UPDATE_OBJECTS = f"""WITH {_request_outcomes_sql("verb = 'update'")}, survivors AS (
        SELECT request_id, true AS survives, txn_id, scientific_name, content_fields, payload_count
        FROM served WHERE wrote QUALIFY request_id = max(request_id) OVER (PARTITION BY object_id))
    SELECT request_id, object_id, outcome, message, survives IS NOT NULL AS survives, s.txn_id,
           s.scientific_name, s.content_fields, nullif(s.payload_count, 0) AS payload_count
    FROM served LEFT JOIN survivors s USING (request_id)"""

DELETE_OBJECTS = f"""WITH {_request_outcomes_sql("verb = 'delete'")}
    SELECT request_id, object_id, outcome, message, f.row_key, f.txn_id AS removed_txn_id
    FROM served s LEFT JOIN filled f ON f.row_key = if(wrote, s.row_key, NULL)"""

UPSERT_OBJECTS = f"""WITH {_STORED}, {_REQUESTS}
    SELECT object_id, max(request_id) AS request_id, count(*) AS puts,
           if(count(f.row_key) > 0, 'replaced', 'inserted') AS outcome,
           max(f.txn_id) AS previous_txn_id, r.row_key, arg_max(body, request_id) AS object_json
    FROM requests r LEFT JOIN filled f ON f.row_key = r.row_key
    WHERE well_formed AND verb IN ('create', 'update') GROUP BY object_id, r.row_key"""

STORE_REQUEST_OUTCOMES = f"""WITH {_request_outcomes_sql()}
    SELECT request_id, verb, object_id, outcome, message,
           if(well_formed AND present, max(if(wrote, request_id, NULL)) OVER (
               PARTITION BY object_id ORDER BY request_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), NULL) AS seen_request_id
    FROM served"""

OBJECT_VERSION_HISTORY = f"""WITH {_request_outcomes_sql()}, events AS (
        SELECT object_id, request_id, verb, txn_id, scientific_name FROM served WHERE wrote
        UNION
        SELECT object_id, NULL, 'load', f.txn_id, f.scientific_name
        FROM served JOIN filled f USING (row_key) WHERE wrote)
    SELECT object_id AS id, count(nullif(verb, 'delete')) OVER in_order AS version_no,
           request_id AS from_request, lead(request_id) OVER in_order AS to_request,
           lead(verb) OVER in_order AS ended_by, txn_id, scientific_name
    FROM events WINDOW in_order AS (PARTITION BY object_id ORDER BY request_id NULLS FIRST)
    QUALIFY verb != 'delete'"""

QUARANTINE_INVALID_SPECIMENS = f"""
    SELECT recordid, lastinterpreted, datasetkey, length(scientificname)::INT AS name_length,
           CASE WHEN recordid IS NULL THEN 'no_key' WHEN name_length IS NULL THEN 'no_name'
                WHEN name_length > 512 THEN 'name_too_long' ELSE 'valid' END AS outcome
    FROM occurrences WHERE basisofrecord = '{SPECIMEN_BASIS}'"""

GENERATE_CELL_FILES = f"""WITH {_STAGED}
    SELECT row_key[1]::INT AS salt, row_key, 'm' AS column_family, 'm' AS qualifier,
           co AS cell_value
    FROM staged WHERE id IS NOT NULL"""

BULK_LOAD_STORE = f"""WITH {_STAGED}
    SELECT row_key, coalesce(co, object_json) AS object_json,
           CASE WHEN co IS NULL THEN 'kept' WHEN held.row_key IS NULL THEN 'added'
                ELSE 'replaced' END AS outcome
    FROM object_store held FULL JOIN last_staged USING (row_key)"""

INDEX_PAIR_DOCUMENTS = f"""WITH {_STAGED}, latest AS (
        SELECT doc_id, arg_max(es, pair_seq) AS es FROM staged WHERE doc_id IS NOT NULL GROUP BY 1)
    SELECT doc_id, coalesce(es, doc_json) AS doc_json,
           CASE WHEN es IS NULL THEN 'kept' WHEN held.doc_id IS NULL THEN 'added'
                ELSE 'replaced' END AS outcome
    FROM search_index held FULL JOIN latest USING (doc_id)"""

BACKFILL_STORE_AND_INDEX = f"""WITH {_SPECIMENS}
    SELECT id, row_key, scientificname AS stored_name, {INITIAL_LOAD_STAMP.time_ms} AS stored_modified_on,
           {INITIAL_LOAD_STAMP.txn_id} AS txn_id, content_fields, scientificname AS indexed_name,
           {INITIAL_LOAD_STAMP.time_ms} AS indexed_modified_on, document_fields
    FROM specimens WHERE is_current"""

BACKFILL_RESTART = f"""
    SELECT id, row_key, stored_modified_on, txn_id, stored_name, indexed_modified_on, indexed_name
    FROM ({BACKFILL_STORE_AND_INDEX})"""

DATASET_LOAD_COVERAGE = f"""WITH {_SPECIMENS}
    SELECT datasetkey, count(*) AS specimens, count(object_json) AS in_store,
           count(doc_id) AS in_index, count(object_json || doc_id) AS in_both,
           in_both / count(*) AS coverage
    FROM specimens LEFT JOIN object_store USING (row_key) LEFT JOIN search_index ON doc_id = id
    WHERE is_current GROUP BY datasetkey"""

SPECIMEN_MEDIA_ITEMS = f"""WITH {_SPECIMENS}, listed AS (
        SELECT id, if(json_valid(ext_multimedia), ext_multimedia, NULL) -> '$[*]' AS media
        FROM specimens WHERE is_current)
    SELECT id, item_no::INT AS item_no, item ->> 'type' AS media_type,
           item ->> 'format' AS media_format, item ->> 'identifier' AS identifier,
           item ->> 'creator' AS creator, item ->> 'license' AS license
    FROM (SELECT id, unnest(media) AS item, generate_subscripts(media, 1) AS item_no FROM listed
          WHERE list_bool_and([json_type(element) = 'OBJECT' FOR element IN media]))"""

AUDIT_ROW_KEYS = f"""WITH {_STORED}
    SELECT row_key,
           CASE WHEN object_json IS NULL THEN 'no_object' WHEN id IS NULL THEN 'unreadable'
                WHEN NOT regexp_matches(row_key, '^[0-9]+:') THEN 'malformed_key'
                WHEN substr(row_key, instr(row_key, ':') + 1) != id THEN 'id_differs'
                WHEN ltrim(row_key, '0') = ltrim(proper_key, '0') THEN 'wrong_padding'
                ELSE 'wrong_salt' END AS problem,
           proper_key, proper_key IN (SELECT row_key FROM stored WHERE sound) AS has_sound_copy
    FROM stored WHERE NOT sound"""

REPAIR_STORE_KEYS = f"""WITH {_STORED}
    SELECT proper_key AS row_key, s.row_key AS source_key,
           count(*) OVER (PARTITION BY id) AS copies, object_json
    FROM stored s WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY modified_on DESC NULLS LAST, sound DESC, s.row_key)"""

RESALT_STORE = f"""WITH {_STORED}
    SELECT id, ({_hash_sql("id")} % 100)::INT AS salt, printf('%02d:%s', salt, id) AS row_key,
           object_json
    FROM stored WHERE sound"""

MIGRATE_ID_PREFIX = f"""WITH {_STORED}, claims AS (
        SELECT *, 'specimens' || substr(id, instr(id, '/')) AS new_id, {_content_field_sql("id")} AS inner_id
        FROM stored WHERE sound AND (id ^@ '{SPECIMEN_PREFIX}/' OR id ^@ 'test/')
    ), decided AS (
        SELECT *, if(id = min(id) OVER (PARTITION BY new_id)
                     AND {_row_key_sql("new_id")} NOT IN (SELECT row_key FROM filled), new_id, id) AS final
        FROM claims)
    SELECT id AS old_id, new_id, if(final = id, 'conflict', 'moved') AS outcome,
           {_row_key_sql("final")} AS row_key, final AS stored_id,
           if(inner_id = id, final, inner_id) AS content_id, txn_id
    FROM decided"""

WITHDRAW_DATASETS = f"""WITH {_STORED}, {_INDEXED}, entries (target, entry_key, dataset_key) AS (
        SELECT 'store', row_key, {_content_field_sql("datasetKey")} FROM stored
        UNION ALL SELECT 'index', doc_id, texts[1] FROM fields WHERE field = '/datasetKey')
    SELECT * FROM entries ANTI JOIN occurrences ON datasetkey = dataset_key
    WHERE dataset_key IS NOT NULL"""

FIND_DANGLING_LINKS = f"""WITH {_STORED}, links AS (
        SELECT id, object_type, {_content_field_sql("target")} AS missing_id FROM stored WHERE sound)
    SELECT * FROM links WHERE {_row_key_sql("missing_id")} NOT IN (SELECT row_key FROM filled)"""

SCHEMA_CHANGE_IMPACT = f"""WITH {_STORED}, names AS (
        SELECT {_content_field_sql("datasetKey")} AS dataset_key,
               if(json_type(object, '$.content.scientificName') = 'VARCHAR',
                  length(scientific_name)::INT, NULL) AS size
        FROM stored WHERE sound AND object_type = 'Occurrence')
    SELECT dataset_key, count(*) AS objects,
           count(*) FILTER (size IS NULL OR size > 512) AS invalid_now,
           count(*) FILTER (size BETWEEN 129 AND 512) AS newly_invalid, max(size) AS longest_name
    FROM names GROUP BY dataset_key"""

EXPORT_PUBLIC_OBJECTS = f"""WITH {_STORED}
    SELECT id, object_type, {_single_line_sql("object_json")} AS object_json
    FROM stored JOIN type_schemas ON type_name = object_type
    WHERE sound AND list_contains(default_acl_read, 'public')"""

EXPORT_DATASET_ARCHIVES = f"""WITH {_STORED}, records AS (
        SELECT {_content_field_sql("datasetKey")} AS dataset_key, id AS row_id, scientific_name,
               {_content_field_sql("catalogNumber")} AS catalog_number, {_content_field_sql("recordedBy")} AS recorded_by,
               {_content_field_sql("eventDate")} AS event_date
        FROM stored WHERE sound AND object_type = 'Occurrence' AND dataset_key != '')
    SELECT nullif({_single_line_sql("COLUMNS(*)")}, '') FROM records"""

PARSE_ROW_KEYS = """
    SELECT row_key, try_cast(regexp_extract(row_key, '^([+-]?[0-9]+):', 1) AS INT) AS salt,
           substr(row_key, instr(row_key, ':') + 1) AS id,
           if(salt IS NULL, 'Expected key in form of salt:value (e.g. 123:dataset1). Received: '
                            || row_key, NULL) AS message
    FROM object_store"""

SALTED_ROW_KEYS = f"""
    SELECT object_id, modulus, ({_hash_sql("object_id")} % modulus)::INT AS salt,
           salt || ':' || object_id AS unpadded_key,
           lpad(salt || ':', length(modulus - 1 || ':')::INT, '0') || object_id AS padded_key,
           unpadded_key = padded_key AS keys_agree
    FROM (SELECT DISTINCT object_id, unnest([1, 3, 10, 11, 100, 1000]) AS modulus
          FROM store_requests WHERE object_id IS NOT NULL)"""

SALT_BALANCE = f"""WITH {_STAGED}, salts AS (
        SELECT modulus, unnest(range(modulus))::INT AS salt
        FROM unnest([3, 10, 100, 1000]) moduli (modulus)
    ), placed AS (
        SELECT co, modulus, {_hash_sql("id")} % modulus AS salt
        FROM (SELECT id, co, unnest([3, 10, 100, 1000]) AS modulus FROM last_staged))
    SELECT modulus, salt, count(co) AS objects,
           coalesce(sum(strlen(co)), 0)::BIGINT AS object_bytes,
           count(co) * modulus / (SELECT nullif(count(*), 0) FROM last_staged) AS load_ratio
    FROM salts LEFT JOIN placed USING (modulus, salt) GROUP BY modulus, salt"""

STORE_REGION_REPORT = f"""WITH {_STORED}
    SELECT region_no, count(row_key) AS row_count, count(*) FILTER (sound) AS sound_rows,
           coalesce(sum(strlen(object_json)), 0)::BIGINT AS object_bytes,
           min(row_key) AS first_key, max(row_key) AS last_key
    FROM unnest([0, 1, 2, 3]) regions (region_no) LEFT JOIN stored
         ON region_no = (row_key >= '1')::INT + (row_key >= '2')::INT + (row_key >= '3')::INT
    GROUP BY region_no"""

INDEX_FIELD_CENSUS = f"""WITH {_INDEXED}
    SELECT own.field, count(*) AS doc_count, sum(len(own.texts))::BIGINT AS value_count,
           coalesce(sum(list_sum([length(it) FOR it IN own.texts])), 0)::BIGINT AS total_chars,
           coalesce(max(list_max([length(it) FOR it IN own.texts])), 0)::INT AS max_chars,
           count(*) FILTER (length(twin.texts[1]) < length(own.texts[1])) AS cut_docs
    FROM fields own LEFT JOIN fields twin
         ON twin.doc_id = own.doc_id AND twin.field = 'sort_' || own.field
    GROUP BY own.field"""

INFER_CONTENT_SCHEMA = f"""WITH {_STORED}, members AS (
        SELECT object_type, type_objects, unnest(json_keys(object, '$.content')) AS field,
               unnest(json_type(object, '$.content.*')) AS kind,
               unnest(object ->> '$.content.*') AS text
        FROM (SELECT *, count(*) OVER (PARTITION BY object_type) AS type_objects
              FROM stored WHERE sound AND object_type IS NOT NULL))
    SELECT object_type, field, type_objects, count(*) FILTER (kind = 'VARCHAR') AS strings,
           count(*) FILTER (kind IN ({_NUMBER_TYPES})) AS numbers,
           count(*) - strings - numbers AS other_values,
           max(length(text)::INT) FILTER (kind = 'VARCHAR') AS max_length,
           strings + numbers = type_objects AS always_filled
    FROM members GROUP BY object_type, field, type_objects"""

_HITS = f"""{_INDEXED}, hits AS (
    SELECT searches.*, doc_id FROM saved_searches searches JOIN fields ON field = field_name
    WHERE field != 'internal.all' AND list_contains(texts, search_text))"""

SEARCH_FACET_COUNTS = f"""WITH {_HITS}
    SELECT search_id, texts[1] AS facet_value, count(*) AS hits FROM hits JOIN fields USING (doc_id)
    WHERE field = facet_field AND facet_value IS NOT NULL GROUP BY ALL"""

SEARCH_FIELD_PAGES = f"""WITH {_HITS}
    SELECT search_id,
           row_number() OVER (PARTITION BY search_id ORDER BY
               if(sort_desc, texts[1], NULL) DESC NULLS LAST, texts[1] NULLS LAST, hits.doc_id
           ) AS hit_no,
           hits.doc_id, texts[1] AS sort_value, count(*) OVER (PARTITION BY search_id) AS total_hits
    FROM hits LEFT JOIN fields ON fields.doc_id = hits.doc_id AND field = 'sort_' || sort_field
    QUALIFY hit_no - coalesce(page_num, 0)::BIGINT * coalesce(page_size, 10)
            BETWEEN 1 AND coalesce(page_size, 10)"""

SEARCH_FREE_TEXT = rf"""WITH {_INDEXED}, words AS (
        SELECT doc_id, lower(unnest(
            regexp_extract_all(array_to_string(texts, ' '), '[\p{{L}}\p{{Nd}}]+'))) AS word
        FROM fields WHERE field = 'internal.all'
    ), sought AS (
        SELECT DISTINCT search_id,
               lower(unnest(regexp_extract_all(search_text, '[\p{{L}}\p{{Nd}}]+'))) AS word
        FROM saved_searches WHERE field_name = 'internal.all'
    ), postings AS (
        SELECT doc_id, word, count(*) AS repeats, count(*) OVER (PARTITION BY word) AS holders,
               (SELECT count(document) FROM indexed) AS documents,
               sum(count(*)) OVER (PARTITION BY doc_id) / sum(count(*)) OVER () AS share_of_words
        FROM words GROUP BY doc_id, word
    ), scores AS (
        SELECT search_id, doc_id,
               sum(ln(1 + (documents - holders + 0.5) / (holders + 0.5)) * repeats
                   / (repeats + 1.2 * (0.25 + 0.75 * share_of_words * documents))) AS score
        FROM postings JOIN sought USING (word) GROUP BY ALL)
    SELECT search_id,
           row_number() OVER (
               PARTITION BY search_id ORDER BY round(score, 6) DESC, doc_id)::INT AS hit_no,
           doc_id, score
    FROM scores QUALIFY hit_no <= 10"""

STREAM_OBJECT_PAIRS = f"""WITH {_SPECIMENS}
    SELECT id, epoch_us(lastinterpreted) AS txn_id, scientificname AS scientific_name,
           content_fields, strftime(lastinterpreted, '%Y%m%d%H%M%S%g') AS objmodified,
           document_fields
    FROM specimens"""

STREAM_SPECIMENS_TO_STORE = f"""WITH {_SPECIMENS}
    SELECT row_key, id, floor(epoch_us(lastinterpreted) / 1000)::BIGINT AS modified_on,
           epoch_us(lastinterpreted) AS txn_id, scientificname AS scientific_name, content_fields
    FROM specimens WHERE is_current"""

STREAM_INDEX_DOCUMENTS = f"""WITH {_STAGED}, {_INDEXED}
    SELECT doc_id, pair_seq, doc_json
    FROM (SELECT doc_id, pair_seq, es AS doc_json, document FROM staged WHERE doc_id IS NOT NULL
          UNION ALL SELECT doc_id, NULL, doc_json, document FROM indexed)
    QUALIFY 1 = row_number() OVER (PARTITION BY doc_id ORDER BY
        try_cast(document ->> '$."metadata/modifiedOn"[0]' AS BIGINT) DESC NULLS LAST,
        pair_seq DESC NULLS LAST)"""

STREAM_STORE_REQUESTS = f"""WITH {_request_outcomes_sql()}
    SELECT object_id AS id, request_id, count(*) OVER (PARTITION BY object_id) AS writes,
           verb != 'delete' AS in_store, in_store AS in_index, if(in_store, txn_id, NULL) AS txn_id,
           if(in_store, scientific_name, NULL) AS indexed_name
    FROM served WHERE wrote QUALIFY request_id = max(request_id) OVER (PARTITION BY object_id)"""

STREAM_REQUEST_RATES = f"""WITH {_REQUESTS}
    SELECT date_trunc('hour', requested_at) AS hour_start, row_key[1]::INT AS salt,
           count(*) AS requests, count(*) FILTER (verb IN ('get', 'exists')) AS read_requests,
           count(*) FILTER (verb IN ('create', 'update', 'delete')) AS write_requests,
           count(*) FILTER (logged_at > requested_at + INTERVAL 1 HOUR) AS late_requests
    FROM requests WHERE requested_at IS NOT NULL AND object_id IS NOT NULL GROUP BY ALL"""
