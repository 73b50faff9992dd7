"""What the catalog jobs return, stated plainly in DuckDB SQL. The tests compare the two."""

from sandtable.plans.lake_sql import FILE_INVENTORY

_FORM_FIELDS = "name description simulation_type origin start_date end_date trained_force wiki_url".split()

_METADATA = r"""
SELECT exercise_id, doc IS NOT NULL AS readable, doc ->> 'name' AS name,
    doc ->> 'description' AS description, doc ->> 'simulationType' AS simulation_type,
    doc ->> 'origin' AS origin, doc ->> 'startDate' AS start_date, doc ->> 'endDate' AS end_date,
    doc ->> 'trainedForce' AS trained_force, doc ->> 'wikiUrl' AS wiki_url,
    doc ->> 'createdAt' AS created_at, doc ->> 'updatedAt' AS updated_at,
    json_extract(doc, '$.documents[*]') AS docs, json_extract(doc, '$.simulations[*]') AS sims
FROM (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc
    FROM exercise_metadata
)"""

_SIMULATION_PATHS = f"""
SELECT DISTINCT exercise_id, rtrim(sim ->> 'path', '/') AS simulation_path
FROM (SELECT exercise_id, unnest(sims) AS sim FROM ({_METADATA})) WHERE simulation_path <> ''"""

_REQUESTS = """
SELECT DISTINCT *,
    strftime(requested_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS requested_text,
    coalesce(description[:6], '') AS short,
    CASE WHEN origin NOT IN ('', 'CA-SUL', 'CA-LESTE')
         THEN 'Invalid origin. Use CA-SUL or CA-LESTE'
         WHEN simulation_type NOT IN ('', 'viva', 'virtual', 'construtiva')
         THEN 'Invalid simulation type. Use viva, virtual, or construtiva'
         WHEN request_kind = 'create' AND NOT regexp_full_match(short, '[A-Za-z0-9]*')
         THEN 'Invalid short description. Use only letters and numbers' END AS "error",
    CASE WHEN "error" IS NOT NULL THEN NULL WHEN request_kind = 'update' THEN target_id
         ELSE concat_ws('-', coalesce(origin, 'undefined'), coalesce(simulation_type, 'undefined'),
                        short, requested_text[:10]) END AS subject
FROM catalog_requests"""

_LATEST_MANIFEST_ENTRIES = """
SELECT *, count(*) OVER (PARTITION BY list_name, entry_id) AS repeats FROM manifest_entries
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY list_name, entry_id)"""

EXERCISE_METADATA = f"""
SELECT * EXCLUDE (docs, sims), len(docs)::INTEGER AS documents, len(sims)::INTEGER AS simulations,
    CASE WHEN readable THEN coalesce(list_sum([(d ->> 'size')::BIGINT FOR d IN docs]), 0)::BIGINT
    END AS document_bytes
FROM ({_METADATA})"""

READY_EXERCISES = f"""
SELECT entry_no, exercise_id, len(docs)::INTEGER AS documents, len(sims)::INTEGER AS simulations,
    entry_no = max(entry_no) OVER () AS is_selected, count(*) OVER () AS ready_total
FROM manifest_entries JOIN ({_METADATA}) ON exercise_id = entry_id
WHERE list_name = 'created' AND len(docs) > 0 AND len(sims) > 0"""

MANIFEST_AFTER_PROCESSING = f"""
WITH ready AS ({READY_EXERCISES}), entries AS (
    SELECT list_name, 0 AS moved, entry_no, entry_id, entry_data, entry_data.processed_at AS stamp
    FROM manifest_entries ANTI JOIN ready USING (entry_no)
    WHERE list_name IN ('created', 'processed')
    UNION ALL
    SELECT 'processed', 1, entry_no, entry_id, entry_data, '2026-03-16T00:00:00'
    FROM ({_LATEST_MANIFEST_ENTRIES}) SEMI JOIN ready USING (entry_no)
)
SELECT list_name,
    row_number() OVER (PARTITION BY list_name ORDER BY moved, entry_no) AS list_position,
    entry_id AS exercise_id, entry_data.origin AS origin, entry_data.path AS path,
    entry_data.created_at AS created_at, stamp AS processed_at
FROM entries"""

EXERCISE_LISTING = f"""
WITH bronze AS ({FILE_INVENTORY}), listed AS (
    SELECT entry_no, entry_id AS exercise_id,
        CASE WHEN bool_or(list_name = 'processed') OVER (PARTITION BY entry_id) THEN 'processado'
             WHEN NOT readable THEN 'erro' ELSE 'criado' END AS status,
        if(readable, coalesce(nullif(name, ''), 'Sem nome'), 'Exercício ' || entry_id) AS name,
        CASE WHEN readable THEN coalesce(nullif(description, ''), 'Sem descrição')
             WHEN NOT readable THEN 'Erro ao carregar metadados'
             ELSE 'Metadados não disponíveis' END AS description,
        if(readable, origin, coalesce(nullif(entry_data.origin, ''), 'Desconhecida')) AS origin,
        if(readable, created_at, entry_data.created_at) AS created_at,
        (SELECT count(*) FROM bronze
         WHERE readable AND starts_with(object_key, 'exercises/' || entry_id || '/documents/'))
            AS document_count,
        (SELECT count(DISTINCT nullif(split_part(object_key, '/', 4), '')) FROM bronze
         WHERE readable AND starts_with(object_key, 'exercises/' || entry_id || '/simulations/'))
            AS simulation_count,
        list_name
    FROM manifest_entries LEFT JOIN ({_METADATA}) m ON m.exercise_id = entry_id
    WHERE list_name IN ('created', 'processed')
)
SELECT * EXCLUDE (list_name),
    row_number() OVER (ORDER BY created_at DESC NULLS LAST, list_name, entry_no) AS list_rank,
    count(*) OVER () AS total
FROM listed"""

SIMULATION_KINDS = f"""
SELECT exercise_id, simulation_path,
    count(*) FILTER (is_loadable AND file_kind = 'DIS') AS dis_files,
    count(*) FILTER (is_loadable AND file_kind = 'PROTO') AS protobuf_files,
    count(*) FILTER (size_bytes > 104857600) AS oversized_files,
    CASE WHEN dis_files > 0 THEN 'DIS' WHEN protobuf_files > 0 THEN 'PROTO' ELSE 'NONE' END
        AS dataset_kind,
    coalesce(sum(size_bytes) FILTER (is_loadable AND file_kind = 'DIS'),
             sum(size_bytes) FILTER (is_loadable AND file_kind = 'PROTO'), 0)::BIGINT
        AS bytes_to_load
FROM ({_SIMULATION_PATHS})
LEFT JOIN ({FILE_INVENTORY}) ON starts_with(object_key, simulation_path || '/') GROUP BY 1, 2"""

CATALOG_FINDINGS = f"""
WITH m AS ({_METADATA}), bronze AS ({FILE_INVENTORY}), listed AS (
    SELECT entry_id AS exercise_id FROM manifest_entries WHERE list_name IN ('created', 'processed')
), paths AS (
    SELECT exercise_id, unnest(docs) ->> 'path' AS object_key FROM m
)
SELECT exercise_id, 'missing_metadata' AS finding, exercise_id AS item
FROM listed ANTI JOIN m USING (exercise_id)
UNION SELECT exercise_id, 'unreadable_metadata', exercise_id FROM m WHERE NOT readable
UNION SELECT exercise_id, 'unlisted_exercise', exercise_id
FROM m ANTI JOIN listed USING (exercise_id)
UNION SELECT exercise_id, 'missing_document', object_key
FROM paths ANTI JOIN bronze USING (object_key) WHERE object_key <> ''
UNION SELECT exercise_id, 'orphan_document', object_key
FROM m JOIN bronze
    ON readable AND starts_with(object_key, 'exercises/' || exercise_id || '/documents/')
ANTI JOIN paths USING (exercise_id, object_key)
UNION SELECT exercise_id, 'empty_simulation', simulation_path
FROM ({_SIMULATION_PATHS}) ANTI JOIN bronze ON starts_with(object_key, simulation_path || '/')"""

VALIDATED_FORMS = f"""
SELECT request_id, request_kind, "error", subject AS exercise_id
FROM ({_REQUESTS}) WHERE request_kind IN ('create', 'update')"""

CREATED_LIST = f"""
WITH winners AS (
    SELECT * FROM ({_REQUESTS}) WHERE request_kind = 'create' AND subject IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY subject ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT coalesce(subject, entry_id) AS exercise_id,
    CASE WHEN subject IS NULL THEN 'kept' WHEN entry_id IS NULL THEN 'inserted' ELSE 'replaced' END
        AS change,
    request_id, name, if(subject IS NULL, entry_data.origin, origin) AS origin,
    coalesce('exercises/' || subject, entry_data.path) AS path,
    coalesce(requested_text, entry_data.created_at) AS created_at
FROM winners
FULL JOIN (SELECT * FROM ({_LATEST_MANIFEST_ENTRIES}) WHERE list_name = 'created') ON entry_id = subject"""

_PATCHED_FIELDS = ", ".join(
    f"coalesce(last(r.{name} ORDER BY requested_at, request_id) FILTER (r.{name} <> ''),"
    f" max(m.{name})) AS {name}"
    for name in _FORM_FIELDS
)

UPDATED_EXERCISES = f"""
SELECT exercise_id, {_PATCHED_FIELDS}, coalesce(max(requested_text), max(updated_at)) AS updated_at,
    count(request_id) AS updates_applied
FROM ({_METADATA}) m LEFT JOIN ({_REQUESTS}) r ON request_kind = 'update' AND subject = exercise_id
WHERE readable GROUP BY exercise_id"""

DOCUMENT_LISTS = f"""
WITH m AS (SELECT exercise_id, docs FROM ({_METADATA}) WHERE readable)
SELECT exercise_id, place::INTEGER AS document_no, d ->> 'id' AS document_id, d ->> 'name' AS name,
    d ->> 'description' AS description, d ->> 'path' AS path, (d ->> 'size')::BIGINT AS size_bytes,
    d ->> 'mimetype' AS mimetype, d ->> 'uploadedAt' AS uploaded_at, NULL::BIGINT AS request_id
FROM (SELECT exercise_id, unnest(docs) AS d, generate_subscripts(docs, 1) AS place FROM m)
UNION ALL
SELECT exercise_id, (len(docs) + row_number() OVER (
        PARTITION BY exercise_id ORDER BY requested_at, request_id))::INTEGER,
    (epoch_us(requested_at) // 1000)::VARCHAR, upload.file_name, coalesce(description, ''),
    'exercises/' || exercise_id || '/documents/' || upload.file_name, upload.size_bytes,
    upload.mimetype, requested_text, request_id
FROM ({_REQUESTS}) JOIN m ON exercise_id = target_id
WHERE request_kind = 'upload' AND upload.file_name <> ''"""

DELETED_EXERCISES = f"""
WITH targets AS (
    SELECT target_id, count(DISTINCT request_id) AS requests FROM catalog_requests
    WHERE request_kind = 'delete' AND target_id IS NOT NULL GROUP BY 1
)
SELECT target_id AS exercise_id, requests, count(object_key) AS objects_removed,
    coalesce(sum(size_bytes), 0)::BIGINT AS bytes_removed,
    target_id IN (SELECT m.exercise_id FROM exercise_metadata m) AS metadata_removed,
    (SELECT count(*) FROM manifest_entries WHERE entry_id = target_id AND list_name = 'created')
        AS created_removed,
    (SELECT count(*) FROM manifest_entries WHERE entry_id = target_id AND list_name = 'processed')
        AS processed_removed
FROM targets
LEFT JOIN ({FILE_INVENTORY}) ON starts_with(object_key, 'exercises/' || target_id || '/')
GROUP BY target_id, requests"""

STAGING_FOLDERS = f"""
WITH filled AS (
    SELECT owner, count(*) AS n, sum(size_bytes)::BIGINT AS bytes FROM ({FILE_INVENTORY})
    WHERE area = 'staging' AND owner IS NOT NULL GROUP BY 1
)
SELECT coalesce(owner, entry_id) AS folder, coalesce(repeats, 0) AS entries,
    entry_data.origin AS origin, entry_data.created_at AS created_at, coalesce(n, 0) AS objects,
    coalesce(bytes, 0) AS total_bytes
FROM filled
FULL JOIN (SELECT * FROM ({_LATEST_MANIFEST_ENTRIES}) WHERE list_name = 'staging') ON entry_id = owner"""

REMAINING_STAGING_FOLDERS = f"""
SELECT * FROM ({STAGING_FOLDERS})
ANTI JOIN catalog_requests ON request_kind = 'delete_staging' AND target_id = folder"""
