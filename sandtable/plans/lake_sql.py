"""What the object store jobs return, stated plainly in DuckDB SQL. The tests compare the two."""

FILE_INVENTORY = """
SELECT object_key, parts[1] AS area, CASE WHEN len(parts) >= 3 THEN parts[2] END AS owner,
    parts[-1] AS file_name,
    CASE WHEN object_key ILIKE '%.bin' THEN 'DIS' WHEN object_key ILIKE '%.pb' THEN 'PROTO'
         WHEN object_key ILIKE '%.pdf' THEN 'PDF' ELSE 'OTHER' END AS file_kind,
    size_bytes, file_kind <> 'OTHER' AND size_bytes <= 104857600 AS is_loadable
FROM (SELECT *, string_split(object_key, '/') AS parts FROM lake_objects)
WHERE bucket_name = 'bronze'"""

BUCKETS_AFTER_RESET = """
SELECT bucket_name, count(*) AS objects_before, sum(size_bytes)::BIGINT AS bytes_before,
    if(bucket_name IN ('bronze', 'warehouse'), 0, objects_before) AS objects_after,
    if(bucket_name IN ('bronze', 'warehouse'), 0, bytes_before) AS bytes_after
FROM lake_objects GROUP BY bucket_name"""

SESSION_METADATA = r"""
SELECT regexp_replace(object_key, '/?[^/]*$', '') AS session_folder, doc IS NOT NULL AS readable,
    TRY_CAST(doc ->> 'sessionStart' AS TIMESTAMPTZ) AS session_start,
    TRY_CAST(doc ->> 'sessionEnd' AS TIMESTAMPTZ) AS session_end,
    (doc ->> 'port')::INTEGER AS port, (doc ->> 'connections')::BIGINT AS connections,
    (doc -> 'sources')::VARCHAR[] AS sources,
    coalesce(doc ->> 'pdus', doc ->> 'protoMsgs')::BIGINT AS declared_messages,
    CASE WHEN coalesce(doc ->> 'pduFiles', doc ->> 'protoFiles') IS NOT NULL THEN
        list_concat((doc -> 'pduFiles')::VARCHAR[], (doc -> 'protoFiles')::VARCHAR[]) END AS files
FROM (
    SELECT object_key, try(decode(content)) AS body,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc
    FROM lake_objects
    WHERE bucket_name = 'bronze' AND string_split(object_key, '/')[-1] = 'session-metadata.json'
)"""
