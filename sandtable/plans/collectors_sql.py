"""What the collector jobs return, stated plainly in DuckDB SQL. The tests compare the two."""

EVENTS = """
SELECT DISTINCT *,
    CASE WHEN event_kind = 'message' THEN coalesce(octet_length(payload), 0) END AS bytes
FROM collector_events"""

CONNECTIONS = f"""
WITH spans AS (
    SELECT collector_id, connection_id, min(received_at) AS began, max(received_at) AS ended,
        first(client_ip ORDER BY received_at, event_id) AS source,
        count(bytes) AS sent, coalesce(sum(bytes), 0) AS sent_bytes
    FROM ({EVENTS}) GROUP BY 1, 2
), gaps AS (
    SELECT *, coalesce(began > INTERVAL 10 SECOND + max(ended) OVER (
        PARTITION BY collector_id ORDER BY began, connection_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens_session
    FROM spans
)
SELECT *, count(*) FILTER (opens_session) OVER (
    PARTITION BY collector_id ORDER BY began, connection_id) AS session_no
FROM gaps"""

SESSIONS = f"""
SELECT collector_id, session_no, min(began) AS session_start, max(ended) AS session_end,
    (epoch_us(session_end) - epoch_us(session_start)) / 60e6 AS duration_minutes,
    list(source ORDER BY began, connection_id) AS sources, sum(sent)::BIGINT AS messages,
    sum(sent_bytes) / 1000 AS total_kb,
    (sum(sum(sent)) OVER (PARTITION BY collector_id ORDER BY session_no))::BIGINT
        AS messages_so_far
FROM ({CONNECTIONS}) GROUP BY 1, 2"""

DISCONNECT_COUNTS = f"""
SELECT event_id, collector_id, client_ip, date_trunc('millisecond', received_at) AS closed_at,
    row_number() OVER (PARTITION BY collector_id ORDER BY received_at, event_id)
        AS disconnect_count
FROM ({EVENTS}) WHERE event_kind = 'close'"""

MESSAGE_COUNTERS = f"""
SELECT event_id, collector_id, connection_id, count(bytes) OVER link AS packet_no,
    packet_no * 1e6 / nullif(epoch_us(received_at) - epoch_us(min(received_at) OVER link), 0)
        AS message_rate,
    count(bytes) OVER collector AS collector_messages,
    (sum(bytes) OVER collector)::BIGINT AS collector_bytes
FROM ({EVENTS})
WINDOW link AS (PARTITION BY collector_id, connection_id ORDER BY received_at, event_id),
    collector AS (PARTITION BY collector_id ORDER BY received_at, event_id)
QUALIFY event_kind = 'message'"""

UPLOAD_SUCCESS_RATES = """
SELECT upload_id, collector_id, row_number() OVER so_far AS attempt_no,
    (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS upload_seconds,
    100 * avg(succeeded::INTEGER) OVER so_far AS success_rate
FROM (SELECT DISTINCT * FROM upload_attempts WHERE succeeded IS NOT NULL)
WINDOW so_far AS (PARTITION BY collector_id ORDER BY started_at, upload_id)"""

# Every line split into fields, and a letter per field: integer, number, time or other text.
_CSV_LINES = r"""
SELECT file_path, host, file_name, line_no,
    [regexp_replace(f, '^\s+|\s+$', '', 'g') FOR f IN string_split(line, ',')] AS fields,
    array_to_string([CASE
        WHEN f = '' THEN '-'
        WHEN regexp_full_match(f, '[+-]?\d+') THEN 'i'
        WHEN regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(TRY_CAST(f AS DOUBLE)) THEN 'n'
        WHEN try_strptime(f, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL THEN 't'
        ELSE 'x' END FOR f IN fields], '') AS shape
FROM (
    SELECT file_path, host, string_split(file_path, '/')[-1] AS file_name,
        unnest(string_split(content, chr(10))) AS line,
        generate_subscripts(string_split(content, chr(10)), 1) AS line_no
    FROM csv_logs
)"""

COLLECTOR_METRICS = f"""
SELECT file_path, line_no, host, file_name[:-5] AS metric, fields[1]::TIMESTAMPTZ AS measured_at,
    CASE WHEN len(fields) = 3 THEN fields[2] END AS client_ip, fields[-1]::DOUBLE AS metric_value
FROM ({_CSV_LINES})
WHERE file_name = 'reestablishment_time.csv' AND regexp_full_match(shape, 't[^-][in]')
    OR file_name IN ('disconnect_count.csv', 'upload_time.csv', 'upload_success_rate.csv')
    AND regexp_full_match(shape, 't[in]')"""

SENDER_RUNS = rf"""
SELECT file_path, host, split_part(file_name, '-', 1) AS protocol,
    regexp_extract(file_name, '\d+')::BIGINT AS run_no, count(good) AS packets,
    coalesce(sum(good[4]), 0)::BIGINT AS total_bytes, avg(good[3]) AS mean_encoding_ms,
    stddev_samp(good[3]) AS stddev_encoding_ms, max(good[3]) AS max_encoding_ms,
    (max(good[2]) - min(good[2])) / 1000 AS duration_seconds, max(good[5]) AS peak_reported_rate,
    (packets - 1) / nullif(duration_seconds, 0) AS steady_rate
FROM (
    SELECT *, CASE WHEN regexp_full_match(shape, 'i[in][in]i[in]')
                   THEN TRY_CAST(fields AS DOUBLE[]) END AS good
    FROM ({_CSV_LINES}) WHERE regexp_full_match(file_name, '(dis|proto)-sender-metrics-\d+\.csv')
) GROUP BY file_path, host, file_name"""
