"""Batch DuckDB reference queries that the tests compare against final streaming job output."""

from sandtable.plans.collectors_sql import CONNECTIONS, EVENTS
from sandtable.plans.monitoring_sql import LOG_LINES

_SESSION_EVENTS = f"""
WITH placed AS (
    SELECT * FROM ({EVENTS}) JOIN ({CONNECTIONS}) USING (collector_id, connection_id)
), openings AS (
    SELECT DISTINCT ON (collector_id, session_no) collector_id, session_no,
        received_at AS session_start, client_ip AS origin, port AS first_port
    FROM placed ORDER BY received_at, event_id
)
SELECT * FROM placed JOIN openings USING (collector_id, session_no)"""

RECORDED_SESSIONS = f"""
SELECT collector_id, session_start, max(received_at) AS session_end, origin, first_port AS port,
    count(DISTINCT connection_id) AS connections, count(bytes) AS messages,
    coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
    'staging/' || replace(regexp_replace(origin, '::ffff:', ''), ':', '_')
        || strftime(session_start AT TIME ZONE 'UTC', '_%Y-%m-%d/%H-%M.%S') AS staging_path
FROM ({_SESSION_EVENTS}) GROUP BY collector_id, session_start, origin, first_port"""

RECORDED_SEGMENTS = f"""
SELECT collector_id, session_start,
    row_number() OVER (PARTITION BY collector_id, session_start ORDER BY window_start)::INTEGER
        AS segment_no,
    window_start,
    printf(if(first_port = 3001, 'session-pdus_%d.bin', 'session-proto_%d.pb'), segment_no)
        AS file_name,
    messages, size_bytes, sha256(unhex(digits)) AS sha256
FROM (
    SELECT collector_id, session_start, first_port,
        to_timestamp(floor(epoch(received_at) / 30) * 30) AS window_start, count(*) AS messages,
        sum(bytes)::BIGINT AS size_bytes,
        string_agg(hex(payload), '' ORDER BY received_at, event_id) AS digits
    FROM ({_SESSION_EVENTS}) WHERE bytes > 0 GROUP BY 1, 2, 3, 4
)"""

RECONNECT_TIMES = f"""
SELECT event_id, collector_id, client_ip, lag(received_at) OVER client AS closed_at,
    received_at AS reopened_at,
    (epoch_us(reopened_at) - epoch_us(closed_at)) / 1e6 AS reestablishment_seconds
FROM ({EVENTS}) WHERE event_kind IN ('open', 'close')
WINDOW client AS (PARTITION BY collector_id, client_ip ORDER BY received_at, event_id)
QUALIFY event_kind = 'open' AND lag(event_kind) OVER client = 'close'"""

MESSAGE_BURSTS = f"""
WITH punctual AS (
    SELECT *, received_at > INTERVAL 10 SECOND + lag(received_at) OVER (
        PARTITION BY collector_id ORDER BY received_at, event_id) AS after_silence
    FROM ({EVENTS}) WHERE event_kind = 'message' AND landed_at <= received_at + INTERVAL 60 SECOND
), numbered AS (
    SELECT *, sum(after_silence::INTEGER) OVER (
        PARTITION BY collector_id ORDER BY received_at, event_id ROWS UNBOUNDED PRECEDING) AS burst
    FROM punctual
)
SELECT collector_id, min(received_at) AS burst_start, max(received_at) AS burst_end,
    count(*) AS messages, sum(bytes)::BIGINT AS total_bytes
FROM numbered GROUP BY collector_id, coalesce(burst, 0)"""

ACCESS_WINDOWS = f"""
SELECT experiment_id, to_timestamp(floor(epoch(shipped_at) / 1200) * 1200) AS window_start,
    count(*) AS requests, 100 * count(success) / count(*) AS response_success,
    coalesce(avg(valid_time), 0) AS response_time
FROM ({LOG_LINES}) WHERE line <> '' GROUP BY 1, 2"""
