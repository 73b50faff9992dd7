"""DuckDB reference queries that the tests compare against the monitoring jobs' output."""

_AS_OF = "TIMESTAMPTZ '2026-03-16 00:00:00+00'"
_NUMBER_PATTERN = r"'\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'"
_COMPONENTS = "('nginx', 'airflow', 'minio', 'spark', 'dremio')"
_METRIC_KEY = "experiment_id, component, collection_timestamp, metric_name"
_UNIT = """CASE
    WHEN contains(metric_name, 'cpu') AND contains(metric_name, 'usage') THEN '%'
    WHEN contains(metric_name, 'memory') AND contains(metric_name, 'usage') THEN 'GB'
    WHEN contains(metric_name, 'speed') THEN 'MB/s'
    WHEN contains(metric_name, 'proexec_time') AND component = 'airflow' THEN 'min'
    WHEN contains(metric_name, 'time') THEN 's'
    WHEN contains(metric_name, 'success') OR contains(metric_name, 'rate') THEN '%'
    WHEN contains(metric_name, 'storage') THEN 'GB' ELSE '' END"""

LOG_LINES = r"""
WITH trimmed AS (
    SELECT *, regexp_replace(log_line, '^\s+|\s+$', '', 'g') AS line FROM access_log
), shaped AS (
    SELECT *,
        CASE WHEN line LIKE '{%}' AND json_valid(line) THEN line END AS doc,
        CASE WHEN doc IS NOT NULL THEN 'json' WHEN line LIKE '{%}' THEN 'malformed'
             WHEN line <> '' THEN 'common' END AS line_format
    FROM trimmed
)
SELECT *,
    TRY_CAST(CASE WHEN doc IS NULL THEN regexp_extract(line, '" (\d{3}) ', 1)
        WHEN json_type(doc, '$.status') LIKE '%BIGINT' THEN doc ->> 'status' END AS INTEGER
    ) AS status,
    TRY_CAST(CASE WHEN line_format = 'common' THEN regexp_extract(line, '\d+\.\d+$')
        WHEN json_type(doc, '$.response_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN doc ->> 'response_time' END AS DOUBLE
    ) AS seconds,
    CASE WHEN seconds > 0 AND seconds < 60 THEN seconds END AS valid_time,
    CASE WHEN status BETWEEN 200 AND 399 THEN 1 END AS success
FROM shaped"""

PARSED_ACCESS_LOG = rf"""
SELECT line_id, experiment_id, line_format, status, seconds AS response_time,
    CASE WHEN regexp_matches(doc ->> 'timestamp', ':\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)$')
         THEN TRY_CAST(doc ->> 'timestamp' AS TIMESTAMPTZ) END AS logged_at,
    doc ->> 'remote_addr' AS remote_addr, doc ->> 'method' AS method, doc ->> 'uri' AS uri,
    doc ->> 'service' AS service,
    CASE WHEN json_type(doc, '$.bytes_sent') LIKE '%BIGINT'
         THEN TRY_CAST(doc ->> 'bytes_sent' AS BIGINT) END AS bytes_sent
FROM ({LOG_LINES}) WHERE line <> ''"""

ACCESS_METRICS = f"""
SELECT experiment_id, count(line_format) AS requests, count(success) AS successes,
    coalesce(100 * successes / nullif(requests, 0), 0) AS response_success,
    count(valid_time) AS timed_requests, coalesce(avg(valid_time), 0) AS response_time,
    min(valid_time) AS min_time, max(valid_time) AS max_time
FROM ({LOG_LINES}) GROUP BY experiment_id"""

RECENT_ACCESS_METRICS = f"""
SELECT experiment_id, min(line_id) AS first_line_id, count(line_format) AS requests,
    coalesce(100 * count(success) / nullif(requests, 0), 0) AS response_success,
    coalesce(avg(valid_time), 0) AS response_time,
    coalesce(list(valid_time ORDER BY line_id) FILTER (valid_time IS NOT NULL), [])[:5]
        AS first_times
FROM (
    SELECT * FROM ({LOG_LINES})
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY line_id DESC) <= 1000
) GROUP BY experiment_id"""

_RUNS = """
SELECT *, (epoch_us(end_date) - epoch_us(start_date)) / 60e6 AS elapsed,
    CASE WHEN state = 'success' AND elapsed > 0 AND elapsed < 1440 THEN elapsed END AS duration
FROM dag_runs"""

DAILY_RUN_METRICS = f"""
WITH reports AS (
    SELECT experiment_id,
        unnest(generate_series({_AS_OF} - INTERVAL 312 HOUR, {_AS_OF}, INTERVAL 24 HOUR)) AS as_of
    FROM (SELECT DISTINCT experiment_id FROM dag_runs)
)
SELECT reports.experiment_id, as_of, count(run_id) AS runs,
    count(*) FILTER (state = 'success') AS successful_runs,
    coalesce(100 * successful_runs / nullif(count(run_id), 0), 0) AS proexec_success,
    coalesce(avg(duration), 0) AS proexec_time
FROM reports LEFT JOIN ({_RUNS}) r ON r.experiment_id = reports.experiment_id
    AND start_date >= as_of - INTERVAL 168 HOUR AND start_date < as_of
GROUP BY reports.experiment_id, as_of"""

_RANKED_RUNS = f"""
SELECT experiment_id,
    row_number() OVER (PARTITION BY experiment_id ORDER BY start_date DESC, run_id DESC)::INTEGER
        AS run_rank,
    run_id, dag_id, state, start_date, duration AS duration_minutes
FROM ({_RUNS}) WHERE start_date >= {_AS_OF} - INTERVAL 168 HOUR"""

LATEST_RUNS = f"{_RANKED_RUNS} QUALIFY run_rank <= 100"

RECENT_RUN_METRICS = f"""
SELECT experiment_id, count(*) AS runs, count(*) FILTER (state = 'success') AS successful_runs,
    100 * successful_runs / count(*) AS proexec_success,
    coalesce(avg(duration_minutes), 0) AS proexec_time
FROM ({_RANKED_RUNS} AND start_date < {_AS_OF} QUALIFY run_rank <= 100) GROUP BY experiment_id"""

_POLLS = """
SELECT *, CASE WHEN json_valid(body) THEN body END AS doc,
    epoch_us(polled_at) / 1000 - 604800000 AS since_ms
FROM service_polls"""


def _epoch_ms_sql(expr: str) -> str:
    return (
        f"coalesce(TRY_CAST({expr} AS DOUBLE),"
        f" epoch_ms(try_strptime({expr}, '%Y-%m-%dT%H:%M:%S.%gGMT')))"
    )


APPLICATION_METRICS = f"""
WITH polls AS (SELECT * FROM ({_POLLS}) WHERE endpoint = 'applications'),
recent AS (
    SELECT poll_id, (tries -> '$[#-1].completed') = 'true' AS done,
        ({_epoch_ms_sql("tries ->> '$[#-1].endTime'")}
         - {_epoch_ms_sql("tries ->> '$[#-1].startTime'")}) / 1000 AS took
    FROM (SELECT *, unnest(json_extract(doc, '$[*].attempts')) AS tries FROM polls)
    WHERE {_epoch_ms_sql("tries ->> '$[0].startTime'")} >= since_ms
)
SELECT polls.poll_id, experiment_id, count(recent.poll_id) AS applications,
    count(*) FILTER (done) AS completed,
    coalesce(100 * completed / nullif(applications, 0), 0) AS proexecjob_success,
    coalesce(avg(took) FILTER (done AND took BETWEEN 1 AND 7200), 0) AS proexec_job_time
FROM polls LEFT JOIN recent ON recent.poll_id = polls.poll_id GROUP BY 1, 2"""

QUERY_JOB_METRICS = f"""
WITH polls AS (SELECT * FROM ({_POLLS}) WHERE endpoint = 'jobs'),
recent AS (
    SELECT poll_id, upper(job ->> 'jobState') AS state,
        TRY_CAST(job ->> 'startTime' AS DOUBLE) AS began,
        TRY_CAST(job ->> 'endTime' AS DOUBLE) - began AS ms
    FROM (SELECT *, unnest(json_extract(doc, '$.jobs[*]')) AS job FROM polls)
    WHERE began >= since_ms
)
SELECT polls.poll_id, experiment_id, count(recent.poll_id) AS jobs,
    count(*) FILTER (state = 'COMPLETED') AS completed,
    count(*) FILTER (state IN ('FAILED', 'CANCELLED')) AS failed,
    coalesce(100 * completed / nullif(jobs, 0), 0) AS query_success,
    coalesce(avg(ms / 1000) FILTER (state = 'COMPLETED' AND ms BETWEEN 100 AND 600000), 0)
        AS query_time
FROM polls LEFT JOIN recent ON recent.poll_id = polls.poll_id GROUP BY 1, 2"""

CLUSTER_CAPACITY = f"""
SELECT poll_id, experiment_id, coalesce(TRY_CAST(doc ->> '$.cores' AS INTEGER), 0) AS cores,
    coalesce(json_array_length(doc, '$.workers'), 0)::INTEGER AS workers,
    coalesce(len([s FOR s IN json_extract_string(doc, '$.workers[*].state') IF s = 'ALIVE']), 0)
        ::INTEGER AS alive_workers,
    greatest(cores, 0)::DOUBLE * alive_workers * 50 AS read_speed, read_speed / 2 AS write_speed
FROM ({_POLLS}) WHERE endpoint = 'cluster'"""

CONTAINER_METRICS = f"""
WITH polls AS (
    SELECT poll_id, string_split(body, chr(10)) AS texts FROM service_polls
    WHERE endpoint = 'containers'
), numbered AS (
    SELECT poll_id, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no FROM polls
), usages AS (
    SELECT poll_id, line_no, CASE WHEN json_valid(line) THEN line END AS doc,
        coalesce(nullif(replace(doc ->> '$.CPUPerc', '%', ''), ''), '0') AS cpu_text,
        CASE WHEN regexp_full_match(cpu_text, {_NUMBER_PATTERN}) THEN TRY_CAST(cpu_text AS DOUBLE) END
            AS cpu,
        split_part(doc ->> '$.MemUsage', ' / ', 1) AS used,
        TRY_CAST(regexp_replace(used, '[^0-9.]', '', 'g') AS DOUBLE) AS amount,
        CASE WHEN regexp_matches(used, 'GiB|GB') THEN amount
             WHEN regexp_matches(used, 'MiB|MB') THEN amount / 1024
             WHEN regexp_matches(used, 'KiB|KB') THEN amount / 1048576 ELSE 0 END AS memory
    FROM numbered
), wanted AS (
    SELECT poll_id, unnest(list_value{_COMPONENTS}) AS component FROM polls
)
SELECT wanted.poll_id, component, min(line_no)::INTEGER AS line_no,
    coalesce(arg_min(cpu, line_no), 0) AS cpu_usage,
    coalesce(arg_min(memory, line_no), 0) AS memory_usage
FROM wanted LEFT JOIN usages ON usages.poll_id = wanted.poll_id AND cpu + memory IS NOT NULL
    AND (contains(lower(doc ->> '$.Container'), component)
         OR contains(lower(doc ->> '$.Name'), component))
GROUP BY 1, 2"""

_CLASSIFIED_OBJECTS = """
SELECT * EXCLUDE (content),
    CASE WHEN regexp_matches(lower(bucket_name), 'bronze|raw|landing') THEN 'bronze'
         WHEN regexp_matches(lower(bucket_name), 'warehouse|processed|curated') THEN 'warehouse'
    END AS storage_class
FROM lake_objects"""

HOURLY_STORAGE = f"""
SELECT as_of,
    coalesce(sum(size_bytes) FILTER (storage_class = 'bronze'), 0) / 1073741824
        AS bronze_storage_used,
    coalesce(sum(size_bytes) FILTER (storage_class = 'warehouse'), 0) / 1073741824
        AS warehouse_storage_used,
    least(150 * (bronze_storage_used + warehouse_storage_used), 2000) * CASE
        WHEN epoch(as_of) / 3600 % 24 >= 19 THEN 1
        WHEN epoch(as_of) / 3600 % 24 >= 8 THEN 1.5 ELSE 0.3 END AS read_speed,
    read_speed / 2 AS write_speed
FROM generate_series({_AS_OF} - INTERVAL 335 HOUR, {_AS_OF}, INTERVAL 1 HOUR) AS reports(as_of)
LEFT JOIN ({_CLASSIFIED_OBJECTS}) ON modified_at <= as_of GROUP BY as_of"""

STORAGE_SAMPLE_ESTIMATE = f"""
SELECT bucket_name, storage_class, least(count(*), 50)::INTEGER AS listed_objects,
    least(count(*), 10)::INTEGER AS sampled_objects,
    list_avg(list(size_bytes ORDER BY object_key)[:10]) * listed_objects / 1073741824
        AS estimated_gb,
    count(*) AS objects, sum(size_bytes) / 1073741824 AS exact_gb
FROM ({_CLASSIFIED_OBJECTS}) WHERE storage_class IS NOT NULL GROUP BY 1, 2"""

_READINGS = f"""
WITH listed AS (
    SELECT report_id, experiment_id, lower(component) AS component, collected_at, reported_at,
        generate_subscripts(readings, 1) AS place, unnest(readings) AS reading
    FROM (SELECT DISTINCT * FROM metric_reports)
), cleaned AS (
    SELECT *, reading.metric_name AS metric_name,
        replace(replace(replace(replace(reading.raw_value, '%', ''), 'GB', ''), 'MB/s', ''),
                's', '') AS digits
    FROM listed
)
SELECT report_id, place::INTEGER AS reading_no, experiment_id, component,
    date_trunc('millisecond', collected_at) AS collection_timestamp, metric_name,
    TRY_CAST(digits AS DECIMAL(15, 6)) AS metric_value, {_UNIT} AS unit, reported_at
FROM cleaned
WHERE metric_name IS NOT NULL AND regexp_full_match(digits, {_NUMBER_PATTERN})
    AND metric_value IS NOT NULL"""

NUMERIC_READINGS = f"SELECT * EXCLUDE (reported_at) FROM ({_READINGS})"

MERGED_METRICS = f"""
WITH incoming AS (
    SELECT * FROM ({_READINGS}) QUALIFY row_number() OVER (
        PARTITION BY {_METRIC_KEY} ORDER BY reported_at DESC, report_id DESC, reading_no DESC) = 1
)
SELECT {_METRIC_KEY}, coalesce(incoming.metric_value, kept.metric_value) AS metric_value,
    coalesce(incoming.unit, kept.unit) AS unit,
    coalesce(reported_at, kept.created_at) AS created_at, id AS stored_id
FROM metrics_collection kept FULL JOIN incoming USING ({_METRIC_KEY})"""

METRIC_KEY_CONFLICTS = f"""
SELECT {_METRIC_KEY}, count(id) AS stored_rows, count(report_id) AS incoming_rows,
    count(DISTINCT metric_value) AS distinct_values,
    min(metric_value) AS min_value, max(metric_value) AS max_value
FROM (SELECT * FROM metrics_collection UNION ALL BY NAME SELECT * FROM ({_READINGS}))
GROUP BY {_METRIC_KEY} HAVING count(*) > 1"""

METRICS_WITHOUT_PROBES = (
    "SELECT * FROM metrics_collection WHERE experiment_id <> 'test_experiment'"
)

METRIC_TABLE_PROFILE = " UNION ALL ".join(
    f"SELECT {ordinal} AS ordinal, '{name}' AS column_name, '{data_type}' AS data_type,"
    f" count(*) AS row_count, count(*) - count({name}) AS null_count,"
    f" count(DISTINCT {name}) AS distinct_count FROM metrics_collection"
    for ordinal, name, data_type in (
        (1, "id", "bigint"),
        (2, "experiment_id", "string"),
        (3, "component", "string"),
        (4, "collection_timestamp", "timestamp"),
        (5, "metric_name", "string"),
        (6, "metric_value", "decimal(15,6)"),
        (7, "unit", "string"),
        (8, "created_at", "timestamp"),
    )
)

METRIC_DAILY_TRENDS = """
SELECT *, ("last_value" - lag("last_value") OVER (
    PARTITION BY experiment_id, component, metric_name ORDER BY metric_day)
)::DECIMAL(16, 6) AS last_change
FROM (
    SELECT experiment_id, component, metric_name,
        (collection_timestamp AT TIME ZONE 'UTC')::DATE AS metric_day, count(*) AS samples,
        min(metric_value) AS min_value, max(metric_value) AS max_value,
        avg(metric_value) AS mean_value, arg_max(metric_value, collection_timestamp) AS "last_value"
    FROM metrics_collection WHERE metric_value IS NOT NULL GROUP BY 1, 2, 3, 4
)"""

_IS_SUCCESS_RATE = """component || '/' || metric_name IN ('nginx/response_success',
    'airflow/proexec_success', 'spark/proexecjob_success', 'dremio/query_success')"""
_IS_STORAGE = """component = 'minio'
    AND metric_name IN ('bronze_storage_used', 'warehouse_storage_used')"""

SYSTEM_HEALTH = f"""
WITH latest AS (
    SELECT experiment_id, cycle_at, report_id FROM metric_reports
    WHERE lower(component) IN {_COMPONENTS}
    QUALIFY row_number() OVER (PARTITION BY experiment_id, cycle_at, lower(component)
                               ORDER BY reported_at DESC, report_id DESC) = 1
), last_readings AS (
    SELECT report_id, component, metric_name, arg_max(metric_value, reading_no) AS amount
    FROM ({_READINGS}) GROUP BY ALL
), sums AS (
    SELECT experiment_id, cycle_at,
        coalesce(sum(amount) FILTER (metric_name = 'cpu_usage'), 0) AS cpu,
        coalesce(sum(amount) FILTER (metric_name = 'memory_usage'), 0) AS memory,
        coalesce(sum(amount) FILTER ({_IS_STORAGE}), 0) AS used,
        coalesce(sum(amount) FILTER ({_IS_SUCCESS_RATE}), 0) AS success,
        greatest(count(amount) FILTER ({_IS_SUCCESS_RATE}), 1) AS rates,
        count(DISTINCT report_id)::INTEGER AS active_components
    FROM latest LEFT JOIN last_readings USING (report_id) GROUP BY 1, 2
)
SELECT experiment_id, cycle_at, cpu::DOUBLE AS cpu_total, memory::DOUBLE AS memory_total,
    used::DOUBLE AS storage_total, success::DOUBLE / rates AS avg_success_rate, active_components,
    CASE WHEN cpu > 80 THEN 'CPU CRÍTICO' WHEN memory > 15 THEN 'MEMÓRIA ALTA'
         WHEN success < 70 * rates THEN 'PERFORMANCE BAIXA'
         WHEN active_components < 4 THEN 'COMPONENTES OFFLINE' ELSE 'SAUDÁVEL' END AS health_status
FROM sums"""


def _metric_rows_sql(source: str, component: str, *metrics: str) -> str:
    return " UNION ALL ".join(
        f"SELECT experiment_id, {component} AS component, '{name}' AS metric_name,"
        f" coalesce({name}, 0)::DOUBLE AS metric_value FROM {source}"
        for name in metrics
    )


def _latest_poll_sql(metrics_sql: str) -> str:
    latest_sql = f"(SELECT * FROM ({metrics_sql}) SEMI JOIN last_polls USING (poll_id))"
    return f"SELECT * FROM experiments LEFT JOIN {latest_sql} USING (experiment_id)"


PLATFORM_METRICS = f"""
WITH experiments AS (
    SELECT experiment_id FROM access_log UNION SELECT experiment_id FROM dag_runs
    UNION SELECT experiment_id FROM service_polls
), last_polls AS (
    SELECT poll_id, experiment_id FROM service_polls WHERE polled_at <= {_AS_OF}
    QUALIFY row_number() OVER (
        PARTITION BY experiment_id, endpoint ORDER BY polled_at DESC, poll_id DESC) = 1
), proxy AS (
    SELECT * FROM experiments LEFT JOIN ({ACCESS_METRICS}) USING (experiment_id)
), scheduler AS (
    SELECT * FROM experiments
    LEFT JOIN (SELECT * FROM ({DAILY_RUN_METRICS}) WHERE as_of = {_AS_OF}) USING (experiment_id)
), object_store AS (
    SELECT * FROM experiments JOIN ({HOURLY_STORAGE}) ON as_of = {_AS_OF}
), capacity AS ({_latest_poll_sql(CLUSTER_CAPACITY)}),
apps AS ({_latest_poll_sql(APPLICATION_METRICS)}),
queries AS ({_latest_poll_sql(QUERY_JOB_METRICS)}),
containers AS (
    SELECT * FROM (SELECT *, unnest(list_value{_COMPONENTS}) AS component FROM experiments)
    LEFT JOIN (SELECT * FROM ({CONTAINER_METRICS}) JOIN last_polls USING (poll_id))
    USING (experiment_id, component)
), measured AS (
    {_metric_rows_sql("proxy", "'nginx'", "response_success", "response_time")} UNION ALL
    {_metric_rows_sql("scheduler", "'airflow'", "proexec_success", "proexec_time")} UNION ALL
    {_metric_rows_sql("object_store", "'minio'", "bronze_storage_used", "warehouse_storage_used")}
    UNION ALL {_metric_rows_sql("object_store", "'minio'", "read_speed", "write_speed")} UNION ALL
    {_metric_rows_sql("capacity", "'spark'", "read_speed", "write_speed")} UNION ALL
    {_metric_rows_sql("apps", "'spark'", "proexecjob_success", "proexec_job_time")} UNION ALL
    {_metric_rows_sql("queries", "'dremio'", "query_success", "query_time")} UNION ALL
    {_metric_rows_sql("containers", "component", "cpu_usage", "memory_usage")}
), totals AS (
    SELECT experiment_id, sum(metric_value) FILTER (metric_name = 'cpu_usage') AS cpu_total,
        sum(metric_value) FILTER (metric_name = 'memory_usage') AS memory_total,
        sum(metric_value) FILTER ({_IS_STORAGE}) AS storage_total,
        avg(metric_value) FILTER ({_IS_SUCCESS_RATE}) AS avg_success_rate, 5 AS active_components
    FROM measured GROUP BY 1
)
SELECT experiment_id, component, metric_name, {_AS_OF} AS collection_timestamp, metric_value,
    {_UNIT} AS unit
FROM (
    SELECT * FROM measured UNION ALL
    {_metric_rows_sql("totals", "'system_aggregate'", "cpu_total", "memory_total", "storage_total")}
    UNION ALL
    {_metric_rows_sql("totals", "'system_aggregate'", "avg_success_rate", "active_components")}
)"""

METRIC_LOOKUPS = """
SELECT 'experiment_component' AS lookup_name, * FROM metrics_collection
WHERE experiment_id = 'trial_main' AND component = 'spark'
UNION ALL SELECT 'period', * FROM metrics_collection
WHERE collection_timestamp >= '2026-03-12 00:00:00+00'
    AND collection_timestamp < '2026-03-13 00:00:00+00'
UNION ALL SELECT 'component_metric', * FROM metrics_collection
WHERE component = 'nginx' AND metric_name = 'response_time'
UNION ALL SELECT 'experiment_period', * FROM metrics_collection
WHERE experiment_id = 'trial_main' AND collection_timestamp >= '2026-03-05 00:00:00+00'
    AND collection_timestamp < '2026-03-12 00:00:00+00'"""
