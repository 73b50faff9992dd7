"""Input table schemas, keyed by table name."""

SCHEMAS = {
    "collector_events": """
        event_id bigint, collector_id bigint, port int, connection_id bigint, client_ip string,
        event_kind string, received_at timestamp, landed_at timestamp, payload binary,
        close_code int""",
    "upload_attempts": """
        upload_id bigint, collector_id bigint, started_at timestamp, finished_at timestamp,
        succeeded boolean""",
    "csv_logs": "file_path string, host string, content string",
    "lake_objects": """
        object_key string, bucket_name string, size_bytes bigint, modified_at timestamp,
        content binary""",
    "exercise_metadata": "exercise_id string, body string, modified_at timestamp",
    "manifest_entries": """
        entry_no bigint, list_name string, entry_id string,
        entry_data struct<origin:string, path:string, created_at:string, processed_at:string>""",
    "catalog_requests": """
        request_id bigint, requested_at timestamp, request_kind string, target_id string,
        name string, description string, simulation_type string, origin string,
        start_date string, end_date string, trained_force string, wiki_url string,
        upload struct<file_name:string, size_bytes:bigint, mimetype:string>,
        input_paths array<string>""",
    "recording_links": """
        request_id bigint, requested_at timestamp, target_id string, input_paths array<string>""",
    "access_log": "line_id bigint, experiment_id string, shipped_at timestamp, log_line string",
    "dag_runs": """
        run_id bigint, experiment_id string, dag_id string, state string,
        execution_date timestamp, start_date timestamp, end_date timestamp""",
    "service_polls": """
        poll_id bigint, experiment_id string, endpoint string, polled_at timestamp, body string""",
    "metric_reports": """
        report_id bigint, experiment_id string, cycle_at timestamp, component string,
        collected_at timestamp, reported_at timestamp,
        readings array<struct<metric_name:string, raw_value:string>>""",
    "metrics_collection": """
        id bigint, experiment_id string, component string, collection_timestamp timestamp,
        metric_name string, metric_value decimal(15,6), unit string, created_at timestamp""",
}

# Schemas of a manifest entry's data as a table column and as JSON. Cast to convert between them.
ENTRY_DATA_SCHEMA = (
    "struct<origin:string, path:string, created_at:string, processed_at:string>"
)
ENTRY_DATA_JSON_SCHEMA = (
    "struct<origin:string, path:string, createdAt:string, processedAt:string>"
)
