"""Parse and summarize the proxy's access log, a mix of JSON and Common Log Format lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.functions import strict_json
from sandtable.functions.columns import ColumnOrName, fill_null, safe_percent
from sandtable.functions.text import full_match, strip
from sandtable.operators.hints import with_pushdown_barrier
from sandtable.operators.ordered import top_n_per_key

MAX_RESPONSE_SECONDS = 60
RECENT_LINES = 1000
FIRST_TIMES = 5

# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# The fields of the proxy's JSON lines, in the order it writes them.
_FIELD_TYPES = {
    "timestamp": "string",
    "remote_addr": "string",
    "method": "string",
    "uri": "string",
    "status": "int",
    "response_time": "double",
    "upstream_response_time": "string",
    "upstream_addr": "string",
    "bytes_sent": "bigint",
    "service": "string",
}
_PLAIN_VALUE_PATTERNS = {
    "string": r'"[ !#-\[\]-\uffff]*+"',
    "int": r"(?:0|[1-9]\d*+)",
    "bigint": r"(?:0|[1-9]\d*+)",
    "double": r"(?:0|[1-9]\d*+)(?:\.\d++)?",
}
_PLAIN_FIELDS_PATTERN = ",".join(
    f'"{name}":{_PLAIN_VALUE_PATTERNS[type_]}' for name, type_ in _FIELD_TYPES.items()
)
_PLAIN_LINE_PATTERN = rf"\s*+\{{{_PLAIN_FIELDS_PATTERN}\}}\s*+"
_STATUS_PATTERN = r'" (\d{3}) '
_TRAILING_SECONDS_PATTERN = r"(?<!\d)(\d++\.\d++)\z"
_TIME_WITH_OFFSET_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)"
)


def _extract_plain_fields(field_names: Sequence[str]) -> Column:
    """Extract a plain line's fields by position from ``pieces``, the line split on quotes."""
    field_exprs, quote_count = {}, 0
    for name, type_ in _FIELD_TYPES.items():
        if type_ == "string":
            quote_count += 4
            field_exprs[name] = f"pieces[{quote_count - 1}]"
        else:
            quote_count += 2
            field_exprs[name] = (
                f"try_cast(btrim(pieces[{quote_count}], ':,') AS {type_})"
            )
    return F.struct(*[F.expr(field_exprs[name]).alias(name) for name in field_names])


def _parse_lines(log_df: DataFrame, *extra_fields: str) -> DataFrame:
    """Add ``line_format`` (null for a blank line), ``status``, ``response_time`` and ``json``.

    Nearly all lines are *plain*: the expected fields in order, with no escapes. These take a fast
    path that validates them with one regex, at a third of the cost of the fallback JSON parser.
    """
    field_names = ("status", "response_time", *extra_fields)
    line = F.col("line")
    is_plain = F.isnotnull("pieces")
    is_json = F.isnotnull("json")
    parsed_json = strict_json.parse_object(
        line, ", ".join(f"{n}:{_FIELD_TYPES[n]}" for n in field_names)
    )
    tokens = F.when(
        full_match("log_line", _PLAIN_LINE_PATTERN), F.split("log_line", '"')
    )
    lines_df = log_df.withColumn("pieces", tokens).withColumn(
        "line", F.when(~is_plain, strip("log_line"))
    )
    lines_df = with_pushdown_barrier(
        lines_df,
        "json",
        F.when(is_plain, _extract_plain_fields(field_names)).otherwise(parsed_json),
    )

    looks_like_json = line.startswith("{") & line.endswith("}")
    line_format = (
        F.when(is_json, "json")
        .when(looks_like_json, "malformed")
        .when(line != "", "common")
    )
    status = F.regexp_extract(line, _STATUS_PATTERN, 1).try_cast("int")
    response_seconds = F.regexp_extract(line, _TRAILING_SECONDS_PATTERN, 1).try_cast(
        "double"
    )
    return lines_df.withColumns(
        {
            "line_format": line_format,
            "status": F.when(is_json, F.col("json.status")).otherwise(status),
            "response_time": F.when(is_json, F.col("json.response_time")).when(
                ~looks_like_json, response_seconds
            ),
        }
    )


def parse(log_df: DataFrame) -> DataFrame:
    """Parse each non-blank line into a typed row. Unparseable fields are null."""
    passthrough_fields = ("remote_addr", "method", "uri", "service", "bytes_sent")
    raw_timestamp = F.col("json.timestamp")
    return (
        _parse_lines(log_df, "timestamp", *passthrough_fields)
        .filter(F.isnotnull("line_format"))
        .select(
            "line_id",
            "experiment_id",
            "line_format",
            "status",
            "response_time",
            F.when(
                full_match(raw_timestamp, _TIME_WITH_OFFSET_PATTERN),
                raw_timestamp.try_cast("timestamp"),
            ).alias("logged_at"),
            *[f"json.{name}" for name in passthrough_fields],
        )
    )


def _valid_response_time() -> Column:
    seconds = F.col("response_time")
    return F.when((seconds > 0) & (seconds < MAX_RESPONSE_SECONDS), seconds)


def _health_aggregates() -> list[Column]:
    requests = F.count("line_format")
    successes = F.count_if(F.col("status").between(200, 399))
    return [
        requests.alias("requests"),
        successes.alias("successes"),
        safe_percent(successes, requests).alias("response_success"),
        F.count(_valid_response_time()).alias("timed_requests"),
        fill_null(F.avg(_valid_response_time()), 0.0).alias("response_time"),
    ]


def summarize(log_df: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Compute the success rate and trimmed response times per group. Also supports streaming.

    Every non-blank line counts as a request, so unparseable lines lower the success rate.
    """
    min_max_aggregates = [
        F.min(_valid_response_time()).alias("min_time"),
        F.max(_valid_response_time()).alias("max_time"),
    ]
    return (
        _parse_lines(log_df)
        .groupBy(*group_cols)
        .agg(*_health_aggregates(), *min_max_aggregates)
    )


def summarize_recent(log_df: DataFrame, max_lines: int = RECENT_LINES) -> DataFrame:
    """Compute health metrics over each experiment's most recent lines, parsing only those lines."""
    recent_df = top_n_per_key(
        log_df, ["experiment_id"], [F.desc("line_id")], max_lines, "age"
    )
    timed_request = F.when(
        _valid_response_time().isNotNull(), F.struct("line_id", "response_time")
    )
    first_times = F.slice(F.sort_array(F.collect_list(timed_request)), 1, FIRST_TIMES)[
        "response_time"
    ]
    return (
        _parse_lines(recent_df)
        .groupBy("experiment_id")
        .agg(
            F.min("line_id").alias("first_line_id"),
            *_health_aggregates(),
            first_times.alias("first_times"),
        )
        .drop("successes", "timed_requests")
    )


def compute_service_quantiles(log_df: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 response times per upstream service using mergeable sketches."""
    quantiles = F.percentile_approx(
        "response_time", [0.5, 0.95, 0.99], QUANTILE_ACCURACY
    )
    return (
        _parse_lines(log_df, "service")
        .select(fill_null("json.service", "").alias("service"), "json.response_time")
        .filter(_valid_response_time().isNotNull())
        .groupBy("service")
        .agg(F.count("*").alias("requests"), quantiles.alias("q"))
        .selectExpr("service", "requests", "q[0] AS p50", "q[1] AS p95", "q[2] AS p99")
    )
