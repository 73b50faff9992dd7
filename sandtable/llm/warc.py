"""Derive metadata and plain-text WARC records from the responses in a web crawl."""

import codecs
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sandtable.llm.html_text import Page, parse_page
from sandtable.llm.warc_format import (
    CRLF,
    Record,
    digest_matches,
    inflate,
    read_records,
    format_sha1_digest,
    split_response,
    decode_chunked,
)

MAX_INFLATED_BYTES = 1 << 28

_SCHEMA = """
    path string, source_offset long, record_type string, record_id string, refers_to string,
    target_uri string, source_digest string, digests_match boolean, problem string,
    header string, block string"""
_BATCH_BYTES = 1 << 22
_ROW_BYTES = 1024
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_PRESCAN_BYTES = 1024


def derive_records(
    archives: DataFrame, max_inflated_bytes: int = MAX_INFLATED_BYTES
) -> DataFrame:
    """Derive records from plain or gzipped archives, given as ``path`` and ``content`` columns.

    Every response produces a ``metadata`` record whose JSON block holds all its WARC and HTTP
    headers, digests, title and links. An HTML or text response also produces a ``conversion``
    record with its full text, even if that is empty. Both reference the response, and the metadata
    record references the conversion. A full record is its ``header`` followed by its ``block``.

    Corrupt data produces an ``unreadable`` row with a ``problem``. Other record types and null or
    empty archives are skipped. ``digests_match`` is null if the response declares no digest.
    A payload that decompresses beyond ``max_inflated_bytes`` produces metadata with a ``problem``.
    Record ids depend only on the response, so duplicate rows and task retries produce identical
    records. As in a browser, an in-page charset is honoured only within the first 1,024 bytes.
    No other columns are read, there is no shuffle, and empty input produces no rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(_SCHEMA))

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in read_records(content.as_py() or b""):
                    for row in build_derived_rows(record, max_inflated_bytes):
                        rows.append(
                            {"path": path, "source_offset": record.offset, **row}
                        )
                        buffered_bytes += len(row.get("block", "")) + _ROW_BYTES
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = archives.select(
        F.col("path").cast("string"), F.col("content").cast("binary")
    )
    return files.mapInArrow(convert_batches, _SCHEMA)


def write_archives(derived: DataFrame, output_dir: str) -> None:
    """Write derived records to a new directory as gzipped WARC files, partitioned by type."""
    records = derived.where(F.col("header").isNotNull())
    lines = records.select("record_type", F.concat("header", "block").alias("record"))
    lines.write.partitionBy("record_type").text(
        output_dir, compression="gzip", lineSep=CRLF * 2
    )


def build_derived_rows(
    record: Record, max_inflated_bytes: int = MAX_INFLATED_BYTES
) -> list[dict]:
    """Build the ``derive_records`` output rows for a single WARC record."""
    warc_headers = record.headers
    source = {
        "refers_to": warc_headers.get("warc-record-id"),
        "target_uri": warc_headers.get("warc-target-uri"),
    }
    if record.problem:
        return [{**source, "record_type": "unreadable", "problem": record.problem}]
    if (warc_headers.get("warc-type") or "").lower() != "response":
        return []

    status, http_headers, body = split_response(record.block)
    payload = (
        decode_chunked(body)
        if "chunked" in (http_headers.get("transfer-encoding") or "").lower()
        else body
    )
    content_encoding = (http_headers.get("content-encoding") or "").lower()
    content, error = inflate(payload, content_encoding, max_inflated_bytes)
    media_type = (http_headers if status else warc_headers).get("content-type") or ""
    page = None if content is None else _parse_page(content, media_type.lower())
    digest_checks = {
        digest_matches(warc_headers.get("warc-block-digest"), record.block),
        digest_matches(warc_headers.get("warc-payload-digest"), payload, body),
    } - {None}
    source |= {
        "source_digest": warc_headers.get("warc-payload-digest")
        or format_sha1_digest(payload),
        "digests_match": all(digest_checks) if digest_checks else None,
        "problem": error,
    }

    metadata = {
        "warc_headers": warc_headers.fields,
        "http_status": status,
        "http_headers": http_headers.fields,
        "payload_length": len(payload),
        "payload_digest": source["source_digest"],
        "digests_match": source["digests_match"],
    }
    conversions, conversion_id = [], None
    if page:
        metadata |= {
            name: value for name, value in vars(page).items() if name != "text"
        }
        conversions.append(
            _build_record(
                "conversion", "text/plain; charset=utf-8", page.text, record, source
            )
        )
        conversion_id = conversions[0]["record_id"]
    block = json.dumps(metadata, ensure_ascii=False, separators=(",", ":"))
    return [
        _build_record(
            "metadata", "application/json", block, record, source, conversion_id
        ),
        *conversions,
    ]


def _parse_page(content: bytes, media_type: str) -> Page | None:
    """Parse an HTML or text payload. An untyped payload is HTML if it starts with a tag."""
    if "html" in media_type or (
        not media_type and content[:_PRESCAN_BYTES].lstrip()[:1] == b"<"
    ):
        return parse_page(
            _decode(content, media_type, content[:_PRESCAN_BYTES].decode("latin-1"))
        )
    return (
        Page(_decode(content, media_type)) if media_type.startswith("text/") else None
    )


def _decode(content: bytes, *declarations: str) -> str:
    """Decode using the byte order mark, then the first usable declared charset, then UTF-8."""
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    if not content.startswith(codecs.BOM_UTF8):
        for charset_match in filter(None, map(_CHARSET.search, declarations)):
            try:
                return content.decode(charset_match[1], "replace")
            except (LookupError, UnicodeError):
                continue
    return content.decode("utf-8-sig", "replace")


def _build_record(
    record_type: str,
    media_type: str,
    block: str,
    response: Record,
    source: dict,
    concurrent_to: str | None = None,
) -> dict:
    data = block.encode(errors="replace")
    date = response.headers.get("warc-date")
    record_key = f"{record_type} {source['refers_to']} {source['target_uri']} {date} {source['source_digest']}"
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date or _UNKNOWN_DATE,
        "WARC-Target-URI": source["target_uri"],
        "WARC-Refers-To": source["refers_to"],
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Block-Digest": format_sha1_digest(data),
        "Content-Type": media_type,
        "Content-Length": len(data),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = CRLF.join(["WARC/1.1", *lines, "", ""])
    return {
        **source,
        "record_type": record_type,
        "record_id": record_id,
        "header": header,
        "block": data,
    }
