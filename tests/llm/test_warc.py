"""Tests for derived WARC records. All responses, including the corrupted ones, are synthetic."""

import base64
import gzip
import hashlib
import html
import io
import json
import random
from http.client import parse_headers

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sandtable.llm import warc
from sandtable.llm.html_text import parse_page
from sandtable.llm.warc_format import digest_matches, read_records
from tests.llm.corpora import corpus, random_text, with_clashing_columns
from tests.support.compare import assert_rows_equal, get_physical_plan, to_dicts

ARCHIVE_SCHEMA = "path string, content binary"
HTML_PAGE = """<html lang=pt><title>Olá &amp; adeus</title><script>var a = "</p>";</script>
<meta name="robots" content='none'><!-- <p>hidden --><h1>Um <b>dois</b></h1>
<p>1 < 2 <a title="a>b" href="/x?a=1&amp;b">três</a><br>fim"""


def make_response_record(
    record_id,
    body,
    http_headers="Content-Type: text/html",
    kind="response",
    digest=None,
):
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body
    header_lines = [
        "WARC/1.0",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:test:{record_id}>",
        "WARC-Date: 2026-03-08T05:00:00Z",
        f"WARC-Target-URI: http://example.org/{record_id}",
        *([f"WARC-Payload-Digest: {digest}"] if digest else []),
        f"content-length: {len(block)}",
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_response_yields_linked_records_that_round_trip(spark, tmp_path):
    body = HTML_PAGE.encode("latin-1")
    digest = "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
    http_headers = (
        "Content-Type: text/html;\r\n charset=ISO-8859-1\r\nVary: a\r\nVary: b"
    )
    members = [
        make_response_record(0, b"", kind="request"),
        make_response_record(1, body, http_headers, digest=digest),
    ]
    archives_df = corpus(
        spark, [("a", b"".join(map(gzip.compress, members)))], ARCHIVE_SCHEMA
    )

    derived_df = warc.derive_records(with_clashing_columns(archives_df))

    metadata, conversion = to_dicts(derived_df)
    assert conversion["block"] == "Um dois\n1 < 2 três\nfim"
    page_metadata = json.loads(metadata["block"])
    assert page_metadata["http_headers"][1:] == [["Vary", "a"], ["Vary", "b"]]
    assert ["WARC-Payload-Digest", digest] in page_metadata["warc_headers"]
    assert (page_metadata["title"], page_metadata["links"]) == (
        "Olá & adeus",
        ["/x?a=1&b"],
    )
    assert (page_metadata["language"], page_metadata["metas"]) == (
        "pt",
        [{"name": "robots", "content": "none"}],
    )
    assert (metadata["source_digest"], metadata["digests_match"]) == (digest, True)
    assert metadata["source_offset"] == len(members[0])

    warc.write_archives(derived_df, str(tmp_path / "out"))
    files = sorted(tmp_path.glob("out/*/*.gz"))
    text_record, metadata_record = [
        record for file in files for record in read_records(file.read_bytes())
    ]
    for record in (text_record, metadata_record):
        assert (
            record.problem is None
            and record.headers.get("warc-refers-to") == "<urn:test:1>"
        )
        assert digest_matches(record.headers.get("warc-block-digest"), record.block)
    assert metadata_record.headers.get("warc-concurrent-to") == text_record.headers.get(
        "warc-record-id"
    )
    assert text_record.block.decode() == conversion["block"]


def sha1_digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_reference_records(output_dir):
    """Yield the headers and block of each written record, using only the standard library."""
    stream = io.BytesIO(
        b"".join(gzip.decompress(f.read_bytes()) for f in output_dir.glob("*/*.gz"))
    )
    while version := stream.readline():
        headers = parse_headers(stream)
        yield headers, stream.read(int(headers["Content-Length"]))
        assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")


def test_texts_round_trip_across_encodings_with_reference_reader(spark, tmp_path):
    rng, members, expected = random.Random(12), [], {}
    for n in range(60):
        lines = [f"{random_text(rng, 9)} <é> & ü" for _ in range(n % 5)] + ["WARC/1.1"]
        charset = rng.choice(["utf-8", "latin-1", "utf-16"])
        payload = "".join(f"<p>{html.escape(line)}</p>" for line in lines).encode(
            charset
        )
        http_headers = f"Content-Type: text/html; charset={charset}"
        if n % 2:
            payload, http_headers = (
                gzip.compress(payload),
                f"{http_headers}\r\nContent-Encoding: gzip",
            )
        expected[f"<urn:test:{n}>"] = n, "\n".join(lines), sha1_digest(payload)
        if n % 3:
            chunks = [payload[i : i + 37] for i in range(0, len(payload), 37)] + [b""]
            payload = b"".join(
                b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks
            )
            http_headers += "\r\nTransfer-Encoding: chunked"
        members.append(make_response_record(n, payload, http_headers))
    files = [
        ("a", b"".join(members[:25])),
        ("b", b"".join(map(gzip.compress, members[25:]))),
    ]

    warc.write_archives(
        warc.derive_records(corpus(spark, files, ARCHIVE_SCHEMA)), str(tmp_path / "out")
    )

    records = list(read_reference_records(tmp_path / "out"))
    assert len(records) == 2 * len(expected)
    assert all(
        headers["WARC-Block-Digest"] == sha1_digest(block) for headers, block in records
    )
    by_key = {
        (headers["WARC-Refers-To"], headers["WARC-Type"]): (headers, block)
        for headers, block in records
    }
    for source_id, (n, text, digest) in expected.items():
        (meta_headers, meta_block), (text_headers, block) = (
            by_key[source_id, "metadata"],
            by_key[source_id, "conversion"],
        )
        assert (block.decode(), json.loads(meta_block)["payload_digest"]) == (
            text,
            digest,
        )
        assert meta_headers["WARC-Concurrent-To"] == text_headers["WARC-Record-ID"]
        assert text_headers["WARC-Target-URI"] == f"http://example.org/{n}"


def test_handles_encodings_corrupt_records_and_edge_case_rows(spark):
    gzipped = gzip.compress(b"<p>zipped")
    chunked = b"5\r\n%s\r\n%x;x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    contents = [
        make_response_record(
            1, chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
        ),
        make_response_record(
            2, b"\x89PNG", "Content-Type: image/png", digest="sha256:00"
        ),
        b"junk\r\nmore junk\r\n"
        + make_response_record(3, b"a\xff  b", "Content-Type: text/plain; charset=hex"),
        make_response_record(4, b"x", "Content-Encoding: br"),
        make_response_record(5, b"cut short")[:-9],
        gzip.compress(make_response_record(6, b"x"))[:-20],
        *[make_response_record(7, b"")] * 2,
        make_response_record(8, b"<i>word " * 300_000),
        None,
        b"",
    ]
    derived_df = warc.derive_records(
        corpus(spark, [(None, content) for content in contents], ARCHIVE_SCHEMA)
    )

    texts_df = derived_df.filter("record_type = 'conversion'").select("block")
    assert_rows_equal(
        texts_df,
        [("zipped",), ("a�  b",), ("",), ("",), (" ".join(["word"] * 300_000),)],
    )
    assert_rows_equal(
        derived_df.filter("problem IS NOT NULL OR NOT digests_match").select(
            "record_type", "problem"
        ),
        [
            ("metadata", None),
            ("unreadable", "bytes outside a record"),
            ("metadata", "content coding cannot be undone"),
            ("unreadable", "record cut short"),
            ("unreadable", "damaged compression"),
        ],
    )
    assert (
        derived_df.filter("refers_to = '<urn:test:7>'")
        .select("record_id")
        .distinct()
        .count()
        == 2
    )
    empty_df = warc.derive_records(spark.createDataFrame([], ARCHIVE_SCHEMA))
    assert empty_df.isEmpty() and "Exchange" not in get_physical_plan(empty_df)


def test_corrupt_gzip_member_does_not_affect_other_records():
    members = [
        gzip.compress(make_response_record(n, b"<p>page %d" % n * 20))
        for n in range(100)
    ]
    for offset in [0, 2, *range(10, len(members[2]))]:
        corrupted = bytearray(members[2])
        corrupted[offset] ^= 0x55
        records = [
            *read_records(b"".join([*members[:2], corrupted, *members[3:], bytes(9)]))
        ]
        actual = [
            record.problem or record.headers.get("warc-record-id") for record in records
        ]
        assert actual == [
            "damaged compression" if n == 2 else f"<urn:test:{n}>" for n in range(100)
        ]


def test_recovers_complete_records_from_truncated_single_member_archive():
    archive = gzip.compress(
        b"".join(make_response_record(n, b"x") for n in range(9)), compresslevel=0
    )
    problems = [record.problem for record in read_records(archive[:-30])]
    assert problems == [None] * 8 + ["damaged compression"]


def test_reports_page_exceeding_decompressed_size_limit():
    (record,) = read_records(
        make_response_record(1, gzip.compress(b"<p>" * 10), "Content-Encoding: gzip")
    )
    assert [row["problem"] for row in warc.build_derived_rows(record, 30)] == [
        None,
        None,
    ]
    assert (
        warc.build_derived_rows(record, 29)[0]["problem"]
        == "content inflates beyond the limit"
    )


def test_preserves_text_after_self_closing_title():
    assert parse_page("<p>before<svg><title/></svg><p>after").text == "before\nafter"


@pytest.mark.parametrize(
    "opening", ["<a ", "<a b='", "<!--", "<script>", "<", "<a b=", "&#1"]
)
def test_parses_unclosed_markup_in_one_pass(opening):
    assert parse_page("start " + opening * 200_000).text.startswith("start")


@given(st.integers(0, 250), st.integers(0, 9), st.binary(max_size=9))
def test_corrupted_bytes_never_raise(offset, length, noise):
    valid_record = make_response_record(
        1, b"3\r\n<p>\r\n0\r\n", "Transfer-Encoding: chunked\r\nContent-Type: text/html"
    )
    for record in read_records(
        valid_record[:offset] + noise + valid_record[offset + length :]
    ):
        assert all("record_type" in row for row in warc.build_derived_rows(record))
