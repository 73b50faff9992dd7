"""Parsers for WARC records (ISO 28500) and the HTTP responses they contain."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass

CRLF = "\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_CHUNK_LINE = re.compile(rb"\r?\n?([0-9a-fA-F]{1,16})(?:[ ;][^\r\n]*)?\r?\n")
_LENGTH = re.compile(r"[0-9]{1,18}")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_ZERO_PADDING = re.compile(rb"\0*")
_READ_BYTES = 1 << 24
_COMPRESSED_READ_BYTES = 1 << 14


@dataclass(frozen=True)
class Headers:
    """Header fields in their original order and case, including duplicates."""

    fields: list[list[str]]
    first: dict[str, str]

    @staticmethod
    def parse(data: bytes) -> "Headers":
        """Parse ``Name: value`` lines. An indented line continues the previous field."""
        try:
            text = data.decode()
        except UnicodeDecodeError:
            text = data.decode("latin-1")
        fields = []
        for line in text.replace("\r", "").split("\n"):
            name, colon, value = line.partition(":")
            if fields and line.startswith((" ", "\t")):
                fields[-1][1] += " " + line.strip()
            elif colon:
                fields.append([name.strip(), value.strip()])
        return Headers(
            fields, {name.lower(): value for name, value in reversed(fields)}
        )

    def get(self, name: str) -> str | None:
        """Return the first value of a header. ``name`` must be lowercase."""
        return self.first.get(name)


@dataclass(frozen=True)
class Record:
    """A WARC record, or a read error (``problem``), at an ``offset`` in the uncompressed data."""

    offset: int
    headers: Headers
    block: bytes = b""
    problem: str | None = None


class _GzipMemberReader(io.RawIOBase):
    """A stream over the concatenated, decompressed gzip members of an archive.

    A member's last record is buffered until its checksum has been verified. After a decompression
    error, reading resumes at the next member.
    """

    def __init__(self, archive: bytes):
        self._archive = archive
        self._start = 0
        self._position = 0
        self._pieces = self._inflate()
        self._piece = memoryview(b"")

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        try:
            self._piece = self._piece or memoryview(
                next(filter(None, self._pieces), b"")
            )
        except zlib.error:
            next_start = self._archive.find(_GZIP_MAGIC, self._start + 1)
            self._start, self._pieces = (
                next_start if next_start > 0 else len(self._archive)
            ), self._inflate()
            raise
        size = min(len(buffer), len(self._piece))
        buffer[:size], self._piece = self._piece[:size], self._piece[size:]
        self._position += size
        return size

    def _inflate(self) -> Iterator[bytearray]:
        while (offset := self._start) < len(self._archive):
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            buffer = bytearray()
            try:
                while not decompressor.eof:
                    if not (
                        data := self._archive[offset : offset + _COMPRESSED_READ_BYTES]
                    ):
                        raise zlib.error("the member is cut short")
                    if len(buffer) > _READ_BYTES:
                        yield buffer
                        buffer = bytearray()
                    buffer += decompressor.decompress(data)
                    offset += len(data)
            except zlib.error:
                yield buffer[: buffer.rfind(b"\nWARC/") + 1]
                raise
            yield buffer
            self._start = _ZERO_PADDING.match(
                self._archive, offset - len(decompressor.unused_data)
            ).end()


def read_records(archive: bytes) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive. Corrupt data is reported as a record with
    a ``problem``, and reading resumes at the next gzip member or version line. Offsets exclude
    data that could not be decompressed."""
    is_gzipped = archive.startswith(_GZIP_MAGIC)
    stream = (
        io.BufferedReader(_GzipMemberReader(archive))
        if is_gzipped
        else io.BytesIO(archive)
    )
    is_resyncing = False
    while True:
        offset = stream.tell()
        error = "bytes outside a record"
        try:
            if not (line := stream.readline()):
                return
            if _VERSION_LINE.fullmatch(line):
                record = _read_record(stream, offset)
                is_resyncing = record.problem is not None
                yield record
                continue
            if not line.strip():
                continue
        except zlib.error:
            error = "damaged compression"
        if not is_resyncing:
            yield Record(offset, Headers([], {}), problem=error)
        is_resyncing = True


def _read_record(stream: io.BufferedIOBase, offset: int) -> Record:
    lines = []
    while (line := stream.readline()).strip(b"\r\n"):
        lines.append(line)
    headers = Headers.parse(b"".join(lines))
    if not _LENGTH.fullmatch(headers.get("content-length") or ""):
        return Record(offset, headers, problem="no valid Content-Length")
    chunks = []
    remaining = int(headers.get("content-length"))
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    return Record(
        offset, headers, b"".join(chunks), "record cut short" if remaining else None
    )


def split_response(block: bytes) -> tuple[int | None, Headers, bytes]:
    """Split an HTTP response into status, headers and body. A non-HTTP block becomes the body."""
    status_match = _STATUS_LINE.match(block)
    if not status_match:
        return None, Headers([], {}), block
    head, *body = _BLANK_LINE.split(block, maxsplit=1)
    return int(status_match[1]), Headers.parse(head.partition(b"\n")[2]), b"".join(body)


def decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding, unless the crawler has already done so."""
    chunks, position = [], 0
    while (size_line := _CHUNK_LINE.match(body, position)) and (
        size := int(size_line[1], 16)
    ):
        position = min(size_line.end() + size, len(body))
        chunks.append(body[size_line.end() : position])
    return b"".join(chunks) if chunks or size_line else body


def inflate(
    payload: bytes, content_encoding: str, max_bytes: int
) -> tuple[bytes | None, str | None]:
    """Decompress a payload, returning ``(content, None)`` or, on failure, ``(None, error)``."""
    if content_encoding in ("", "identity"):
        return payload, None
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            with suppress(zlib.error):
                decompressor = zlib.decompressobj(wbits)
                content = decompressor.decompress(payload, max_bytes + 1)
                if len(content) > max_bytes:
                    return None, "content inflates beyond the limit"
                if decompressor.eof:
                    return content, None
    return None, "content coding cannot be undone"


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(declared_digest: str | None, *candidates: bytes) -> bool | None:
    """Return whether a hex or base32 digest matches any candidate, or None if unverifiable."""
    algorithm, _, expected = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    for data in candidates:
        digest = hashlib.new(algorithm, data).digest()
        if expected == digest.hex():
            return True
        if expected.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip(
            "="
        ):
            return True
    return False
