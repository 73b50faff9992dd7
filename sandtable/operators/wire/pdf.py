"""Extract page text from simple PDF files, for clusters without a PDF library.

Supports plain cross-reference tables, uncompressed or Flate streams and WinAnsi strings. For other
files, pass ``with_page_text`` an extractor that wraps a full PDF library.
"""

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sandtable.operators.wire.blobs import BlobBuffer, Columns, explode_decoded

PageExtractor = Callable[[bytes], Iterable[str]]

_INFLATED_BYTES = 1 << 22

_TOKEN = re.compile(rb"\(|<[0-9A-Fa-f\s]*>?|/?[A-Za-z*]+|[^-+.\d\s\]]")
_PARENTHESIS = re.compile(rb"\\.|[()]", re.S)
_SHOW_OPERATORS = (b"Tj", b"TJ", b"'", b'"')
_ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|(\r\n|.))", re.S)
_OBJECT_REFERENCE = re.compile(rb"(\d+)\s+\d+\s+R\b")
_OBJECT = re.compile(rb"\s*\d+\s+\d+\s+obj\b(.*?)(?:endobj|\bstream\r?\n)", re.S)
_XREF_LINE = re.compile(rb"(\d+) +(\d+)(?: +([nf]))?")

# Backslash escape sequences. A backslash before a line ending is a line continuation.
_ESCAPE_SEQUENCES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}
_ESCAPE_SEQUENCES |= {b"\n": b"", b"\r": b"", b"\r\n": b""}


def _parse_references(dictionary: bytes, name: bytes) -> list[int]:
    """Return the object numbers referenced by a dictionary entry."""
    entry = re.search(rb"/%s\s*(\[[^\]]*\]|\d+\s+\d+\s+R\b)" % name, dictionary)
    return (
        [int(number) for number in _OBJECT_REFERENCE.findall(entry[1])] if entry else []
    )


class _PdfDocument:
    def __init__(self, data: bytes):
        if not data.startswith(b"%PDF-"):
            raise ValueError("not a PDF file")
        startxref_matches = re.findall(rb"startxref\s+(\d+)\s+%%EOF", data[-1024:])
        if not startxref_matches:
            raise ValueError("the end of the file is missing")
        self._data = data
        self._offsets = {}
        self._trailers = b""
        xref_offsets = [int(startxref_matches[-1])]
        for offset in xref_offsets:
            trailer = self._read_table(offset)
            prev_match = re.search(rb"/Prev\s+(\d+)", trailer)
            if prev_match and int(prev_match[1]) not in xref_offsets:
                xref_offsets.append(int(prev_match[1]))
            self._trailers += trailer

    def _read_table(self, at: int) -> bytes:
        if not self._data.startswith(b"xref", at):
            raise ValueError("no plain cross-reference table")
        end = self._data.index(b"trailer", at)
        number = 0
        for first_field, _, entry_type in _XREF_LINE.findall(self._data, at, end):
            if entry_type == b"n":
                self._offsets.setdefault(number, int(first_field))
            number = number + 1 if entry_type else int(first_field)
        return self._data[end : self._data.index(b"startxref", end)]

    def _object(self, number: int) -> re.Match:
        match = number in self._offsets and _OBJECT.match(
            self._data, self._offsets[number]
        )
        if not match:
            raise ValueError(f"object {number} is missing")
        return match

    def pages(self) -> Iterator[Iterator[bytes]]:
        root, *_ = _parse_references(self._trailers, b"Root")
        (page_tree,) = _parse_references(self._object(root)[1], b"Pages")
        stack, visited = [page_tree], set()
        while stack:
            number = stack.pop()
            node = self._object(number)[1]
            if b"/Kids" not in node:
                yield chain.from_iterable(
                    map(self._stream, _parse_references(node, b"Contents"))
                )
            elif number in visited:
                raise ValueError("the page tree has a cycle")
            else:
                visited.add(number)
                stack += reversed(_parse_references(node, b"Kids"))

    def _stream(self, number: int) -> Iterator[bytes]:
        match = self._object(number)
        length_refs = _parse_references(match[1], b"Length")
        (length,) = [self._object(n)[1] for n in length_refs] or re.findall(
            rb"/Length\s+(\d+)", match[1]
        )
        chunks = [self._data[match.end() : match.end() + int(length)]]
        for filter_name in re.findall(rb"/(\w+)Decode\b", match[1]):
            if filter_name != b"Flate":
                raise ValueError(f"unsupported stream filter {filter_name.decode()}")
            chunks = _inflate(chunks)
        return chain(chunks, [b"\n"])


def _inflate(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj()
    for data in chunks:
        while not decompressor.eof and (
            decompressed := decompressor.decompress(data, _INFLATED_BYTES)
        ):
            yield decompressed
            data = decompressor.unconsumed_tail
    if not decompressor.eof:
        raise ValueError("a compressed stream is cut")


def _unescape(escape: re.Match) -> bytes:
    octal, char = escape.groups()
    return bytes([int(octal, 8) & 0xFF]) if octal else _ESCAPE_SEQUENCES.get(char, char)


def _decode_string_token(token: bytes) -> bytes:
    if token.startswith(b"("):
        return _ESCAPE.sub(_unescape, token[1:-1])
    digits = b"".join(token[1:-1].split()).decode()
    return bytes.fromhex(digits + "0" * (len(digits) % 2))


def _find_literal_end(data: bytes, start: int) -> int:
    depth = 0
    for match in _PARENTHESIS.finditer(data, start):
        depth += (match[0] == b"(") - (match[0] == b")")
        if not depth:
            return match.end()
    return len(data)


def _tokenize(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield strings, operators and other tokens. A token may span a chunk boundary."""
    remainder = b""
    for chunk in chunks:
        data, pos, remainder = remainder + chunk, 0, b""
        while match := _TOKEN.search(data, pos):
            pos = (
                _find_literal_end(data, match.start())
                if match[0] == b"("
                else match.end()
            )
            if pos == len(data):
                remainder = data[match.start() :]
            else:
                yield data[match.start() : pos]
    if remainder.startswith(b"("):
        raise ValueError("a string is not closed")


def _iter_text_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    strings = []
    for token in _tokenize(chunks):
        if token.startswith(b"(") or (token.startswith(b"<") and token.endswith(b">")):
            strings.append(token)
            continue
        if strings and token in _SHOW_OPERATORS:
            yield b"".join(map(_decode_string_token, strings))
        strings = []


def simple_pages(data: bytes) -> Iterator[str]:
    """Yield the text of each page in order. Raises an exception if the file cannot be parsed."""
    for chunks in _PdfDocument(data).pages():
        yield b"\n".join(_iter_text_lines(chunks)).decode("cp1252", "replace")


def with_page_text(
    files: DataFrame, pages: int | None, extractor: PageExtractor
) -> DataFrame:
    """Replace ``content`` with the extracted ``page_text``, or a ``failure`` message on error.

    ``pages`` limits extraction to that many leading pages (None for all). ``more_pages`` counts
    the readable pages beyond the limit.
    """

    def extract_text(data: bytes) -> tuple[str | None, str | None, int]:
        try:
            page_iter = iter(extractor(data))
            text, more_pages = "\n".join(islice(page_iter, pages)), 0
        except Exception as error:
            return None, f"{type(error).__name__}: {error}", 0
        with suppress(Exception):
            for _ in page_iter:
                more_pages += 1
        return text, None, more_pages

    def extract_batch(blobs: BlobBuffer) -> tuple[np.ndarray, Columns]:
        results = [
            extract_text(blobs.data[start:end])
            for start, end in zip(blobs.starts, blobs.ends)
        ]
        return np.arange(len(results)), {
            "page_text": pa.array([text for text, _, _ in results], pa.large_string()),
            "failure": pa.array([failure for _, failure, _ in results], pa.string()),
            "more_pages": pa.array(
                [more_pages for _, _, more_pages in results], pa.int64()
            ),
        }

    return explode_decoded(
        files, "page_text string, failure string, more_pages bigint", extract_batch
    )
