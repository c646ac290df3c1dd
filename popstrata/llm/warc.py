"""Locate records in a possibly corrupt WARC file (ISO 28500), uncompressed or with one gzip member per record.

Files are read in small chunks, so neither a file nor any of its records has to fit in memory.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import takewhile
from typing import NamedTuple, Protocol

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START_PATTERN = re.compile(rb"WARC/1\.[01]\r\n|" + _GZIP_MAGIC)
_MAX_RECORD_START_BYTES = len(b"WARC/1.0\r\n")
_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]++\r\n)++)\r\n")
_FIELD_PATTERN = re.compile(rb"^([\w-]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_RECORD_END = b"\r\n\r\n"
_USUAL_HEADER_BYTES = 1 << 12
_MAX_HEADER_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 16
# Deflate's maximum compression ratio is about 1000:1, so one decompression step yields at most about 8 MB.
_INFLATE_BYTES = 1 << 13
PAGE_BYTES, _N_PAGES = 1 << 22, 4


class Record(NamedTuple):
    """A byte range of the stored file. ``is_sound`` is true if it is a record that passes its integrity checks:
    framing, plus the gzip checksum and block digest where present."""

    offset: int
    length: int
    record_id: str | None = None
    target_uri: str | None = None
    is_sound: bool = False


class Sliceable(Protocol):
    """A byte source that supports ``[start:stop]``; slices past the end are truncated."""

    def __getitem__(self, span: slice) -> bytes | memoryview: ...


class PagedFile:
    """A sliceable view of an open file, backed by a small LRU page cache."""

    def __init__(self, file: pa.NativeFile, page_bytes: int = PAGE_BYTES):
        self._file = file
        self._size = file.size()
        self._page_bytes = page_bytes
        self._pages: dict[int, bytes] = {}

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> bytes:
        page_starts = range(
            span.start - span.start % self._page_bytes,
            min(span.stop, self._size),
            self._page_bytes,
        )
        return b"".join(
            self._page(start)[max(span.start - start, 0) : span.stop - start]
            for start in page_starts
        )

    def _page(self, start: int) -> bytes:
        self._pages[start] = self._pages.pop(start, None) or self._file.read_at(
            self._page_bytes, start
        )
        if len(self._pages) > _N_PAGES:
            del self._pages[next(iter(self._pages))]
        return self._pages[start]


Archive = bytes | memoryview | PagedFile


class _GzipMember:
    """A decompressed view of a gzip member. Slice starts must not decrease, since earlier bytes are discarded."""

    def __init__(self, content: Archive, offset: int):
        self._content = content
        self._read_to = offset
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        self._held, self._held_from = b"", 0

    def __getitem__(self, span: slice) -> bytes:
        while self._held_from + len(self._held) < span.stop and not self._inflater.eof:
            n_discarded = min(span.start - self._held_from, len(self._held))
            self._held, self._held_from = (
                self._held[n_discarded:] + self._inflate(),
                self._held_from + n_discarded,
            )
        return self._held[span.start - self._held_from : span.stop - self._held_from]

    def stored_end(self) -> int:
        """Return the member's end offset in the file. Like slicing, this raises ``zlib.error`` on corrupt data."""
        while not self._inflater.eof:
            self._inflate()
        return self._read_to - len(self._inflater.unused_data)

    def _inflate(self) -> bytes:
        if not (chunk := self._content[self._read_to : self._read_to + _INFLATE_BYTES]):
            raise zlib.error("The member is cut short.")
        self._read_to += len(chunk)
        return self._inflater.decompress(chunk)


class _Header(NamedTuple):
    """A record's header fields and the declared byte range of its content block."""

    fields: dict[bytes, str]
    block_start: int
    block_end: int

    def record(self, offset: int, end: int, is_valid: bool) -> Record:
        record_id = self.fields.get(b"warc-record-id")
        target_uri = self.fields.get(b"warc-target-uri")
        return Record(offset, end - offset, record_id, target_uri, is_valid)


def iter_byte_chunks(
    content: Sliceable, start: int, end: int
) -> Iterator[bytes | memoryview]:
    """Iterate over the bytes from ``start`` to ``end`` in chunks, stopping early at EOF."""
    return takewhile(
        len,
        (
            content[offset : min(offset + _CHUNK_BYTES, end)]
            for offset in range(start, end, _CHUNK_BYTES)
        ),
    )


def _read_header(content: Sliceable, offset: int) -> _Header | None:
    attempts = (
        _HEADER_PATTERN.match(content[offset : offset + size])
        for size in (_USUAL_HEADER_BYTES, _MAX_HEADER_BYTES)
    )
    if not (header := next(filter(None, attempts), None)):
        return None
    fields = {
        name.lower(): value.decode(errors="replace").strip()
        for name, value in _FIELD_PATTERN.findall(header[1])
    }
    if not re.fullmatch(
        "[0-9]{1,18}", content_length := fields.get(b"content-length", "")
    ):
        return None
    return _Header(
        fields, offset + header.end(), offset + header.end() + int(content_length)
    )


def _has_record_terminator(content: Sliceable, header: _Header) -> bool:
    return (
        content[header.block_end : header.block_end + len(_RECORD_END)] == _RECORD_END
    )


def _digest_matches(content: Sliceable, header: _Header) -> bool:
    algorithm, _, expected_digest = (
        header.fields.get(b"warc-block-digest", "").lower().partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    hasher = hashlib.new(algorithm)
    for chunk in iter_byte_chunks(content, header.block_start, header.block_end):
        hasher.update(chunk)
    digest = hasher.digest()
    encoded_digests = (
        base64.b32encode(digest).decode(),
        digest.hex(),
        base64.b64encode(digest).decode(),
    )
    return expected_digest.rstrip("=") in (
        encoded.lower().rstrip("=") for encoded in encoded_digests
    )


def _read_plain_record(content: Archive, offset: int) -> Record | None:
    header = _read_header(content, offset)
    if not header or not _has_record_terminator(content, header):
        return None
    return header.record(
        offset, header.block_end + len(_RECORD_END), _digest_matches(content, header)
    )


def _read_gzip_record(content: Archive, offset: int) -> Record | None:
    member = _GzipMember(content, offset)
    try:
        if not (header := _read_header(member, 0)):
            return None
        is_valid = _digest_matches(member, header)
        return (
            header.record(offset, member.stored_end(), is_valid)
            if _has_record_terminator(member, header)
            else None
        )
    except zlib.error:
        return None


def _find_next_record(content: Archive, start: int) -> Record | None:
    """Return the first readable record at or after ``start``, if any."""
    for offset in range(start, len(content), _USUAL_HEADER_BYTES):
        for match in _RECORD_START_PATTERN.finditer(
            content[offset : offset + _USUAL_HEADER_BYTES + _MAX_RECORD_START_BYTES - 1]
        ):
            if record := (
                _read_gzip_record if match[0] == _GZIP_MAGIC else _read_plain_record
            )(content, offset + match.start()):
                return record
    return None


def split_records(content: Archive) -> Iterator[Record]:
    """Yield ordered, non-overlapping byte ranges that cover the whole file.

    Unparseable bytes up to the next readable record are yielded as a single invalid range with no ID.
    """
    offset = 0
    while record := _find_next_record(content, offset):
        if offset < record.offset:
            yield Record(offset, record.offset - offset)
        yield record
        offset = record.offset + record.length
    if offset < len(content):
        yield Record(offset, len(content) - offset)
