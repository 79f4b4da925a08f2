"""Serialization and parsing of WARC (ISO 28500) records, each a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION = b"WARC/"
_CHUNK_BYTES = 1 << 12
# Maximum size of a stored (uncompressed) deflate block before the next block header (RFC 1951).
_MAX_STORED_BLOCK_BYTES = 0xFFFF


class Record(NamedTuple):
    """A WARC record at byte ``offset``. Header names are lowercase; a corrupt block is None."""

    offset: int
    headers: dict[str, str]
    block: bytes | None

    @property
    def payload(self) -> bytes | None:
        """The content block with any HTTP headers stripped."""
        if self.block and self.headers.get("content-type", "").startswith(
            "application/http"
        ):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def payload_digest(payload: bytes) -> str:
    """Return the payload's Base32-encoded SHA-1, the conventional WARC digest."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def gzip_member(headers: Mapping[str, object], block: bytes, level: int = 1) -> bytes:
    """Serialize a record as a gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    raw_header = "\r\n".join(["WARC/1.1", *lines]).encode()
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return (
        compressor.compress(raw_header + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def records_in_range(stream: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """Iterate over the records that start in ``[start, end)``, reading past ``end`` if needed.

    A payload may be a nested archive, whose members gzip stores verbatim. If the range might start
    inside one, the scan begins at an earlier offset so that it skips the whole enclosing record.
    """
    end = min(end, stream.seek(0, io.SEEK_END))
    scan_start, lookback = start, _MAX_STORED_BLOCK_BYTES
    while scan_start > 0 and _may_be_nested(stream, scan_start, end):
        scan_start, lookback = max(scan_start - lookback, 0), 2 * lookback
    return (
        record for record in _scan(stream, scan_start, end) if record.offset >= start
    )


def _may_be_nested(stream: BinaryIO, start: int, end: int) -> bool:
    """Check whether invalid member data follows a range's first record within one stored block."""
    first_record = next(_scan(stream, start, end), None)
    if first_record is None:
        return False
    position = first_record.offset
    while position - first_record.offset <= _MAX_STORED_BLOCK_BYTES:
        _, length = _inflate(stream, position)
        if length is None:
            return position < stream.seek(0, io.SEEK_END)
        position += length
    return False


def _scan(stream: BinaryIO, start: int, end: int) -> Iterator[Record]:
    position = start
    while (position := _next_magic(stream, position, end)) < end:
        content, length = _inflate(stream, position)
        record = _parse(position, content, complete=length is not None)
        if record:
            yield record
        position += length if record and length else 1


def _next_magic(stream: BinaryIO, position: int, end: int) -> int:
    for chunk_start in range(position, end, _CHUNK_BYTES):
        stream.seek(chunk_start)
        match_index = stream.read(_CHUNK_BYTES + len(GZIP_MAGIC) - 1).find(GZIP_MAGIC)
        if match_index >= 0:
            return chunk_start + match_index
    return end


def _inflate(stream: BinaryIO, position: int) -> tuple[bytes, int | None]:
    """Return a candidate member's content and compressed length (None unless checksum-verified)."""
    stream.seek(position)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof and _VERSION.startswith(content[: len(_VERSION)]):
        chunk = stream.read(_CHUNK_BYTES)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            return bytes(content) or _inflate_until_error(chunk), None
        if not chunk:
            break
    length = stream.tell() - len(decompressor.unused_data) - position
    return bytes(content), length if decompressor.eof else None


def _inflate_until_error(chunk: bytes) -> bytes:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    for i in range(len(chunk)):
        try:
            parts.append(decompressor.decompress(chunk[i : i + 1]))
        except zlib.error:
            break
    return b"".join(parts)


def _parse(offset: int, content: bytes, *, complete: bool) -> Record | None:
    if not content.startswith(_VERSION):
        return None
    raw_header, _, body = content.partition(_BLANK_LINE)
    unfolded = re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    content_length = headers.get("content-length", "")
    block = body.removesuffix(_BLANK_LINE)
    is_intact = (
        complete and content_length.isdecimal() and int(content_length) == len(block)
    )
    return Record(offset, headers, block if is_intact else None)
