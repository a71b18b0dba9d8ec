"""WARC record framing (ISO 28500), either uncompressed or with one gzip member per record."""

import struct
import zlib
from collections.abc import Iterable
from typing import BinaryIO
from urllib.parse import quote

RECORD_END = b"\r\n\r\n"

_READ_BYTES = 1 << 14
_LINE_BYTES = 1 << 10
_MAX_LINE_BYTES = 1 << 24
# A gzip header with one extra field, "sl": the member's compressed and uncompressed lengths. Any gzip reader accepts
# it, and RecordStream uses it to skip a member without decompressing it.
_GZIP_SKIP_LENGTH_HEADER = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_PAIR, _PAIR_BYTES = "<II", 8


class CorruptArchiveError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


class RecordStream:
    """Streaming archive reader that decompresses only the bytes requested."""

    def __init__(self, file: BinaryIO) -> None:
        self._file, self._buffer = file, bytearray()
        self._compressed = file.read(2) == _GZIP_SKIP_LENGTH_HEADER[:2]
        self._size = file.seek(0, 2)
        file.seek(0)
        self._member = None
        self._member_end = self._member_left = 0

    def next_headers(self) -> dict[str, str] | None:
        """Return the next record's headers, or None at EOF. Leaves the stream at the start of the record's block."""
        while (line := self._line()) and not line.strip():
            continue
        if not line:
            return None
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"expected a record, found {line[:40]!r}")
        lines = []
        while (line := self._line()).strip(b"\r\n"):
            lines.append(line)
        headers = parse_fields(lines)
        if not line or not headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError(
                "a record's headers are cut off or give no length"
            )
        return headers

    def read(self, size: int) -> bytes:
        while len(self._buffer) < size:
            if not self._fill(size - len(self._buffer)):
                raise CorruptArchiveError("the file ends inside a record")
        return self._take(size)

    def skip(self, size: int) -> None:
        """Skip a record's block, seeking past it when its end offset is known."""
        size -= len(self._take(size))
        if not self._compressed:
            self._seek(self._file.tell() + size)
        elif size and self._member_end and self._member_left == size + len(RECORD_END):
            self._seek(self._member_end)
            self._member = None
        else:
            for offset in range(0, size, _MAX_LINE_BYTES):
                self.read(min(_MAX_LINE_BYTES, size - offset))

    def _seek(self, position: int) -> None:
        if position > self._size:
            raise CorruptArchiveError("the file ends inside a record")
        self._file.seek(position)

    def _line(self) -> bytes:
        bytes_scanned = 0
        while (end := self._buffer.find(b"\n", bytes_scanned)) < 0:
            bytes_scanned = len(self._buffer)
            if bytes_scanned > _MAX_LINE_BYTES:
                raise CorruptArchiveError("a header line does not end")
            if not self._fill(_LINE_BYTES):
                return self._take(bytes_scanned)
        return self._take(end + 1)

    def _take(self, size: int) -> bytes:
        data = bytes(self._buffer[:size])
        del self._buffer[:size]
        return data

    def _fill(self, max_bytes: int) -> bool:
        """Read up to ``max_bytes`` bytes into the buffer. Return False at EOF."""
        if not self._compressed:
            self._buffer += (data := self._file.read(min(max_bytes, self._size)))
            return bool(data)
        if self._member is None or self._member.eof:
            if not (data := self._open_member()):
                return False
        else:
            data = self._member.unconsumed_tail or self._file.read(_READ_BYTES)
        try:
            decompressed = self._member.decompress(data, max_bytes)
        except zlib.error as error:
            raise CorruptArchiveError(str(error)) from error
        if not (data or decompressed or self._member.eof):
            raise CorruptArchiveError("the file ends inside a gzip member")
        self._buffer += decompressed
        self._member_left -= len(decompressed)
        return True

    def _open_member(self) -> bytes:
        start = self._file.seek(
            -len(self._member.unused_data) if self._member else 0, 1
        )
        data = self._file.read(_READ_BYTES)
        self._member, self._member_end = (
            zlib.decompressobj(wbits=31) if data else None
        ), 0
        if (
            data.startswith(_GZIP_SKIP_LENGTH_HEADER)
            and len(data) >= len(_GZIP_SKIP_LENGTH_HEADER) + _PAIR_BYTES
        ):
            compressed_size, self._member_left = struct.unpack_from(
                _PAIR, data, len(_GZIP_SKIP_LENGTH_HEADER)
            )
            self._member_end = start + compressed_size if compressed_size else 0
        return data


def parse_fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, unfolding continuation lines and comma-joining repeats."""
    fields: dict[str, str] = {}
    name = ""
    for line in lines:
        if line[:1] in b" \t" and name:
            fields[name] += " " + line.strip().decode(errors="replace")
            continue
        name, _, value = (
            part.strip().decode(errors="replace") for part in line.partition(b":")
        )
        name = name.lower()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def format_fields(start_line: str, fields: dict[str, object]) -> bytes:
    """Serialize a header section, omitting fields set to None and percent-encoding line breaks in values."""
    newline_escapes = {ord(character): quote(character) for character in "\r\n"}
    lines = [
        f"{name}: {value}".translate(newline_escapes)
        for name, value in fields.items()
        if value is not None
    ]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def parse_http(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Parse an HTTP message into status, headers and body. Chunked and compressed bodies are decoded if valid."""
    boundaries = [
        (block.find(separator), len(separator)) for separator in (b"\r\n\r\n", b"\n\n")
    ]
    header_end, separator_len = min(
        (boundary for boundary in boundaries if boundary[0] >= 0),
        default=(len(block), 0),
    )
    start_line, *lines = block[:header_end].splitlines() or [b""]
    headers = parse_fields(lines)
    body = block[header_end + separator_len :]
    code = start_line.split()[1:2] if start_line.startswith(b"HTTP/") else []
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    if headers.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
        body = _decompress_body(body)
    return (
        int(code[0]) if code and code[0].isdigit() and len(code[0]) == 3 else None,
        headers,
        body,
    )


def _decode_chunked(body: bytes) -> bytes:
    chunks, position = [], 0
    try:
        while (
            size := int(
                body[position : (end := body.index(b"\r\n", position))].partition(b";")[
                    0
                ],
                16,
            )
        ) > 0:
            chunks.append(body[end + 2 : end + 2 + size])
            position = end + size + 4
    except ValueError:
        return body
    return b"".join(chunks)


def _decompress_body(body: bytes, max_bytes: int = 1 << 28) -> bytes:
    """Decompress the body, or return it unchanged if it is corrupt or would expand beyond ``max_bytes``."""
    decompressor = zlib.decompressobj(wbits=47)
    try:
        decompressed = decompressor.decompress(body, max_bytes)
    except zlib.error:
        return body
    return decompressed if decompressor.eof else body


def gzip_member(record: bytes, level: int = 3) -> bytes:
    compressed = zlib.compress(record, level, wbits=-15)
    lengths = struct.pack(
        _PAIR,
        len(_GZIP_SKIP_LENGTH_HEADER) + len(compressed) + 2 * _PAIR_BYTES,
        len(record),
    )
    return b"".join(
        [
            _GZIP_SKIP_LENGTH_HEADER,
            lengths,
            compressed,
            struct.pack(_PAIR, zlib.crc32(record), len(record)),
        ]
    )
