"""Serialize WARC records and scan WARC files, filtering records by their headers."""

import io
import struct
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO, NamedTuple

_LINE_END = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with the ``sl`` extra field, which stores the member's compressed and uncompressed
# lengths. The WARC standard suggests it so that readers can skip a record without decompressing it.
_GZIP_START = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff"
_SKIP_FIELD = b"\x0c\0sl\x08\0"
_LENGTHS_FORMAT = "<II"
_MEMBER_HEAD_BYTES = len(_GZIP_START + _SKIP_FIELD) + struct.calcsize(_LENGTHS_FORMAT)
# Kept small so that little beyond a record's header is decompressed before filtering.
_HEADER_BYTES = 1_024
_CHUNK_BYTES = 64 * 1024


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid sequence of WARC records."""


class Record(NamedTuple):
    """A WARC record: its offset (or its gzip member's), headers by lowercase name, and block."""

    offset: int
    headers: dict[str, str]
    block: bytes | None


def pack_record(headers: dict[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as one gzip member, percent-encoding line breaks in header values."""
    fields = (f"{name}: {value}" for name, value in headers.items())
    lines = [line.replace("\r", "%0D").replace("\n", "%0A").encode() for line in fields]
    length_header = b"Content-Length: %d" % len(block)
    record = _LINE_END.join([b"WARC/1.0", *lines, length_header, b"", block, b"", b""])
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS)
    trailer = struct.pack(_LENGTHS_FORMAT, zlib.crc32(record), len(record))
    member_bytes = _MEMBER_HEAD_BYTES + len(compressed) + len(trailer)
    lengths = struct.pack(_LENGTHS_FORMAT, member_bytes, len(record))
    return b"".join([_GZIP_START, _SKIP_FIELD, lengths, compressed, trailer])


def scan_records(
    file: io.BufferedReader, is_wanted: Callable[[dict], bool], with_blocks: bool
) -> Iterator[Record]:
    """Yield the records in a plain or gzipped file whose headers satisfy ``is_wanted``.

    Unneeded blocks are never held in memory. They are skipped with a seek if the file is plain or
    the gzip member stores its length; otherwise they must be decompressed to find the next member.
    """
    size = file.seek(0, io.SEEK_END)
    file.seek(0)
    scan = _scan_members if file.peek(2).startswith(_GZIP_MAGIC) else _scan_plain
    try:
        yield from scan(file, size, is_wanted, with_blocks)
    except zlib.error as error:
        raise CorruptArchiveError(f"bad gzip data before byte {file.tell()}") from error


def _scan_plain(file: BinaryIO, size: int, is_wanted: Callable, with_blocks: bool):
    while parsed := _read_headers(file):
        headers, header_bytes, content_length = parsed
        block_start = file.tell()
        is_match = is_wanted(headers)
        if block_start + content_length > size:
            raise CorruptArchiveError("the last record is cut off")
        block = file.read(content_length) if is_match and with_blocks else None
        file.seek(block_start + content_length)
        if is_match:
            yield Record(block_start - header_bytes, headers, block)


def _scan_members(file: BinaryIO, size: int, is_wanted: Callable, with_blocks: bool):
    while (offset := file.tell()) < size:
        head = file.read(_MEMBER_HEAD_BYTES)
        compressed_size, uncompressed_size = _parse_member_lengths(head)
        member = io.BufferedReader(_GzipMemberReader(head, file), _HEADER_BYTES)
        while parsed := _read_headers(member):
            headers, header_bytes, content_length = parsed
            is_match = is_wanted(headers)
            if is_match and with_blocks:
                block = b"".join(_read_chunks(member, content_length))
                # Read past the block so that the member's checksum is verified before yielding.
                member.read(2 * len(_LINE_END))
                member.peek(1)
                yield Record(offset, headers, block)
                continue
            is_whole_member = (
                header_bytes + content_length + 2 * len(_LINE_END) == uncompressed_size
            )
            can_skip = is_whole_member and len(head) < compressed_size <= size - offset
            for _ in _read_chunks(member, 0 if can_skip else content_length):
                pass
            if is_match:
                yield Record(offset, headers, None)
            if can_skip:
                file.seek(offset + compressed_size)
                break


def _parse_member_lengths(head: bytes) -> tuple[int, int]:
    has_field = head.startswith(_GZIP_START[:4]) and head.startswith(
        _SKIP_FIELD, len(_GZIP_START)
    )
    if not has_field or len(head) < _MEMBER_HEAD_BYTES:
        return 0, 0
    return struct.unpack_from(_LENGTHS_FORMAT, head, len(_GZIP_START + _SKIP_FIELD))


def _read_headers(stream: BinaryIO) -> tuple[dict[str, str], int, int] | None:
    """Return the next record's headers, header size and block size in bytes, or None at EOF.

    If a header is repeated, its first value is used.
    """
    while (version := stream.readline(_HEADER_BYTES)) == _LINE_END:
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/1."):
        raise CorruptArchiveError("a record does not start with a WARC version")
    lines = []
    while (line := stream.readline()) != _LINE_END:
        if not line:
            raise CorruptArchiveError("the last record is cut off")
        lines.append(line)
    raw_headers = b"".join(lines)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in reversed(unfolded.split("\r\n")[:-1]))
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    content_length = headers.get("content-length", "")
    if not (
        content_length.isascii()
        and content_length.isdigit()
        and len(content_length) < 19
    ):
        raise CorruptArchiveError("a record has no valid Content-Length")
    return (
        headers,
        len(version) + len(raw_headers) + len(_LINE_END),
        int(content_length),
    )


def _read_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length:
        chunk = stream.read(min(length, _CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("a record is shorter than its Content-Length")
        length -= len(chunk)
        yield chunk


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses one gzip member. Once exhausted, the file is positioned just after it."""

    def __init__(self, head: bytes, file: BinaryIO):
        self._pending, self._file = head, file
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._pending or self._file.read(len(buffer))
            if not compressed:
                raise CorruptArchiveError("the last gzip member is cut off")
            data = self._inflater.decompress(compressed, len(buffer))
            self._pending = self._inflater.unconsumed_tail
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        buffer[: len(data)] = data
        return len(data)
