"""WARC record serialization (ISO 28500) and a parser that recovers valid records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from platbook.llm.byte_streams import ByteStream

MAX_MEMBER_BYTES = 1 << 30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_EMPTY_MEMBER = zlib.compress(b"", 1, _GZIP_WBITS)
_VERSION_PATTERN = re.compile(rb"WARC/\d\.\d{1,3}\r\n")
_MAX_VERSION_LINE_BYTES = len(b"WARC/0.000\r\n")
_RESYNC_PATTERN = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_PATTERN.pattern)
_FIELDS_PATTERN = re.compile(r"(?:[!-9;-~]+:[^\r\n]*\r\n)+")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_HEADER_TERMINATOR = b"\r\n\r\n"
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {
    "md5": hashlib.md5,
    "sha1": hashlib.sha1,
    "sha256": hashlib.sha256,
    "sha512": hashlib.sha512,
}
_MAX_HEADER_BYTES = 1 << 24
_INFLATE_CHUNK_BYTES = 1 << 14


class Record(NamedTuple):
    """A validated WARC record. Field names are lowercase, and the payload is the block without its HTTP headers."""

    offset: int
    length: int
    fields: dict[str, str]
    payload: bytes


class CorruptRange(NamedTuple):
    """A byte range containing no valid record, with the first validation error encountered."""

    offset: int
    length: int
    fault: str


class _CorruptRecordError(Exception):
    """Raised when validation fails. Scanning for the next record resumes after ``skip`` bytes."""

    def __init__(self, fault: str, skip: int = 1):
        self.fault, self.skip = fault, skip


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as ``sha1:<base32>`` for WARC digest fields."""
    return "sha1:" + base64.b32encode(digest).decode()


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and adding the block's length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    )
    return b"".join(
        [b"WARC/1.1\r\n", header.encode(), b"\r\n", block, _HEADER_TERMINATOR]
    )


def gzip_member(data: bytes, level: int) -> bytes:
    """Compress ``data`` into a single gzip member with deterministic output."""
    return zlib.compress(data, level, _GZIP_WBITS)


def recover_records(
    data: bytes | ByteStream,
    max_member_bytes: int = MAX_MEMBER_BYTES,
    members: bool = True,
) -> Iterator[Record | CorruptRange]:
    """Yield the valid records and corrupt ranges of an archive, uncompressed or in gzip ``members``, in order.

    After a validation error, the parser resynchronizes at the next valid gzip member or record and reports the
    skipped bytes as one corrupt range. A member is accepted only if its checksum matches. Records and corrupt
    ranges inside a member are reported with the offset and length of the whole member.

    Only the current member or record is kept in memory. Those larger than ``max_member_bytes`` are quarantined.
    """
    if not isinstance(data, ByteStream):
        data = ByteStream([data], len(data))
    position, corrupt_start, fault = 0, 0, None
    while position < data.size:
        try:
            if members and data.read(position, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                entries = _read_member(data, position, max_member_bytes)
            else:
                entries = [_read_record(data, position, max_member_bytes)]
        except _CorruptRecordError as error:
            if fault is None:
                corrupt_start, fault = position, error.fault
            position = data.skip_to(
                _RESYNC_PATTERN, position + error.skip, _MAX_VERSION_LINE_BYTES
            )
            continue
        if fault is not None:
            yield CorruptRange(corrupt_start, position - corrupt_start, fault)
        yield from entries
        position = position + entries[0].length
        fault = None
        data.forget(position)
    if fault is not None:
        yield CorruptRange(corrupt_start, position - corrupt_start, fault)


def _read_member(
    data: ByteStream, start: int, max_bytes: int
) -> list[Record | CorruptRange]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    size = 0
    position = start
    while not decompressor.eof:
        chunk = data.read(position, _INFLATE_CHUNK_BYTES)
        if not chunk:
            raise _CorruptRecordError("truncated_member")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            raise _CorruptRecordError("corrupt_member") from None
        position = position + len(chunk)
        size = size + len(parts[-1])
        if size > max_bytes:
            raise _CorruptRecordError("oversized_member")
    length = position - len(decompressor.unused_data) - start
    if data.read(start + length, len(_EMPTY_MEMBER)) == _EMPTY_MEMBER:
        length += len(_EMPTY_MEMBER)
    inner_entries = recover_records(ByteStream(parts, size), max_bytes, members=False)
    entries = [type(item)(start, length, *item[2:]) for item in inner_entries]
    if not any(isinstance(item, Record) for item in entries):
        raise _CorruptRecordError(
            entries[0].fault if entries else "empty_member", skip=length
        )
    return entries


def _read_record(data: ByteStream, start: int, max_bytes: int) -> Record:
    version = _VERSION_PATTERN.match(data.read(start, _MAX_VERSION_LINE_BYTES))
    if not version:
        raise _CorruptRecordError("no_version_line")
    header_end = data.find(_HEADER_TERMINATOR, start, _MAX_HEADER_BYTES)
    if header_end is None:
        raise _CorruptRecordError("bad_header")
    fields = _parse_fields(data.read(start, header_end + 2 - start)[version.end() :])
    block_start = header_end + len(_HEADER_TERMINATOR)
    block_bytes = int(fields["content-length"])
    end = block_start + block_bytes + len(_HEADER_TERMINATOR)
    if end > data.size:
        raise _CorruptRecordError("truncated_record")
    if block_bytes > max_bytes:
        raise _CorruptRecordError("oversized_record")
    if (
        data.read(block_start + block_bytes, len(_HEADER_TERMINATOR))
        != _HEADER_TERMINATOR
    ):
        raise _CorruptRecordError("bad_length")

    block = data.read(block_start, block_bytes)
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_HEADER_TERMINATOR)[2] if is_http else block
    is_complete = fields["warc-type"] != "revisit" and fields.keys().isdisjoint(
        {"warc-truncated", "warc-segment-number"}
    )
    if _has_digest_mismatch(fields.get("warc-block-digest"), block) or (
        is_complete and _has_digest_mismatch(fields.get("warc-payload-digest"), payload)
    ):
        # If the framing is intact, skip the whole record so WARC data embedded in its payload is not read as a record.
        ends_at_boundary = end == data.size or _RESYNC_PATTERN.match(
            data.read(end, _MAX_VERSION_LINE_BYTES)
        )
        raise _CorruptRecordError(
            "bad_digest", skip=end - start if ends_at_boundary else 1
        )
    return Record(start, end - start, fields, payload)


def _parse_fields(header: bytes) -> dict[str, str]:
    text = _LINE_FOLD_PATTERN.sub(" ", header.decode(errors="replace"))
    if not _FIELDS_PATTERN.fullmatch(text):
        raise _CorruptRecordError("bad_header")
    fields = {}
    for line in text.split("\r\n")[:-1]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        if name not in fields:
            fields[name] = value
        elif name in _REQUIRED_FIELDS:
            raise _CorruptRecordError("bad_header")
        else:
            fields[name] += f", {value}"
    length = fields.get("content-length", "")
    if not (
        fields.keys() >= _REQUIRED_FIELDS
        and length.isascii()
        and length.isdigit()
        and len(length) < 19
    ):
        raise _CorruptRecordError("bad_header")
    return fields


def _has_digest_mismatch(digest_field: str | None, content: bytes) -> bool:
    algorithm, _, expected = (digest_field or "").partition(":")
    if algorithm.lower() not in _DIGEST_ALGORITHMS:
        return False
    digest = _DIGEST_ALGORITHMS[algorithm.lower()](content).digest()
    return expected.upper().rstrip("=") not in (
        digest.hex().upper(),
        base64.b32encode(digest).decode().rstrip("="),
    )


def encode_without_last_byte(record: bytes, level: int | None) -> bytes:
    """Gzip a record unless ``level`` is None, then drop the last byte (see :func:`get_record_terminator`).

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is nonzero, an empty
    member is appended so that the dropped byte is always zero.
    """
    if level is None:
        return record[:-1]
    member = gzip_member(record, level)
    return (member + _EMPTY_MEMBER if member[-1] else member)[:-1]


def get_record_terminator(level: int | None) -> str:
    """Return the byte that ends every stored record, for use as the text writer's line separator."""
    return "\n" if level is None else "\0"
