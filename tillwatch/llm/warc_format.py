"""Serialize and parse WARC records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_RECORD_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4

_READ_CHUNK_BYTES = 8 * 1024
_INFLATE_CHUNK_BYTES = 1024 * 1024

# Headers that don't end within this many bytes are treated as corrupt.
_MAX_HEADER_BYTES = 16 * 1024 * 1024

_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class _CorruptRecordError(Exception):
    """Raised when a record has invalid framing or a digest mismatch."""


@dataclass
class WarcRecord:
    """A record parsed from the `length` bytes starting at `offset`. Header names are lowercased.

    The payload is the block without its HTTP headers. If `error` is set, `headers` is the only content field
    that may be populated.
    """

    offset: int
    length: int = 0
    headers: dict[str, str] = field(default_factory=dict)
    http_head: bytes | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    error: str | None = None


def build_gzip_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Build a gzipped record, omitting null `headers` and adding the block's digest and length."""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{header_text}\r\n".encode() + block + _RECORD_TERMINATOR,
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


class _GzipMemberReader(io.RawIOBase):
    """Incrementally decompress the gzip member at the current position of `archive`.

    At EOF, `archive` is positioned just past the member.
    """

    def __init__(self, archive: BinaryIO):
        self._archive = archive
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._archive.read(
                _READ_CHUNK_BYTES
            )
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._archive.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not (compressed or decompressed):
                raise _CorruptRecordError("the archive ends within a record")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _read_header_bytes(member: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, but at most `limit` bytes."""
    header_bytes = bytearray()
    while line := member.readline(limit - len(header_bytes)):
        header_bytes += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header_bytes)


def _read_headers(member: BinaryIO) -> dict[str, str]:
    header_bytes = _read_header_bytes(member, _MAX_HEADER_BYTES)
    if not (
        header_bytes.startswith(b"WARC/") and header_bytes.endswith(_RECORD_TERMINATOR)
    ):
        raise _CorruptRecordError("the member holds no WARC header")
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:-2])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


def _parse_digest_algorithm(digest_header: str) -> str:
    """Return the hash algorithm of a digest header, or "" if it is unsupported and so can't be verified."""
    algorithm = digest_header.partition(":")[0].lower().replace("-", "")
    return algorithm if algorithm in _DIGEST_ALGORITHMS else ""


def _verify_digest(part_name: str, digest_header: str, digest: bytes) -> None:
    expected = digest_header.partition(":")[2].rstrip("=").lower()
    if (
        expected != digest.hex()
        and expected != base64.b32encode(digest).decode().rstrip("=").lower()
    ):
        raise _CorruptRecordError(f"the {part_name} doesn't match its digest")


def _read_block(member: BinaryIO, record: WarcRecord, keep_payload: bool) -> None:
    headers = record.headers
    length = headers.get("content-length", "")
    if not (length.isdecimal() and len(length) < 19):
        raise _CorruptRecordError("the record has no valid Content-Length")
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_head = (
        _read_header_bytes(member, min(int(length), _MAX_HEADER_BYTES))
        if is_http
        else b""
    )

    # Revisit, truncated and segmented records don't contain the full payload, so its digest can't be verified.
    is_partial = headers.get("warc-type") == "revisit" or headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    block_digest = headers.get("warc-block-digest", "")
    payload_digest = "" if is_partial else headers.get("warc-payload-digest", "")
    block_hashers = {
        name: hashlib.new(name, http_head)
        for name in [_parse_digest_algorithm(block_digest)]
        if name
    }
    payload_hashers = {
        name: hashlib.new(name)
        for name in ["sha256", _parse_digest_algorithm(payload_digest)]
        if name
    }

    chunks = []
    remaining = int(length) - len(http_head)
    while remaining and (chunk := member.read(min(remaining, _INFLATE_CHUNK_BYTES))):
        remaining -= len(chunk)
        for hasher in (*block_hashers.values(), *payload_hashers.values()):
            hasher.update(chunk)
        if keep_payload:
            chunks.append(chunk)
    if remaining or member.read(len(_RECORD_TERMINATOR) + 1) != _RECORD_TERMINATOR:
        raise _CorruptRecordError(
            "the record doesn't end where its Content-Length says"
        )
    for part_name, digest_header, hashers in (
        ("block", block_digest, block_hashers),
        ("payload", payload_digest, payload_hashers),
    ):
        if name := _parse_digest_algorithm(digest_header):
            _verify_digest(part_name, digest_header, hashers[name].digest())

    record.http_head, record.payload = http_head or None, (
        b"".join(chunks) if keep_payload else None
    )
    record.payload_bytes, record.payload_digest = (
        int(length) - len(http_head),
        payload_hashers["sha256"].hexdigest(),
    )


def _find_next_member(archive: BinaryIO, position: int) -> int:
    """Return the offset of the next gzip magic number at or after `position`, or the end of the archive."""
    while True:
        archive.seek(position)
        window = archive.read(_READ_CHUNK_BYTES)
        if (match_index := window.find(_GZIP_MAGIC)) >= 0:
            return position + match_index
        if len(window) < _READ_CHUNK_BYTES:
            return position + len(window)
        position += len(window) - len(_GZIP_MAGIC) + 1


def read_records(archive: BinaryIO, keep_payloads: bool = True) -> Iterator[WarcRecord]:
    """Yield the records of a seekable archive in order. After a corrupt record, resume at the next gzip member."""
    offset, size = 0, archive.seek(0, io.SEEK_END)
    while offset < size:
        archive.seek(offset)
        record = WarcRecord(offset)
        member = io.BufferedReader(_GzipMemberReader(archive))
        try:
            record.headers = _read_headers(member)
            _read_block(member, record, keep_payloads)
            offset = archive.tell()
        except (_CorruptRecordError, zlib.error) as exc:
            record.error = str(exc)
            offset = _find_next_member(archive, offset + 1)
        record.length = offset - record.offset
        yield record
