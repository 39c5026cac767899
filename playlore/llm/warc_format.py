"""The WARC 1.1 file format (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

CHUNK_BYTES = 1 << 16
_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("sha1", "sha256", "sha512", "md5")


class Record(NamedTuple):
    offset: int
    headers: dict[str, str]  # keyed by lowercase header name
    payload: bytes | None
    error: str | None


def digest(data: bytes, algorithm: str = "sha1") -> str:
    """Return an uppercase Base32 digest without the algorithm prefix."""
    return base64.b32encode(hashlib.new(algorithm, data).digest()).decode()


def encode_record(headers: Mapping[str, str], block: bytes, level: int = 1) -> bytes:
    """Encode a record as one gzip member, adding the content length and block digest headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


def read_records(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Record]:
    """Yield records from a seekable stream in order, holding one in memory at a time.

    A corrupt member yields a record with an ``error``, and reading resumes at the next member.
    """
    offset, pending = 0, b""
    while pending := pending or stream.read(chunk_bytes):
        try:
            member, size, pending = _inflate_member(stream, pending, chunk_bytes)
        except (zlib.error, EOFError):
            yield Record(offset, {}, None, "damaged gzip member")
            offset, pending = _seek_member(stream, offset + 1, chunk_bytes), b""
        else:
            yield from _parse_member(member, offset)
            offset += size


def _inflate_member(
    stream: BinaryIO, chunk: bytes, chunk_bytes: int
) -> tuple[bytes, int, bytes]:
    """Decompress the member starting at ``chunk``; return (data, compressed size, unused bytes)."""
    inflater = zlib.decompressobj(_GZIP_WBITS)
    parts, size = [], 0
    while chunk:
        parts.append(inflater.decompress(chunk))
        size += len(chunk)
        if inflater.eof:
            return (
                b"".join(parts),
                size - len(inflater.unused_data),
                inflater.unused_data,
            )
        chunk = stream.read(chunk_bytes)
    raise EOFError


def _seek_member(stream: BinaryIO, offset: int, chunk_bytes: int) -> int:
    """Seek to the next gzip header at or after ``offset``, or to EOF, and return the position."""
    stream.seek(offset)
    window = b""
    while chunk := stream.read(chunk_bytes):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if _GZIP_MAGIC in window:
            stream.seek(stream.tell() - len(window) + window.index(_GZIP_MAGIC))
            break
    return stream.tell()


def _parse_member(member: bytes, offset: int) -> Iterator[Record]:
    """Yield every record in a member, since a writer may compress several together."""
    start = 0
    while start < len(member):
        header_end = member.find(_BLANK_LINE, start)
        if header_end < 0 or not member.startswith(b"WARC/", start):
            yield Record(offset, {}, None, "no record header")
            return
        headers = _parse_headers(member[start:header_end])
        length = headers.get("content-length", "")
        block_start = header_end + len(_BLANK_LINE)
        is_number = re.fullmatch("[0-9]{1,18}", length)
        block_end = block_start + int(length) if is_number else len(member)
        if not member.startswith(_BLANK_LINE, block_end):
            yield Record(offset, headers, None, "wrong content length")
            return
        yield _verify_record(offset, headers, member[block_start:block_end])
        start = block_end + len(_BLANK_LINE)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _verify_record(offset: int, headers: dict[str, str], block: bytes) -> Record:
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    # Skip the payload check for revisits: their digest refers to another record's payload.
    expected_digest = (
        None
        if headers.get("warc-type") == "revisit"
        else headers.get("warc-payload-digest")
    )
    if not _matches(headers.get("warc-block-digest"), block):
        return Record(offset, headers, payload, "wrong block digest")
    if not _matches(expected_digest, payload):
        return Record(offset, headers, payload, "wrong payload digest")
    return Record(offset, headers, payload, None)


def _matches(expected_digest: str | None, data: bytes) -> bool:
    if expected_digest is None:
        return True
    label, _, value = expected_digest.partition(":")
    algorithm = label.lower().replace("-", "")
    return algorithm in _DIGEST_ALGORITHMS and (
        value.upper().rstrip("=") == digest(data, algorithm).rstrip("=")
        or value.lower() == hashlib.new(algorithm, data).hexdigest()
    )
