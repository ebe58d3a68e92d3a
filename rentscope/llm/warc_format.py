"""Serialization of WARC records (ISO 28500) and their recovery from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_INFLATE_CHUNK_BYTES = 1 << 14
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER_OR_VERSION_LINE = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_HEADER = re.compile(
    _VERSION_LINE.pattern + rb"((?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n)++)\r\n"
)


class ScanEntry(NamedTuple):
    """A record, or a quarantined gap if ``problem`` is set, of ``length`` bytes at ``offset``.

    Inside a gzip member, that range covers the compressed member and ``inner_offset`` is the
    position in its decompressed data.
    """

    offset: int
    length: int
    inner_offset: int | None = None
    problem: str | None = None
    fields: dict[str, str] | None = None
    http_header: str | None = None
    payload: bytes | None = None


class _CorruptDataError(Exception):
    """Raised when a record or gzip member fails validation."""


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest for a WARC digest field."""
    return "sha1:" + base64.b32encode(digest).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and adding the block's digest and length."""
    integrity_fields = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    all_fields = {**fields, **integrity_fields}
    lines = [
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _check_digest(fields: dict[str, str], name: str, content: bytes) -> None:
    """Verify ``content`` against a base32 or hex digest field, if present and supported."""
    label, _, expected = fields.get(name, "").partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        encodings = base64.b32encode(digest).decode().rstrip("="), digest.hex().upper()
        if expected.upper().rstrip("=") not in encodings:
            raise _CorruptDataError(f"wrong {name}")


def _read_record(data: bytes, offset: int) -> ScanEntry:
    header = _HEADER.match(data, offset)
    if not header:
        raise _CorruptDataError(
            "bad header" if _VERSION_LINE.match(data, offset) else "no version line"
        )
    lines = re.sub(r"\r\n[ \t]+", " ", header[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    fields = {
        name.lower(): value.strip()
        for name, _, value in (s.partition(":") for s in lines)
    }
    for name in _REQUIRED_FIELDS:
        if name not in fields:
            raise _CorruptDataError(f"no {name}")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptDataError("bad content-length")
    end = header.end() + int(fields["content-length"])
    if not data.startswith(_BLANK_LINE, end):
        raise _CorruptDataError(
            "cut off" if end + len(_BLANK_LINE) > len(data) else "wrong content-length"
        )

    block = data[header.end() : end]
    _check_digest(fields, "warc-block-digest", block)
    http_header, payload = None, block
    if fields.get("content-type", "").startswith("application/http"):
        raw_http_header, _, payload = block.partition(_BLANK_LINE)
        http_header = raw_http_header.decode("latin-1")
    # Revisit, partial and transfer-encoded records do not store the exact payload that was hashed.
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    is_transfer_encoded = "transfer-encoding" in (http_header or "").lower()
    if fields["warc-type"] != "revisit" and not is_partial and not is_transfer_encoded:
        _check_digest(fields, "warc-payload-digest", payload)
    length = end + len(_BLANK_LINE) - offset
    return ScanEntry(
        offset, length, fields=fields, http_header=http_header, payload=payload
    )


def _read_member(data: bytes, offset: int) -> tuple[list[ScanEntry], int]:
    """Return a gzip member's entries and end offset. Decompression verifies its CRC and length."""
    decompressor, parts, end = zlib.decompressobj(wbits=31), [], offset
    while not decompressor.eof:
        chunk = data[end : end + _INFLATE_CHUNK_BYTES]
        if not chunk:
            raise _CorruptDataError("cut off")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise _CorruptDataError("bad gzip member") from error
        end += len(chunk) - len(decompressor.unused_data)
    inner = recover_records(b"".join(parts), members=False)
    entries = [
        e._replace(offset=offset, length=end - offset, inner_offset=e.offset)
        for e in inner
    ]
    return entries, end


def recover_records(data: bytes, members: bool = True) -> Iterator[ScanEntry]:
    """Yield an archive's valid records and the gaps between them, in order.

    After a validation failure, search from the next byte for a gzip member or a version line,
    since a corrupt record's length cannot be trusted. Consecutive failures merge into one gap,
    which reports the first error.
    """
    start_pattern = _MEMBER_OR_VERSION_LINE if members else _VERSION_LINE
    position, gap = 0, None
    while position < len(data):
        try:
            if members and data.startswith(_GZIP_MAGIC, position):
                entries, end = _read_member(data, position)
            else:
                entries = [_read_record(data, position)]
                end = position + entries[0].length
        except _CorruptDataError as error:
            gap = gap or ScanEntry(position, 0, problem=str(error))
            next_match = start_pattern.search(data, position + 1)
            position = next_match.start() if next_match else len(data)
            continue
        if gap:
            yield gap._replace(length=position - gap.offset)
        yield from entries
        position, gap = end, None
    if gap:
        yield gap._replace(length=position - gap.offset)
