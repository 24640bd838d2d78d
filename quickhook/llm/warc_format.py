"""The `.warc.zst` binary format: WARC records (ISO 28500), one per zstandard frame.

An archive may start with a skippable frame containing the dictionary, optionally compressed, for all later frames.
Concatenated archives each have their own dictionary. Other skippable frames are extensions and are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping

import zstandard

FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
RUN_LENGTH_BLOCK = 1

VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
BLANK_LINE = b"\r\n\r\n"

# Frames are decompressed in chunks of this size until the end of the headers. Spark values are limited to 2 GB.
HEAD_BYTES = 1 << 20
MAX_BLOCK_BYTES = (1 << 31) - HEAD_BYTES

# Decompression bomb limit for headers and dictionaries, which declare no length. Anything larger is treated as corrupt.
MAX_UNDECLARED_BYTES = 32 << 20


class CorruptDataError(ValueError):
    """Raised when the data violates the archive format."""


class TruncatedDataError(CorruptDataError):
    """Raised when the data ends unexpectedly."""


def skippable_frame(magic: int, content: bytes) -> bytes:
    """Build a skippable frame, which standard zstandard decoders ignore."""
    return struct.pack("<II", magic, len(content)) + content


def iter_frames(archive: memoryview) -> Iterator[tuple[int, memoryview]]:
    """Yield each frame's magic number and bytes, using block headers to find boundaries without decompressing."""
    while archive:
        magic = int.from_bytes(archive[:4], "little")
        if magic & ~0xF == SKIPPABLE_MAGIC:
            size = 8 + int.from_bytes(archive[4:8], "little")
        elif magic == FRAME_MAGIC:
            size = _frame_size(archive)
        else:
            raise CorruptDataError("not a zstandard frame")
        if size > len(archive):
            raise TruncatedDataError("the archive ends within a frame")
        yield magic, archive[:size]
        archive = archive[size:]


def create_decoder(dictionary_frame: memoryview) -> zstandard.ZstdDecompressor:
    """Create a decoder that uses the dictionary in an archive's leading frame."""
    content = bytes(dictionary_frame[8:])
    if int.from_bytes(content[:4], "little") == FRAME_MAGIC:
        content = (
            zstandard.ZstdDecompressor()
            .stream_reader(content)
            .read(MAX_UNDECLARED_BYTES + 1)
        )
    if len(content) > MAX_UNDECLARED_BYTES:
        raise CorruptDataError(
            f"the dictionary is longer than {MAX_UNDECLARED_BYTES} bytes"
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def expand(decoder: zstandard.ZstdDecompressor, frame: memoryview) -> bytes:
    """Decompress the record in a frame, stopping just past its declared length even if the frame contains more."""
    with decoder.stream_reader(frame) as reader:
        head = reader.read(HEAD_BYTES)
        if len(head) < HEAD_BYTES:
            return head
        while BLANK_LINE not in head and (chunk := reader.read(HEAD_BYTES)):
            if len(head := head + chunk) > MAX_UNDECLARED_BYTES:
                raise CorruptDataError(
                    f"the headers are longer than {MAX_UNDECLARED_BYTES} bytes"
                )
        _, headers, partial_block = parse_message(head)
        length = declared_length(headers) or 0
        if length > MAX_BLOCK_BYTES:
            raise CorruptDataError(f"a block of {length} bytes is too long for a row")
        return head + reader.read(
            max(length + len(BLANK_LINE) - len(partial_block), 0) + 1
        )


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's digest and length and omitting `headers` whose value is None."""
    block_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    ]
    return b"".join(
        ["\r\n".join([VERSIONS[-1], *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse and validate exactly one complete record. Return its headers, keyed by lowercase name, and its block."""
    version, headers, body = parse_message(record)
    if version not in VERSIONS:
        raise CorruptDataError("no WARC version line")
    if missing := [name for name in MANDATORY_HEADERS if not headers.get(name)]:
        raise CorruptDataError(f"missing header {', '.join(missing)}")
    block = body.removesuffix(BLANK_LINE)
    if len(block) == len(body) or declared_length(headers) != len(block):
        raise CorruptDataError("the block doesn't end where Content-Length says")
    check_digest(headers.get("warc-block-digest"), block, "block")
    return headers, block


def parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its start line, headers and body. Repeated headers are joined with commas."""
    head, _, body = message.partition(BLANK_LINE)
    start_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", head.decode(errors="replace")
    ).split("\r\n")
    headers = {}
    for name, _, value in (line.partition(":") for line in lines):
        name, value = name.strip().lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return start_line, headers, body


def declared_length(headers: Mapping[str, str]) -> int | None:
    """The header Content-Length, if it is a number."""
    value = headers.get("content-length", "")
    return int(value) if re.fullmatch("[0-9]{1,18}", value) else None


def check_digest(
    declared_digest: str | None, content: bytes, content_name: str
) -> None:
    """Verify `content` against a Base16 or Base32 digest such as `sha1:<value>`. Skip None and unknown algorithms."""
    algorithm, _, value = (declared_digest or "").lower().partition(":")
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if value != digest.hex() and value.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptDataError(f"the {content_name} doesn't match its digest")


def _frame_size(archive: memoryview) -> int:
    size = zstandard.frame_header_size(archive)
    while size <= len(archive):
        header = int.from_bytes(archive[size : size + 3], "little")
        size += 3 + (1 if header >> 1 & 3 == RUN_LENGTH_BLOCK else header >> 3)
        if header & 1:
            break
    return size + 4 * zstandard.get_frame_parameters(archive).has_checksum
