"""Tests for decompressing individual WARC frames. Records and corruption are synthetic."""

import random

import pytest
import zstandard

from quickhook.llm import warc_format
from quickhook.llm.warc_format import (
    HEAD_BYTES,
    CorruptDataError,
    expand,
    format_record,
    parse_record,
)

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2020-01-01T00:00:00Z",
}


def compress_and_decompress(*chunks, spoil=lambda frame: frame):
    compressor = zstandard.ZstdCompressor(write_checksum=True).compressobj()
    frame = b"".join([*map(compressor.compress, chunks), compressor.flush()])
    return expand(zstandard.ZstdDecompressor(), memoryview(spoil(frame)))


def make_record_of_size(size):
    overhead = len(format_record(HEADERS, bytes(size))) - size
    return format_record(HEADERS, random.Random(size).randbytes(size - overhead))


@pytest.mark.parametrize(
    "size", [900, HEAD_BYTES - 1, HEAD_BYTES, HEAD_BYTES + 1, 5 * HEAD_BYTES]
)
def test_records_of_any_size_round_trip_with_checksum_verification(size):
    record = make_record_of_size(size)
    assert len(record) == size and compress_and_decompress(record) == record
    with pytest.raises(zstandard.ZstdError, match="checksum"):
        compress_and_decompress(
            record, spoil=lambda frame: frame[:-1] + bytes([frame[-1] ^ 1])
        )


@pytest.mark.parametrize("size", [900, HEAD_BYTES, 2 * HEAD_BYTES])
def test_rejects_decompression_bomb_without_fully_decoding_it(size):
    decompressed = compress_and_decompress(
        make_record_of_size(size), *[bytes(HEAD_BYTES)] * 200
    )
    assert len(decompressed) <= max(size, HEAD_BYTES) + 1
    with pytest.raises(CorruptDataError, match="Content-Length"):
        parse_record(decompressed)


def test_rejects_block_exceeding_max_row_size():
    with pytest.raises(CorruptDataError, match="too long"):
        compress_and_decompress(
            b"WARC/1.1\r\nContent-Length: 3000000000\r\n\r\n", bytes(HEAD_BYTES)
        )


def test_reads_long_headers_and_rejects_unterminated_headers():
    record = format_record(
        {**HEADERS, "Remark": "x" * 3 * HEAD_BYTES}, bytes(2 * HEAD_BYTES)
    )
    assert compress_and_decompress(record) == record
    with pytest.raises(CorruptDataError, match="headers are longer"):
        compress_and_decompress(b"WARC/1.1\r\nRemark: ", *[b"x" * HEAD_BYTES] * 200)


def test_rejects_decompression_bomb_in_dictionary_frame():
    frame = warc_format.skippable_frame(
        warc_format.DICTIONARY_MAGIC, zstandard.compress(bytes(100 << 20))
    )
    with pytest.raises(CorruptDataError, match="dictionary is longer"):
        warc_format.create_decoder(memoryview(frame))
