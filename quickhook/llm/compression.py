"""Measure the compressed size of short strings using Zstandard dictionary compression."""

from __future__ import annotations

from collections.abc import Callable

import zstandard

# Zstandard skips match search near the end of its input, and stores a block raw unless it saves enough bytes.
# Zero padding avoids both limits with constant overhead. The dictionary uses different padding so the two can't match.
INPUT_PADDING = bytes(32)
DICTIONARY_PADDING = b"\x01" * 8


def make_compressed_size_fn(
    dictionary: bytes, typical_bytes: int
) -> Callable[[bytes], int]:
    """Build a function returning the size, up to a constant, of about `typical_bytes` compressed with `dictionary`."""
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary + DICTIONARY_PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    # The level's default table and window sizes are too small to match against the start of a large dictionary.
    window_log = max(
        (len(zstd_dict) + typical_bytes).bit_length(), zstandard.WINDOWLOG_MIN
    )
    parameters = zstandard.ZstdCompressionParameters.from_level(
        6,
        source_size=typical_bytes,
        dict_size=len(zstd_dict),
        window_log=window_log,
        hash_log=window_log + 1,
        chain_log=window_log,
        strategy=zstandard.STRATEGY_LAZY,
        min_match=4,
        search_log=6,
        write_content_size=False,
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress
    return lambda data: len(compress(data + INPUT_PADDING))
