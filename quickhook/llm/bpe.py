"""Byte-level BPE encoding and decoding with a given table of merge ranks. Requires no shuffle."""

from __future__ import annotations

import base64
import heapq
import os
import struct
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quickhook.llm.pieces import code_point_kinds, pretokenize
from quickhook.llm.texts import (
    WorkerCache,
    TextBatch,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    apply_text_kernel,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

Ranks = Mapping[bytes, int]


def read_ranks(name: str, folder: str | None = None) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a `.tiktoken` file. Ranks are ids; `folder` defaults to `$TOKENIZER_DIR`."""
    lines = (
        Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Tokenize each document into `doc_id`, `token_ids` and `offsets` (each token's start byte in the UTF-8 text).

    There are no special tokens. Null or empty texts yield no tokens, long texts are not truncated, and duplicate rows
    are each encoded. Each distinct piece in a batch is merged once, and the results are cached per worker.
    """
    encoder = _make_encoder(ranks)
    lengths = np.diff(TextBatch.of(_vocabulary(ranks)).bounds)

    def encode_batch(texts: TextBatch) -> pa.StructArray:
        ids, bounds = encoder(texts)
        offsets = sizes_to_offsets(lengths.take(ids))[:-1] - np.repeat(
            texts.bounds[:-1], np.diff(bounds)
        )
        return to_struct_array(
            token_ids=to_list_array(ids, bounds),
            offsets=to_list_array(offsets.astype(np.int32), bounds),
        )

    tokens = apply_text_kernel(encode_batch, "token_ids array<int>, offsets array<int>")
    return docs.select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.*")


def decode(token_ids: Column | str, ranks: Ranks) -> Column:
    """Decode arrays of token ids to bytes. A null array yields empty bytes; an out-of-vocabulary id fails the job."""
    decoder = _make_decoder(ranks)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decoder(
            id_lists.flatten(),
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
        )

    return F.arrow_udf(decode_batch, "binary")(token_ids)


def round_trip(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode and decode each document in one worker, returning `doc_id`, `token_ids`, `packed_ids` and `decoded`.

    Packed ids are little-endian unsigned 32-bit integers, the format that training jobs memory-map. Rows are
    handled as in `encode`, so a null text has no ids and decodes to empty bytes.
    """
    encoder = _make_encoder(ranks)
    decoder = _make_decoder(ranks)

    def round_trip_batch(texts: TextBatch) -> pa.StructArray:
        ids, bounds = encoder(texts)
        packed = TextBatch(ids.view(np.uint8), 4 * bounds).to_arrow()
        return to_struct_array(
            token_ids=to_list_array(ids, bounds),
            packed_ids=packed,
            decoded=decoder(ids, bounds),
        )

    tokens = apply_text_kernel(
        round_trip_batch, "token_ids array<int>, packed_ids binary, decoded binary"
    )
    return docs.select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.*")


def merge_pairs(ranks: Ranks, piece: bytes) -> bytes:
    """Apply all BPE merges to one piece, lowest rank first and leftmost on ties, and return its packed token ids.

    A heap keeps this O(n log n) in the piece length. Stale heap entries are skipped.
    """
    if piece in ranks:
        return struct.pack("<I", ranks[piece])
    size, get_rank = len(piece), ranks.get
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if (
            start > 0
            and (rank := get_rank(piece[prev_starts[start] : end])) is not None
        ):
            heapq.heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    ids = [ranks[piece[start:end]] for start, end in enumerate(ends) if end]
    return struct.pack(f"<{len(ids)}I", *ids)


def _make_encoder(ranks: Ranks) -> Callable[[TextBatch], tuple[np.ndarray, np.ndarray]]:
    """Build a kernel that returns a batch's token ids as a flat array, with each text's bounds in that array."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("byte-level BPE needs a rank for each of the 256 bytes")
    tables = SparkSession.active().sparkContext.broadcast(
        (dict(ranks), code_point_kinds())
    )
    cache = WorkerCache()

    def encoder(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        ranks, char_classes = tables.value
        pieces, piece_bounds = pretokenize(texts, char_classes)
        distinct_pieces, indices = pieces.distinct()
        merged = pa.array(
            cache.map(partial(merge_pairs, ranks), distinct_pieces.to_list()),
            pa.large_binary(),
        )
        packed = TextBatch.of(merged.take(indices))
        return packed.data.view("<i4"), packed.bounds[piece_bounds] // 4

    return encoder


def _make_decoder(
    ranks: Ranks,
) -> Callable[[np.ndarray | pa.Array, np.ndarray], pa.Array]:
    """Build a kernel that decodes token ids back to each text's bytes."""
    vocabulary = SparkSession.active().sparkContext.broadcast(_vocabulary(ranks))

    def decoder(ids: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
        tokens = vocabulary.value.take(ids)
        if tokens.null_count:
            raise ValueError("some ids are not in the vocabulary")
        tokens = TextBatch.of(tokens)
        return TextBatch(tokens.data, tokens.bounds[bounds]).to_arrow()

    return decoder


def _vocabulary(ranks: Ranks) -> pa.LargeBinaryArray:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary()
    )
