"""Flat byte-array representation of texts, and helpers for running vectorized kernels over a text column."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

TEXT = "make_valid_utf8(coalesce(string(text), ''))"
BLANKS = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Approximate input size per kernel call; longer documents are not split. Kernel memory use is a multiple of the input.
BLOCK_BYTES = 1 << 20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * BLOCK_BYTES

# These limits cap each Python worker's cache at about 80 MB.
MEMO_ENTRIES = 500_000
MEMO_KEY_BYTES = 48


def byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


NOT_BLANK = ~byte_lookup_table(BLANKS.encode())
STARTS_CODE_POINT = ~byte_lookup_table(range(0x80, 0xC0))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`, returning 0 for empty segments. The segments must cover all of `values`."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class TextBatch:
    """Byte strings stored in one contiguous buffer. String `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> TextBatch:
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_list(self) -> list[bytes]:
        return self.to_arrow().to_numpy(zero_copy_only=False).tolist()

    def blocks(self) -> Iterator[TextBatch]:
        """Yield consecutive blocks of about `BLOCK_BYTES` without splitting any string."""
        block_starts = np.flatnonzero(
            np.diff(self.bounds[:-1] // BLOCK_BYTES, prepend=-1)
        )
        for start, end in pairwise([*block_starts, len(self)]):
            offsets = self.bounds[start : end + 1]
            yield TextBatch(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def lower(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(
            self.data + (self.data - np.uint8(ord("A")) < 26) * np.uint8(32),
            self.bounds,
        )

    def count(self, byte_table: np.ndarray) -> np.ndarray:
        """Count the bytes in each string that match a table built by `byte_lookup_table`."""
        return sum_segments(byte_table.take(self.data), self.bounds)

    def distinct(self) -> tuple[TextBatch, np.ndarray]:
        """Dictionary-encode the batch, returning the distinct strings and each string's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return TextBatch.of(encoded.dictionary), encoded.indices.to_numpy()

    def spaced(self) -> TextBatch:
        """Return a copy with a space appended to each string."""
        return TextBatch(
            np.insert(self.data, self.bounds[1:], ord(" ")),
            self.bounds + np.arange(len(self) + 1),
        )

    def words(self, alphabet: np.ndarray = NOT_BLANK) -> TokenizedTexts:
        """Tokenize each string into maximal runs of bytes from `alphabet`."""
        in_word = alphabet.take(self.data)
        is_start = np.concatenate([[True], ~in_word])
        is_start[self.bounds] = True
        is_start = is_start[:-1] & in_word
        starts = np.flatnonzero(is_start)
        word_bytes = self.data[in_word]
        strings = TextBatch(
            word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
        )
        return TokenizedTexts(strings, starts, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a text batch. `starts` holds their byte offsets in the source; `bounds` holds per-text word offsets."""

    strings: TextBatch
    starts: np.ndarray
    bounds: np.ndarray


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def apply_text_kernel(
    kernel: Callable[[TextBatch], pa.Array], result_type: str, text_expr: str = TEXT
) -> Column:
    """Apply `kernel` as an Arrow UDF, producing one value per text. `text_expr` must never evaluate to null."""
    limit_arrow_batch_size(SparkSession.active())

    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, TextBatch.of(batch).blocks())

    return F.arrow_udf(map_blocks, result_type)(F.expr(text_expr))


class WorkerCache:
    """Memoizes a function's results for short byte strings.

    The cache is an empty dictionary that is broadcast, so each Python worker keeps its own copy across tasks.
    Losing it only affects performance.
    """

    def __init__(self) -> None:
        self._store = SparkSession.active().sparkContext.broadcast({})

    def map(self, func: Callable[[bytes], Any], keys: list[bytes]) -> list:
        """Apply `func` to each key, reusing cached results. `func` must be the same on every call and never return None."""
        cache = self._store.value
        results = list(map(cache.get, keys))
        if len(cache) > MEMO_ENTRIES:
            cache.clear()
        for index in [index for index, result in enumerate(results) if result is None]:
            key = keys[index]
            results[index] = func(key)
            if len(key) <= MEMO_KEY_BYTES:
                cache[key] = results[index]
        return results
