"""Deduplication that avoids shuffling rows known to be unique.

`distinct` shuffles every column of every row, even though nearly all rows in a feed are unique. This module shuffles
only a hash of the key, packed into about three bytes. Duplicate hashes are flagged in a bitmap, and only the flagged
rows are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quickhook.functions.expressions import aggregate, derive
from quickhook.models.packing import pack, unpack
from quickhook.sources.scratch import checkpoint

# Maximum size of the broadcast bitmap, in 64-bit words. The false positive rate rises as it fills up.
BITMAP_WORDS = 2**21

# Hashes are truncated to this many bits. With a billion keys, about one in a thousand is a false positive.
HASH_BITS = 40

# Approximate number of hashes a task buffers before sorting and packing them.
HASHES_AT_ONCE = 4_000_000

_BIT_MASK = "shiftleft(1L, int(_hash & 63))"


def split_by_repeats(
    rows: DataFrame, key: Sequence[str], known: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `key` is definitely unique across `rows` and `known`, and possible duplicates.

    Both outputs preserve partitioning and row order. Each scans `rows` separately, so the input should be materialized.
    """
    hash_expr = (
        f"shiftrightunsigned(xxhash64({', '.join(key)}), {64 - HASH_BITS}) AS _hash"
    )
    hashes = rows.selectExpr(hash_expr)
    word_index = f"pmod(shiftright(_hash, 6), {BITMAP_WORDS})"
    if known is not None:
        dtypes = dict(rows.dtypes)
        known_keys = known.selectExpr(
            *[f"try_cast({name} AS {dtypes[name]}) AS {name}" for name in key]
        )
        hashes = hashes.union(known_keys.selectExpr(hash_expr))
    bitmap = checkpoint(
        aggregate(
            derive(_find_duplicate_hashes(hashes), _word=word_index),
            ["_word"],
            _bits=f"bit_or({_BIT_MASK})",
        )
    )
    flagged = derive(rows.selectExpr("*", hash_expr), _word=word_index).join(
        bitmap.hint("broadcast"), "_word", "left"
    )
    unique_rows, possible_duplicates = (
        flagged.filter(f"(coalesce(_bits, 0) & {_BIT_MASK}) {op} 0")
        for op in ("=", "!=")
    )
    return unique_rows.select(*rows.columns), possible_duplicates.select(*rows.columns)


def deduplicate(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop exact duplicates from `rows`, which should be materialized.

    Rows that share a `key` but differ in other columns are all kept; they only add to the comparison cost.
    """
    unique_rows, possible_duplicates = split_by_repeats(rows, key)
    return unique_rows.union(possible_duplicates.distinct())


def _find_duplicate_hashes(hashes: DataFrame) -> DataFrame:
    """Return the hashes that occur more than once. Hashes are range-partitioned and delta-encoded for the shuffle."""
    spark = hashes.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    bounds = np.arange(1, n_partitions) * (2**HASH_BITS // n_partitions)
    flush_threshold = HASHES_AT_ONCE

    def encode_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(buffer), return_counts=True)
        # Two occurrences are enough to detect a duplicate.
        values = values.repeat(np.minimum(counts, 2))
        ranges = {
            partition_id: chunk
            for partition_id, chunk in enumerate(
                np.split(values, values.searchsorted(bounds))
            )
            if len(chunk)
        }
        encoded = [pack(np.diff(chunk, prepend=0)) for chunk in ranges.values()]
        return pa.record_batch(
            [pa.array(list(ranges), pa.int32()), pa.array(encoded, pa.binary())],
            ["part", "gaps"],
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(np.array(batch["_hash"]))
            if (n_buffered := n_buffered + len(batch)) >= flush_threshold:
                yield encode_buffer(buffer)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield encode_buffer(buffer)

    def find_duplicates(group: pa.Table) -> pa.Table:
        decoded = [
            unpack([deltas], np.dtype(np.int64)).cumsum()
            for deltas in group["gaps"].to_pylist()
        ]
        values = np.sort(np.concatenate(decoded))
        return pa.table({"_hash": np.unique(values[1:][values[1:] == values[:-1]])})

    encoded = hashes.mapInArrow(
        encode_batches, "part int, gaps binary"
    ).repartitionById(n_partitions, "part")
    return encoded.groupBy("part").applyInArrow(find_duplicates, "_hash bigint")
