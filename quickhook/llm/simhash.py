"""Near-duplicate detection with SimHash (Charikar, 2002), linking documents by the Hamming distance of fingerprints."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quickhook.functions.expressions import aggregate, derive
from quickhook.llm.components import connected_components
from quickhook.llm.hamming_trie import find_near_duplicate_edges
from quickhook.llm.selection import mark_ids
from quickhook.llm.texts import (
    TextBatch,
    sizes_to_offsets,
    apply_text_kernel,
    offsets_to_segment_ids,
)
from quickhook.operators.lookup import Lookup
from quickhook.sources.scratch import checkpoint

SEED = 42

# Number of shingles hashed per batch. A batch's per-bit counts must fit in 16 bits.
SHINGLE_BATCH_SIZE = 1 << 13


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the `text` column. A bit is set if over half of the shingles' XXH64 hashes set it.

    Shingles are ASCII-lowercased word n-grams joined by spaces, and every occurrence counts. A text shorter than
    `shingle_words` is a single shingle, and a text with no words has fingerprint 0.
    """
    return apply_text_kernel(
        partial(_fingerprints, shingle_words=shingle_words), "long"
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `component_size` and `kept` for each row.

    Rows are grouped into connected components, with edges between fingerprints within Hamming distance `max_distance`.
    The component ID is its smallest document ID; that row and any repeats of it are marked `kept`. Fingerprints are
    deduplicated before the search.
    """
    rows = checkpoint(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, fingerprint)"
    distinct_fingerprints = Lookup.of(
        aggregate(rows, ["fingerprint"], doc_id="min(doc_id)", n="count(*)")
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    duplicates = distinct_fingerprints.rows.join(roots, "fingerprint", "left").filter(
        "root IS NOT NULL OR n > 1"
    )
    members = checkpoint(derive(duplicates, root="coalesce(root, fingerprint)"))
    components = Lookup.of(
        aggregate(members, ["root"], head=f"min({sort_key})", size="sum(n)")
    )
    component_by_fingerprint = components.attach(
        members, ["root"], spread="fingerprint"
    ).select("fingerprint", "head", "size")
    with_components = Lookup.of(component_by_fingerprint).attach(
        rows, ["fingerprint"], spread="doc_id"
    )
    return with_components.selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(head.doc_id, doc_id) AS component_id",
        "coalesce(size, 1) AS component_size",
        f"head IS NULL OR head = {sort_key} AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per component, with all its columns. Texts without near duplicates are not shuffled."""
    duplicates = near_duplicates(docs, shingle_words, max_distance).filter(
        "component_size > 1"
    )
    rows = mark_ids(
        docs.selectExpr("doc_id", "text", "struct(*) AS whole"), duplicates, "suspect"
    )
    # IDs may not be unique, so key the candidates by both ID and fingerprint.
    join_key = F.struct(
        "doc_id", fingerprint(shingle_words).alias("fingerprint")
    ).alias("identity")
    candidates = rows.filter("suspect").select(join_key, "text", "whole")
    deduplicated = aggregate(
        candidates, ["identity"], whole="min_by(whole, xxhash64(text))"
    )
    dropped_keys = (
        duplicates.filter("NOT kept")
        .selectExpr("struct(doc_id, fingerprint) AS identity")
        .distinct()
    )
    representatives = deduplicated.join(dropped_keys, "identity", "left_anti")
    return (
        rows.filter("NOT suspect")
        .select("whole")
        .union(representatives.select("whole"))
        .select("whole.*")
    )


def _fingerprints(texts: TextBatch, shingle_words: int) -> pa.Array:
    words = texts.lower().words()
    spaced = words.strings.spaced()
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    offsets = sizes_to_offsets(n_shingles)
    text_ids = offsets_to_segment_ids(offsets)
    first_word = np.arange(len(text_ids)) + (words.bounds - offsets)[text_ids]
    starts = spaced.bounds[first_word]
    ends = spaced.bounds[first_word + np.minimum(n_words, shingle_words)[text_ids]] - 1
    data = spaced.data.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(text_ids), SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + SHINGLE_BATCH_SIZE)
        hashes = [
            hash_fn(data[start:end], SEED)
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8)).astype(
            np.uint16
        )
        text_starts = np.flatnonzero(np.diff(text_ids[batch], prepend=-1))
        # Pack four 16-bit counters into each 64-bit addition.
        bit_counts[text_ids[batch][text_starts]] += np.add.reduceat(
            bits.view(np.uint64).reshape(-1, 16), text_starts
        ).view(np.uint16)
    return pa.array(np.packbits(2 * bit_counts > n_shingles[:, None]).view(np.int64))
