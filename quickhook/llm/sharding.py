"""Balance shards by bytes, tokens and rows simultaneously using vector bin packing.

Identical texts form a group, whose load is a vector of those three metrics. Groups are assigned, largest first, to the
shard that maximizes the dot product of their load and its remaining capacity (Panigrahy et al., 2011).

This heuristic is sequential, so groups are partitioned into parallel lanes, each packing its own slice of the capacity.
A lane stays balanced only if no group exceeds a slice. Each lane therefore covers a small band of shards, with hundreds
of groups per shard, and groups are packed in a few tiers of similar weight. Each tier fills the capacity left by the
heavier tiers.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quickhook.functions.expressions import aggregate, derive, literal
from quickhook.llm.texts import TEXT, WORD_PATTERN, sizes_to_offsets
from quickhook.operators.lookup import Lookup
from quickhook.operators.sequence import number_rows
from quickhook.sources.scratch import checkpoint, checkpoint_with_metrics

RECORD_OVERHEAD_BYTES = 16

# Load dimensions and their weights in the dot product. Byte size takes priority when they conflict.
LOAD_COLUMNS = ("size", "n_tokens", "n_rows")
LOAD_WEIGHTS = (100.0, 30.0, 1.0)

# Group weights within a tier differ by at most TIER_RATIO. A full lane has more than that many groups per shard.
TIER_RATIO = 256
GROUPS_PER_SLICE = 400
SHARDS_PER_BAND = 64

# Fractional part of the golden ratio in 64-bit fixed point. Its multiples form a low-discrepancy sequence in [0, 1).
GOLDEN_RATIO_STEP = np.uint64(0x9E3779B97F4A7C15)

# Oversized groups are split into pieces of at most this fraction of a shard, or into single rows. A shard containing
# only duplicates of one text could not be balanced in all three dimensions.
PIECE_SHARE = 1 / 16

DIGEST = f"unhex(sha2({TEXT}, 256))"
ITEM_KEY = ["digest", "piece"]


def assign_shards(
    docs: DataFrame, n_shards: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Return `doc_id`, `digest`, `size`, `n_tokens`, `shard`, `slot` and the `carry` expressions for each row.

    Size is the UTF-8 byte length plus 16, and tokens are words. `slot` is the zero-based row index within a shard,
    ordered by ID. Identical texts, including null and empty ones, share a shard unless their combined load exceeds the
    target shard load by more than the largest document. Splitting depends only on load, not on the duplicate count.
    Ties go to the lowest shard ID. The text itself is never shuffled.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    doc_loads = docs.selectExpr(
        "doc_id",
        f"{DIGEST} AS digest",
        f"octet_length({TEXT}) + {RECORD_OVERHEAD_BYTES}L AS size",
        f"bigint(regexp_count({TEXT}, {literal(WORD_PATTERN)})) AS n_tokens",
        "1L AS n_rows",
        f"struct({', '.join(carry)}) AS carried",
    )
    metric_exprs = {
        f"{agg}_{column}": f"coalesce({agg}({column}), 0)"
        for agg in ("sum", "max")
        for column in LOAD_COLUMNS
    }
    rows, corpus_stats = checkpoint_with_metrics(doc_loads, **metric_exprs)
    target_load = {
        column: max(corpus_stats[f"sum_{column}"], 1) / n_shards
        for column in LOAD_COLUMNS
    }
    rows = _split_large_groups(rows, target_load, corpus_stats)
    items = aggregate(
        rows,
        ITEM_KEY,
        **{
            column: f"sum({column}) / {literal(target_load[column])}"
            for column in LOAD_COLUMNS
        },
    )
    assigned = Lookup.of(assign_groups_to_shards(items, n_shards)).attach(
        rows, ITEM_KEY, spread="doc_id"
    )
    return _with_slots(assigned).select(
        "doc_id", "digest", "size", "n_tokens", "shard", "slot", "carried.*"
    )


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write each row as a `document` struct with its `slot` to Parquet, partitioned by `shard`. `path` must not exist."""
    join_key_expr = f"struct(doc_id, {DIGEST} AS digest) AS identity"
    deduplicated = docs.selectExpr(
        join_key_expr, "struct(*) AS document"
    ).dropDuplicates(["identity"])
    assignments = assign_shards(docs, n_shards).selectExpr(
        "struct(doc_id, digest) AS identity", "shard", "slot"
    )
    rows = (
        assignments.join(deduplicated, "identity")
        .drop("identity")
        .repartitionByRange("shard", "slot")
    )
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def assign_groups_to_shards(items: DataFrame, n_shards: int) -> DataFrame:
    """Assign a `shard` to each `ITEM_KEY`, given its `LOAD_COLUMNS` as fractions of a shard's capacity.

    Only per-shard loads, not the items, are collected to the driver.
    """
    weighted = derive(items, weight=f"greatest({', '.join(LOAD_COLUMNS)})")
    ranked, _ = number_rows(weighted.orderBy(F.desc("size"), *ITEM_KEY), "rank")
    ranked = derive(ranked, tier=f"greatest(floor(-log({TIER_RATIO}, weight)), 0)")
    capacity = np.ones((n_shards, len(LOAD_COLUMNS)))
    assignments = ranked.where("false").selectExpr(*ITEM_KEY, "0 AS shard")
    for tier, n_items in sorted(aggregate(ranked, ["tier"], n="count(*)").collect()):
        packed = checkpoint(
            _pack_tier(
                ranked.where(f"tier = {tier}"),
                n_items,
                capacity.round(9).clip(min=1e-9),
            )
        )
        for shard, *load in aggregate(
            packed, ["shard"], **{column: f"sum({column})" for column in LOAD_COLUMNS}
        ).collect():
            capacity[shard] -= load
        assignments = assignments.union(packed.select(*ITEM_KEY, "shard"))
    return assignments


def pack_bins(loads: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Return the bin index for each row of `loads`. `capacity` has one row per bin."""
    weighted = loads * LOAD_WEIGHTS
    remaining = capacity.copy()
    bins = np.empty(len(loads), np.int32)
    for item in np.argsort(-weighted.sum(1), kind="stable"):
        bins[item] = best_bin = (remaining @ weighted[item]).argmax()
        remaining[best_bin] -= loads[item]
    return bins


def _split_large_groups(
    rows: DataFrame, target_load: dict[str, float], corpus_stats: Row
) -> DataFrame:
    """Add a `piece` column that subdivides oversized groups. Fewer than `3 * n_shards` groups are ever split."""
    groups = aggregate(
        rows, ["digest"], **{column: f"sum({column})" for column in LOAD_COLUMNS}
    )
    is_oversized = " OR ".join(
        f"{column} > {literal(target_load[column] + corpus_stats[f'max_{column}'])}"
        for column in LOAD_COLUMNS
    )
    weight = f"greatest({', '.join(f'{column} / {literal(target_load[column] * PIECE_SHARE)}' for column in LOAD_COLUMNS)})"
    n_pieces = f"ceil(n_rows / greatest(floor(n_rows / {weight}), 1)) AS n_pieces"
    piece_counts = Lookup.of(groups.where(is_oversized).selectExpr("digest", n_pieces))
    if not piece_counts.n_rows:
        return derive(rows, piece="0L")
    joined = rows.join(piece_counts.rows.hint("broadcast"), "digest", "left")
    numbered, _ = number_rows(
        joined.where("n_pieces IS NOT NULL").orderBy("digest", "doc_id"), "piece"
    )
    unsplit = derive(joined.where("n_pieces IS NULL"), piece="0L")
    return unsplit.unionByName(derive(numbered, piece="piece % n_pieces")).drop(
        "n_pieces"
    )


def _pack_tier(items: DataFrame, n_items: int, capacity: np.ndarray) -> DataFrame:
    """Return each item with its load and `shard`, filling bands and their shards in proportion to remaining `capacity`.

    Items are distributed by their size `rank` so that every lane gets the same mix of large and small items.
    """
    bands = np.array_split(
        np.arange(len(capacity)), -(-len(capacity) // SHARDS_PER_BAND)
    )
    band_shares = (
        np.array([capacity[band, 0].sum() for band in bands]) / capacity[:, 0].sum()
    )
    lane_offsets = sizes_to_offsets(
        np.maximum(
            n_items * band_shares // (GROUPS_PER_SLICE * len(bands[0])), 1
        ).astype(int)
    )
    cumulative_shares = np.append(0, band_shares.cumsum())

    def assign_lanes(ranks: pa.Array) -> pa.Array:
        quantiles = ranks.to_numpy().astype(np.uint64) * GOLDEN_RATIO_STEP / 2.0**64
        return pa.array(
            np.interp(quantiles, cumulative_shares, lane_offsets)
            .astype(int)
            .clip(max=lane_offsets[-1] - 1)
        )

    def pack_lane(key: tuple[int], lane_pdf: pd.DataFrame) -> pd.DataFrame:
        band = bands[np.searchsorted(lane_offsets, key[0], side="right") - 1]
        lane_pdf = lane_pdf.sort_values("rank")[[*ITEM_KEY, *LOAD_COLUMNS]]
        loads = lane_pdf[list(LOAD_COLUMNS)].to_numpy()
        return lane_pdf.assign(
            shard=band[
                pack_bins(loads, capacity[band] / capacity[band].sum(0) * loads.sum(0))
            ]
        )

    with_lanes = items.select(
        *ITEM_KEY,
        *LOAD_COLUMNS,
        "rank",
        F.arrow_udf(assign_lanes, "long")("rank").alias("lane"),
    )
    return with_lanes.groupBy("lane").applyInPandas(
        pack_lane,
        items.selectExpr(*ITEM_KEY, *LOAD_COLUMNS, "int(NULL) AS shard").schema,
    )


def _with_slots(rows: DataFrame) -> DataFrame:
    """Add the per-shard row index `slot`. One distributed sort avoids processing a whole shard in a single task."""
    numbered, _ = number_rows(
        rows.orderBy("shard", F.asc_nulls_last("doc_id"), "digest"), "place"
    )
    shard_offsets = aggregate(numbered, ["shard"], first_place="min(place)")
    return derive(
        numbered.join(shard_offsets.hint("broadcast"), "shard"),
        slot="place - first_place",
    )
