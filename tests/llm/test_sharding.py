"""Tests for sharding: load balancing, co-location of duplicates and slot assignment."""

import random
import zlib

import numpy as np
import pytest

from quickhook.llm import queries
from quickhook.llm.sharding import (
    LOAD_WEIGHTS,
    LOAD_COLUMNS,
    assign_shards,
    pack_bins,
    assign_groups_to_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_documents,
    to_multiset,
    create_documents_df,
    prose,
    split_words,
)
from tests.support import LARGE_DATA_SETTINGS, column, settings


def assert_contiguous_slots(assignments):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_pack_bins_picks_bin_with_capacity_in_matching_dimension():
    capacity = np.array([[1.0, 0.0, 0.0], [0.0, 0.0, 9.0], [0.0, 0.0, 9.0]])
    assert pack_bins(
        np.array([[0.0, 0.0, 5.0], [0.5, 0.0, 0.0], [0.0, 0.0, 4.0]]), capacity
    ).tolist() == [1, 0, 2]


def test_pack_bins_matches_reference_implementation():
    def weighted_dot(load, capacity):
        return sum(
            weight * demand * free
            for weight, demand, free in zip(LOAD_WEIGHTS, load, capacity)
        )

    loads = np.random.default_rng(1).lognormal(size=(300, 3))
    capacities = [list(loads.sum(0) / 7) for _ in range(7)]
    expected = {}
    for item, load in sorted(
        enumerate(loads), key=lambda pair: -weighted_dot(pair[1], [1, 1, 1])
    ):
        expected[item] = best_shard = max(
            range(7), key=lambda shard: weighted_dot(load, capacities[shard])
        )
        capacities[best_shard] = [
            free - demand for free, demand in zip(capacities[best_shard], load)
        ]
    assert (
        dict(enumerate(pack_bins(loads, np.tile(loads.sum(0) / 7, (7, 1))))) == expected
    )


@pytest.mark.parametrize("n_copies", [20, 100, 101])
def test_shards_stay_balanced_with_skewed_duplicate_group(spark, n_copies):
    text_expr = f"IF(id < {n_copies}, repeat('long ', 2000), id || repeat(' word', pmod(hash(id), 400)))"
    assignments = assign_shards(
        spark.range(4000).selectExpr("id AS doc_id", f"{text_expr} AS text"), 40
    ).toPandas()
    sizes = assignments.groupby("shard")["size"].sum()
    assert len(sizes) == 40 and sizes.max() < 1.02 * sizes.mean()


def test_edge_case_rows_get_unique_slots_and_duplicates_share_a_shard(odd):
    sharded_df = assign_shards(odd, 5)
    expected = [
        (doc_id, len((text or "").encode()) + 16, len(split_words(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(sharded_df.select("doc_id", "size", "n_tokens")) == to_multiset(
        expected
    )
    assignments = sharded_df.selectExpr(
        "shard", "slot", "hex(digest) AS digest"
    ).toPandas()
    assert (
        set(assignments.shard) == set(range(5))
        and assignments.groupby("digest").shard.nunique().max() == 1
    )
    assert_contiguous_slots(assignments)


def test_parallel_packing_balances_all_loads_and_splits_oversized_group(
    spark, as_if_large
):
    rng = random.Random(9)
    texts = [prose(rng, int(rng.lognormvariate(3, 1)) + 3) for _ in range(3000)]
    texts += texts[:200] + [prose(rng, 30)] * 1600
    assignments = (
        assign_shards(create_documents_df(spark, list(enumerate(texts))), 4)
        .orderBy("doc_id")
        .toPandas()
    )
    loads = assignments.groupby("shard").agg(
        {"size": "sum", "n_tokens": "sum", "slot": "count"}
    )
    assert (loads.max() / loads.min() < [1.01, 1.02, 1.05]).all()
    assert (
        assignments.shard[:200].tolist() == assignments.shard[3000:3200].tolist()
        and assignments.shard[3200:].nunique() == 4
    )
    assert_contiguous_slots(assignments)


@pytest.mark.parametrize("n_docs", [12_000, 150_000])
def test_shards_stay_balanced_at_high_shard_count(spark, as_if_large, n_docs):
    text_expr = "id || repeat(' word', int(exp(pmod(hash(id), 400) / 100)))"
    sharded_df = assign_shards(
        spark.range(n_docs).selectExpr("id AS doc_id", f"{text_expr} AS text"), 150
    )
    sizes = column(sharded_df.groupBy("shard").sum("size"), "sum(size)")
    assert len(sizes) == 150 and max(sizes) < 1.02 * min(sizes)


def test_heavily_skewed_groups_are_spread_across_shards(spark):
    load_template = "IF(id % 2000 = 0, 1 / 300, 1 / 6e7) AS {}"
    groups_df = spark.range(120_000).selectExpr(
        "binary(string(id)) AS digest",
        "0L AS piece",
        *map(load_template.format, LOAD_COLUMNS),
    )
    sharded_df = assign_groups_to_shards(groups_df, 20).join(
        groups_df, ["digest", "piece"]
    )
    sizes = column(sharded_df.groupBy("shard").sum("size"), "sum(size)")
    assert len(sizes) == 20 and max(sizes) < 1.01 * min(sizes)


def test_assignments_are_independent_of_partitioning_and_query_plan(spark):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "repeat('a ', pmod(hash(id), 50)) || id % 3500 AS text"
    )
    expected = to_multiset(assign_shards(docs, 3).select("doc_id", "shard", "slot"))
    with settings(spark, LARGE_DATA_SETTINGS):
        assert (
            to_multiset(
                assign_shards(docs.repartition(5), 3).select("doc_id", "shard", "slot")
            )
            == expected
        )


def test_write_shards_preserves_all_rows(spark, odd, tmp_path):
    write_shards(odd, 3, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_documents(written_df.select("document.*"), EDGE_CASE_ROWS)
    assert_contiguous_slots(written_df.select("shard", "slot").toPandas())


def test_assign_shards_handles_empty_input(nothing):
    assert assign_shards(nothing, 3).count() == 0


def test_report_satisfies_sharding_invariants(spark, corpus_folder, corpus_sql):
    assignments = (
        queries.shard_places(spark, corpus_folder).orderBy("doc_id").toPandas()
    )
    texts = corpus_sql("SELECT text FROM documents ORDER BY doc_id")["text"].to_pylist()
    assert assignments.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in texts
    ]
    sizes = assignments.groupby("shard")["size"].sum()
    assert len(sizes) == queries.N_SHARDS and sizes.max() < 1.03 * sizes.min()
    assert_contiguous_slots(assignments)
