"""Tests comparing SimHash fingerprints, the trie join and connected components with brute-force references."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from quickhook.llm import queries
from quickhook.llm.components import connected_components
from quickhook.llm.hamming_trie import find_near_duplicate_edges
from quickhook.llm.simhash import drop_near_duplicates, near_duplicates
from quickhook.operators.lookup import Lookup
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_documents,
    to_multiset,
    create_documents_df,
    lowercase_ascii,
    prose,
    split_words,
)
from tests.support import create_dataframe


def compute_reference_simhash(text):
    words = split_words(lowercase_ascii(text))
    shingles = Counter(
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    bit_counts = np.array(list(shingles.values())) @ (
        hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
    )
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > shingles.total())
    )


def to_signed_int64(number):
    return (number + 2**63) % 2**64 - 2**63


def find_near_duplicate_pairs(fingerprints, max_distance):
    values = np.array(sorted(set(fingerprints)))
    distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
    return values[np.argwhere((distances <= max_distance) & (distances > 0))].tolist()


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        smaller, larger = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return {
        frozenset(nodes)
        for nodes in {id(nodes): nodes for nodes in components.values()}.values()
    }


def group_near_duplicates(rows):
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    component_ids = {
        node: min(nodes)
        for nodes in find_connected_components(
            find_near_duplicate_pairs(fingerprints, 2)
        )
        for node in nodes
    }
    groups = defaultdict(list)
    for (doc_id, text), fingerprint in zip(rows, fingerprints):
        groups[component_ids.get(fingerprint, fingerprint)].append(
            (doc_id, fingerprint, text)
        )
    return [
        sorted(group, key=lambda row: (row[0] is None, row[:2]))
        for group in groups.values()
    ]


def test_components_of_edge_case_rows_match_brute_force(odd, any_plan):
    groups = group_near_duplicates(EDGE_CASE_ROWS)
    expected = [
        (*row[:2], group[0][0], len(group), row == group[0])
        for group in groups
        for row in group
    ]
    assert to_multiset(near_duplicates(odd)) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(odd, nothing):
    assert_documents(
        drop_near_duplicates(odd),
        [group[0][::2] for group in group_near_duplicates(EDGE_CASE_ROWS)],
    )
    assert drop_near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_trie_join_preserves_connectivity_with_skewed_fingerprints(
    spark, as_if_large, max_distance
):
    rng = random.Random(max_distance)

    def flip_random_bits(value, n_bits, n_flips):
        return to_signed_int64(
            value ^ sum(1 << bit for bit in rng.sample(range(n_bits), n_flips))
        )

    seeds = [0, -1, *(to_signed_int64(rng.getrandbits(64)) for _ in range(150))]
    variants = [
        flip_random_bits(seed, 64, n_flips)
        for seed in seeds
        for n_flips in (0, 1, 2, 3, 4)
    ]
    fingerprints = sorted(
        {
            *variants,
            *(flip_random_bits(seeds[2], 28, rng.randint(2, 5)) for _ in range(400)),
        }
    )
    lookup = Lookup.of(
        create_dataframe(
            spark, [(value,) for value in fingerprints], fingerprint="bigint"
        )
    )
    assert find_connected_components(
        find_near_duplicate_edges(lookup, max_distance).collect()
    ) == find_connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance)
    )


def test_distributed_contraction_handles_long_chain_and_star_graph(spark, as_if_large):
    edges = [
        *zip(range(1500), range(1, 1501)),
        *((-1, -leaf) for leaf in range(2, 900)),
        (2**62, -(2**63)),
    ]
    components = defaultdict(set)
    for node, root in connected_components(
        create_dataframe(spark, edges, a="bigint", b="bigint")
    ).collect():
        components[root].add(node)
    assert set(map(frozenset, components.values())) == find_connected_components(edges)


def test_near_duplicate_report_matches_brute_force(spark, tmp_path):
    rng = random.Random(3)
    originals = [prose(rng, 400) for _ in range(8)]
    rows = list(
        enumerate(
            text + prose(rng, n_added)
            for text in originals
            for n_added in (0, 1, 2, 4, 8, 100)
        )
    )
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    groups = group_near_duplicates(rows)
    assert any(
        len({fingerprint for _, fingerprint, _ in group}) > 1 for group in groups
    )
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", group[0][0])
        for group in groups
        for doc_id, fingerprint, _ in group
    ]
    report_df = queries.near_duplicate_groups(spark, str(tmp_path))
    assert to_multiset(
        report_df.select("doc_id", "fingerprint", "component_id")
    ) == to_multiset(expected)
