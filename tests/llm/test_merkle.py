"""Tests for the Merkle manifest against reference trees built entirely in memory."""

import random
from collections import defaultdict
from dataclasses import replace
from hashlib import sha256

import pyarrow as pa
import pytest

from quickhook.functions.expressions import derive
from quickhook.llm import merkle
from quickhook.llm.merkle import Manifest
from quickhook.llm.multiproof import TOP_TREE_ID, Multiproof
from tests.llm.corpus import COLLIDING_COLUMNS, EDGE_CASE_ROWS, to_multiset
from tests.support import create_dataframe

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "source": "string",
    "lang": "string",
    "n_chars": "bigint",
    "text": "string",
}
INTERNAL_COLUMNS = "section serial key tree level position width leaf part entry id presented proof root".split()


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(nodes, arity):
    """Return the root hash and each leaf's proof path as (left siblings, right siblings) per level."""
    paths, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for path, position in zip(paths, positions):
            start = position - position % arity
            path.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], paths


def build_reference_manifest(rows, arity=8):
    """Return the root hash and a (row, leaf, subroot, proof) tuple for each row."""
    sections = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0], leaf_of(row))):
        sections[row[2] is not None, (row[2] or "").encode()].append(row)
    trees = [
        (section_rows, *build_reference_tree(list(map(leaf_of, section_rows)), arity))
        for _, section_rows in sorted(sections.items())
    ]
    root, top_paths = build_reference_tree([subroot for _, subroot, _ in trees], arity)
    return root, [
        (row, leaf_of(row), subroot, (*path, *top_path))
        for (section_rows, subroot, paths), top_path in zip(trees, top_paths)
        for row, path in zip(section_rows, paths)
    ]


def table(spark, rows):
    extra_columns = [
        f"'{name}' AS `{name}`" for name in {*COLLIDING_COLUMNS, *INTERNAL_COLUMNS}
    ]
    return (
        create_dataframe(spark, rows, **DOCUMENT_SCHEMA)
        .selectExpr("*", *extra_columns)
        .repartition(3)
        .checkpoint()
    )


def collect_proofs(proofs_df):
    return to_multiset(
        (row.doc_id, row.leaf, row.subroot, tuple(map(tuple, row.proof)))
        for row in proofs_df.collect()
    )


@pytest.fixture(scope="module")
def rows():
    """Return edge-case rows and about 700 regular rows in more than 8 sections, with sizes 1, 8, 9, 64 and 600+."""
    rng = random.Random(2)
    langs = [
        "lone",
        *["eight"] * 8,
        *["nine"] * 9,
        *["square"] * 64,
        *["en"] * 600,
        *"abcdefghZé😀￿",
        "",
        None,
    ]
    regular_rows = [
        (1000 - 7 * i, "web", lang, i, f"Text {i}") for i, lang in enumerate(langs, 200)
    ]
    edge_case_rows = [
        (doc_id, rng.choice((None, "", "-")), rng.choice((None, "en")), None, text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    return [*regular_rows, *edge_case_rows, *[edge_case_rows[0]] * 30, (None,) * 5]


@pytest.fixture(scope="module")
def manifest(spark, rows):
    return Manifest.build(table(spark, rows))


@pytest.mark.parametrize("arity", [3, 8])
def test_proofs_match_reference_tree(spark, rows, any_plan, monkeypatch, arity):
    monkeypatch.setattr(merkle, "PARTITION_LEAVES", 37)
    root, expected = build_reference_manifest(rows, arity)
    manifest = Manifest.build(table(spark, rows), arity=arity)
    assert manifest.root == root
    assert collect_proofs(manifest.proofs()) == to_multiset(
        (row[0], *rest) for row, *rest in expected
    )


def test_reloaded_manifest_returns_proofs_for_noncontiguous_leaves(
    spark, rows, manifest, tmp_path
):
    manifest.save(f"{tmp_path}/manifest")
    expected = [
        (row[0], *rest)
        for row, *rest in build_reference_manifest(rows)[1]
        if row[0] and row[0] % 11 == 0
    ]
    proofs_df = Manifest.load(spark, f"{tmp_path}/manifest").proofs(
        "doc_id != 0 AND doc_id % 11 = 0"
    )
    assert collect_proofs(proofs_df) == to_multiset(expected)


def test_verify_accepts_original_rows_and_rejects_any_modified_field(
    spark, rows, manifest, any_plan
):
    doc_id, source, lang, n_chars, text = rows[100]
    modified_rows = [
        (doc_id, None, lang, n_chars, text),
        (doc_id, source, "nine", n_chars, text),
        (doc_id, source, lang, n_chars + 1, text),
        (doc_id, source, lang, n_chars, text.lower()),
        (doc_id, source + lang[0], lang[1:], n_chars, text),
    ]
    result_df = manifest.verify(
        table(spark, [*rows, *modified_rows, (10**9, source, lang, n_chars, text)])
    ).checkpoint()
    assert to_multiset(
        result_df.filter("verified").select("doc_id", "leaf")
    ) == to_multiset((row[0], leaf_of(row)) for row in rows)
    rejected_df = derive(
        result_df.filter("NOT verified"), differs="folded_root != root"
    ).select("doc_id", "leaf", "differs")
    assert to_multiset(rejected_df) == to_multiset(
        [
            *[(doc_id, leaf_of(rows[100]), True)] * len(modified_rows),
            (10**9, None, None),
        ]
    )


def test_reconcile_reports_missing_duplicated_and_modified_rows(spark, rows, manifest):
    missing, duplicated, original, *unchanged, null_row = rows
    modified = (*original[:-1], "Altered for the test")
    mismatches_df = manifest.reconcile(
        table(spark, [duplicated, duplicated, modified, *unchanged])
    )
    expected = [(missing, 1, 0), (duplicated, 1, 2), (original, 1, 0), (modified, 0, 1)]
    expected.append((null_row, rows.count(null_row), rows.count(null_row) - 1))
    assert to_multiset(mismatches_df) == to_multiset(
        (row[0], leaf_of(row), *counts) for row, *counts in expected
    )
    assert manifest.reconcile(table(spark, rows)).isEmpty()
    assert manifest.reconcile(
        table(spark, [row for row in rows if row[2] == "nine"]), "section = 'nine'"
    ).isEmpty()
    assert manifest.reconcile(table(spark, [])).count() == len(set(rows))


def test_load_with_trusted_root_ignores_stored_inner_nodes_and_root(
    spark, rows, manifest, tmp_path
):
    replace(manifest, inner=manifest.inner.limit(0), root="made up").save(
        f"{tmp_path}/manifest"
    )
    trusted_manifest = Manifest.load(
        spark, f"{tmp_path}/manifest", trusted_root=manifest.root
    )
    assert [
        row.verified
        for row in trusted_manifest.verify(table(spark, rows[:3])).collect()
    ] == [True] * 3


@pytest.mark.parametrize(
    "forge",
    [
        lambda leaves_df: derive(
            leaves_df, digest="IF(position = 9, unhex(sha2('forged', 256)), digest)"
        ),
        lambda leaves_df: leaves_df.filter("position != 9"),
        lambda leaves_df: leaves_df.filter("section != 'lone'"),
        lambda leaves_df: leaves_df.union(
            derive(leaves_df.filter("section = 'lone'"), width="0L")
        ),
    ],
    ids=["altered leaf", "lost leaf", "lost section", "leaf outside the trees"],
)
def test_load_with_trusted_root_rejects_tampered_leaves(
    spark, manifest, tmp_path, forge
):
    replace(manifest, leaves=forge(manifest.leaves)).save(f"{tmp_path}/forged")
    with pytest.raises(ValueError, match="the leaves of"):
        Manifest.load(spark, f"{tmp_path}/forged", trusted_root=manifest.root)


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark, rows):
    (result,) = (
        Manifest.build(table(spark, rows[:1])).verify(table(spark, rows[:1])).collect()
    )
    assert result.leaf == result.subroot == result.root == leaf_of(rows[0])
    assert result.verified and result.proof == []
    empty_manifest = Manifest.build(table(spark, []))
    assert (
        empty_manifest.root is None
        and empty_manifest.proofs().count() == 0
        and empty_manifest.verify(table(spark, [])).count() == 0
    )
    assert [
        row.verified for row in empty_manifest.verify(table(spark, rows[:1])).collect()
    ] == [False]


def test_multiproof_fetches_only_off_path_siblings():
    def get_missing_nodes(positions, n_trees=1):
        leaves = pa.table(
            {
                "tree": [0] * len(positions),
                "position": positions,
                "width": [512] * len(positions),
            }
        )
        return sorted(
            tuple(node.values())
            for node in Multiproof(leaves, 8, n_trees).missing().to_pylist()
        )

    assert get_missing_nodes(list(range(512))) == []
    assert get_missing_nodes(list(range(512)), n_trees=2) == [(TOP_TREE_ID, 0, 1)]
    assert get_missing_nodes(list(range(9, 448))) == [(0, 0, 8), (0, 1, 0), (0, 2, 7)]
    assert (
        len(get_missing_nodes([0])) == 21
        and len(get_missing_nodes([0, 0, 1])) == 20
        and len(get_missing_nodes([0, 511])) == 34
    )
