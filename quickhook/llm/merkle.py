"""Merkle manifest for a dataset: a root hash that commits to every row, with a short inclusion proof per row.

Each section of the dataset (e.g. a language) has its own tree over its rows, ordered by ID, so it can be distributed
and verified independently. The section roots (*subroots*) are the leaves of a top-level tree. A parent digest is the
SHA-256 of its children's concatenated lowercase hex digests. Texts are hashed map-side, so only digests are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quickhook.functions.expressions import aggregate, cogroup, derive, literal
from quickhook.llm.multiproof import COORDINATE, PROOF_TYPE, TOP_TREE_ID, Multiproof
from quickhook.operators.lookup import Lookup
from quickhook.operators.salting import salted_join
from quickhook.operators.sequence import number_rows
from quickhook.sources.schemas import Schema, to_ddl
from quickhook.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    create_small_dataframe,
)

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Number of leaves per multiproof. Their expanded proofs take about 2 MB per tree level.
PARTITION_LEAVES = 4096

_HEADER_SCHEMA: Schema = {
    "root": "string",
    "n_trees": "bigint",
    "fields": "array<string>",
    "arity": "int",
}

# Unique row ID that lets any number of duplicate rows be spread across tasks. It does not affect results.
_SERIAL = "monotonically_increasing_id() AS serial"


def row_digest(fields: Sequence[str]) -> str:
    """Return SQL for a row's leaf hash. Each field is encoded as `length:value` in UTF-8, or as `-` if null."""
    values = [f"string(`{name}`)" for name in fields]
    encoded_fields = [
        f"coalesce(octet_length({value}) || ':' || {value}, '-')" for value in values
    ]
    return f"sha2(concat({', '.join(encoded_fields)}), 256)"


def fold(leaf: str, proof: str) -> str:
    """Return SQL that recomputes the root from a leaf hash and its proof, without needing the manifest."""
    return f"aggregate({proof}, {leaf}, (node, step) -> sha2(step.before || node || step.after, 256))"


@dataclass(frozen=True)
class Manifest:
    """Merkle trees for a dataset. Each row of `leaves` and `inner` has a coordinate, a binary `digest` and the
    `width` of its level. Leaves also have `doc_id` and `section`. `root` is None for an empty dataset.
    """

    leaves: DataFrame
    inner: DataFrame
    root: str | None
    n_trees: int
    fields: Sequence[str]
    arity: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        fields: Sequence[str] = FIELDS,
        section_col: str = "lang",
        arity: int = 8,
    ) -> Manifest:
        """Build a manifest over the full values of `fields`, ignoring other columns. Null and empty hash differently.

        Sections are sorted in ascending byte order, nulls first. Within a section, rows are sorted by ID (nulls last)
        and then by digest, and each duplicate row gets its own leaf. Each level is grouped into chunks of `arity`
        consecutive nodes (the last may be smaller) with one parent per chunk, until a single node remains.
        Positions come from a distributed sort, so there is no limit on section size.
        """
        if arity < 2 or "doc_id" not in fields:
            raise ValueError(
                "a node needs room for two children, and the fields must include doc_id"
            )
        digest_expr = f"unhex({row_digest(fields)}) AS digest"
        hashed_df = checkpoint(
            docs.selectExpr(
                "doc_id", f"`{section_col}` AS section", digest_expr, _SERIAL
            )
        )
        sorted_df = hashed_df.orderBy(
            "section", F.asc_nulls_last("doc_id"), "digest", "serial"
        ).drop("serial")
        numbered_df = derive(number_rows(sorted_df, "place")[0], key="struct(section)")
        section_ranges_df = aggregate(
            numbered_df, ["key"], first_place="min(place)", width="count(*)"
        )
        sections_df, section_stats = number_rows(
            section_ranges_df.orderBy("key"), "number"
        )
        joined_df = Lookup(sections_df, section_stats.n_rows).attach(
            numbered_df, ["key"], spread="place"
        )
        leaves = derive(
            joined_df, tree="number - 1", level="0L", position="place - first_place"
        )
        leaves = leaves.select(*COORDINATE, "width", "digest", "doc_id", "section")
        return cls(
            leaves,
            *_build_inner_nodes(leaves, section_stats.n_rows, arity),
            section_stats.n_rows,
            tuple(fields),
            arity,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, trusted_root: str | None = None
    ) -> Manifest:
        """Load a manifest written by `save`.

        Anyone who can tamper with a dataset may also tamper with its manifest. Pass an independently obtained
        `trusted_root` to rebuild the trees from the stored leaves and raise ValueError if the root does not match.
        """
        root, n_trees, fields, arity = (
            spark.read.schema(to_ddl(_HEADER_SCHEMA)).parquet(f"{path}/header").first()
        )
        leaves = spark.read.parquet(f"{path}/leaves")
        if trusted_root is None:
            return cls(
                leaves,
                spark.read.parquet(f"{path}/inner"),
                root,
                n_trees,
                fields,
                arity,
            )
        leaves = checkpoint(leaves)
        if arity < 2 or not _are_leaves_complete(leaves, n_trees):
            raise ValueError(f"the leaves of {path} don't form its trees")
        inner, root = _build_inner_nodes(leaves, n_trees, arity)
        if root != trusted_root:
            raise ValueError(
                f"the leaves of {path} don't lead to the root {trusted_root}"
            )
        return cls(leaves, inner, root, n_trees, fields, arity)

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. The header is written last so a partial write cannot be loaded."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.inner.write.parquet(f"{path}/inner")
        header = (self.root, self.n_trees, list(self.fields), self.arity)
        create_small_dataframe(
            self.leaves.sparkSession, [header], _HEADER_SCHEMA
        ).write.parquet(f"{path}/header")

    def proofs(self, condition: str = "true") -> DataFrame:
        """Return `doc_id`, `leaf`, `subroot` and `proof` for leaves matching a condition on `doc_id` and `section`.

        A proof has one step per level up to the root, holding the sibling digests `before` and `after` the node.
        """
        filtered_df = self.leaves.filter(condition)
        return self._proved(
            filtered_df.selectExpr(
                "tree", "position", "width", "digest", "struct(doc_id) AS carried"
            )
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify rows against the manifest. `docs` can be the full dataset, a shard, or rows of unknown origin.

        For each row, returns the `proofs` columns of its leaf, the manifest `root`, the `folded_root` recomputed from
        the row's content and proof, and whether the two roots match (`verified`). A row is matched to the first leaf
        with the same ID and content, falling back to the first with the same ID. Rows whose ID is not in the manifest
        get null proof columns and fail verification.
        """
        select_exprs = [
            "doc_id",
            "struct(doc_id) AS id",
            f"unhex({row_digest(self.fields)}) AS presented",
            _SERIAL,
        ]
        entries_df = self._with_entries(checkpoint(docs.selectExpr(*select_exprs)))
        proofs_df = self._proved(
            entries_df.selectExpr(
                "entry.*", "struct(serial, doc_id, presented) AS carried"
            )
        )
        root_expr = literal(self.root) if self.root else "string(NULL)"
        roots_df = derive(
            proofs_df,
            root=root_expr,
            folded_root=fold("lower(hex(presented))", "proof"),
        )
        return derive(roots_df, verified="coalesce(folded_root = root, false)").drop(
            "serial", "presented"
        )

    def reconcile(self, docs: DataFrame, condition: str = "true") -> DataFrame:
        """Return the differences between `docs` and the leaves matching `condition` (see `proofs`).

        Inclusion proofs cannot detect missing or duplicate rows. This returns each `doc_id` and `leaf` whose
        `n_expected` and `n_found` differ, so the result is empty for an exact copy. A modified row appears twice:
        once as missing and once as unexpected. Duplicates are pre-aggregated before the single shuffle.
        """
        expected_df = self.leaves.filter(condition).selectExpr(
            "doc_id", "digest", "true AS is_leaf"
        )
        actual_df = docs.selectExpr(
            "doc_id", f"unhex({row_digest(self.fields)})", "false"
        )
        count_exprs = {
            "n_expected": "count_if(is_leaf)",
            "n_found": "count_if(NOT is_leaf)",
        }
        mismatched_df = aggregate(
            expected_df.union(actual_df), ["doc_id", "digest"], **count_exprs
        ).filter("n_expected != n_found")
        return mismatched_df.selectExpr(
            "doc_id", "lower(hex(digest)) AS leaf", *count_exprs
        )

    def _with_entries(self, df: DataFrame) -> DataFrame:
        """Add each row's matching leaf as `entry`. Digests are only used to disambiguate leaves with the same ID."""
        leaves = self.leaves.selectExpr(
            "struct(doc_id) AS id", "struct(tree, position, width, digest) AS entry"
        )
        by_id_df = checkpoint(
            aggregate(leaves, ["id"], first="min(entry)", is_shared="count(*) > 1")
        )
        duplicates_df = leaves.join(
            Lookup.of(by_id_df.filter("is_shared").select("id")).sized(),
            "id",
            "left_semi",
        )
        digest_lookup = Lookup.of(
            aggregate(
                derive(duplicates_df, presented="entry.digest"),
                ["presented"],
                same="min(entry)",
            )
        )
        joined_df = digest_lookup.attach(
            salted_join(df, by_id_df, ["id"], "serial"), ["presented"], "serial"
        )
        return derive(joined_df, entry="coalesce(same, first)")

    def _proved(self, requested_df: DataFrame) -> DataFrame:
        """Build proofs in partitions of adjacent leaves, fetching each partition's missing nodes in a single join."""
        arity, n_trees = self.arity, self.n_trees
        sorted_df = requested_df.orderBy("tree", "position", "carried")
        partitioned_df = checkpoint(
            derive(
                sorted_df, part=f"monotonically_increasing_id() DIV {PARTITION_LEAVES}"
            )
        )
        matched_df = partitioned_df.filter("tree IS NOT NULL")
        unmatched_df = partitioned_df.filter("tree IS NULL").selectExpr(
            "carried",
            "digest",
            "string(NULL) AS subroot",
            f"CAST(NULL AS {PROOF_TYPE}) AS proof",
        )

        def find_missing_nodes(leaves: pa.Table) -> pa.Table:
            missing = Multiproof(leaves, arity, n_trees).missing()
            return missing.append_column(
                "part", pa.repeat(leaves["part"][0], len(missing))
            )

        def expand_proofs(leaves: pa.Table, fetched_nodes: pa.Table) -> pa.Table:
            proof_columns = Multiproof(leaves, arity, n_trees).expand(fetched_nodes)
            return pa.table(
                {
                    "carried": leaves["carried"],
                    "digest": leaves["digest"],
                    **proof_columns,
                }
            )

        grouped_leaves = matched_df.select("part", "tree", "position", "width").groupBy(
            "part"
        )
        fetched_df = self._fetch(
            grouped_leaves.applyInArrow(
                find_missing_nodes,
                to_ddl(dict.fromkeys([*COORDINATE, "part"], "bigint")),
            )
        )
        proofs_df = cogroup(matched_df, fetched_df, ["part"]).applyInArrow(
            expand_proofs, unmatched_df.schema
        )
        return proofs_df.union(unmatched_df).selectExpr(
            "carried.*", "lower(hex(digest)) AS leaf", "subroot", "proof"
        )

    def _fetch(self, requests_df: DataFrame) -> DataFrame:
        """Look up each requested node's `digest`. Large joins are salted because nodes near the root are hot keys."""
        nodes_df = self.leaves.select(*COORDINATE, "digest").union(
            self.inner.select(*COORDINATE, "digest")
        )
        request_lookup = Lookup.of(requests_df)
        if request_lookup.is_small:
            return nodes_df.join(request_lookup.sized(), COORDINATE)
        return salted_join(request_lookup.rows, nodes_df, COORDINATE, spread="part")


def _are_leaves_complete(leaves: DataFrame, n_trees: int) -> bool:
    """Check that the leaves have full-length digests and fill level 0 of `n_trees` trees, so each affects the root."""
    is_valid_leaf = (
        "level = 0 AND position BETWEEN 0 AND width - 1 AND length(digest) = 32"
    )
    is_full = f"every(coalesce({is_valid_leaf}, false)) AND min(width) = count(*) AND max(width) = count(*)"
    trees_df = aggregate(leaves, ["tree"], is_full=is_full)
    counts = trees_df.selectExpr(
        "count(*)", f"count_if(is_full AND tree BETWEEN 0 AND {n_trees - 1})"
    ).first()
    return counts == (n_trees, n_trees)


def _build_inner_nodes(
    leaves: DataFrame, n_trees: int, arity: int
) -> tuple[DataFrame, str | None]:
    """Return all nodes above the leaves, along with the root hash."""
    leaf_nodes_df = leaves.drop("doc_id", "section")
    section_nodes_df = _build_ancestor_levels(leaf_nodes_df, arity)
    subroots_df = leaf_nodes_df.union(section_nodes_df).filter("width = 1")
    subroots_df = checkpoint(
        derive(
            subroots_df,
            tree=f"{TOP_TREE_ID}L",
            level="0L",
            position="tree",
            width=f"{n_trees}L",
        )
    )
    top_tree_df = subroots_df.union(_build_ancestor_levels(subroots_df, arity))
    root_row = top_tree_df.filter("width = 1").first()
    return section_nodes_df.union(top_tree_df), root_row and root_row.digest.hex()


def _build_ancestor_levels(nodes_df: DataFrame, arity: int) -> DataFrame:
    """Build all ancestors of one complete level of several trees. Each level shrinks by about a factor of `arity`."""
    levels, max_width = [], arity
    while max_width > 1:
        children_df = derive(
            nodes_df.filter("width > 1"),
            child="struct(position, digest)",
            level="level + 1",
            position=f"position DIV {arity}",
            width=f"(width + {arity - 1}) DIV {arity}",
        )
        child_digests_expr = "lower(array_join(transform(sort_array(collect_list(child)), child -> hex(child.digest)), ''))"
        parents_df = aggregate(
            children_df,
            [*COORDINATE, "width"],
            digest=f"unhex(sha2({child_digests_expr}, 256))",
        )
        nodes_df, (max_width,) = checkpoint_with_metrics(
            parents_df, widest="coalesce(max(width), 0)"
        )
        levels.append(nodes_df)
    return reduce(DataFrame.union, levels)
