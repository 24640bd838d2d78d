"""Exact duplicates by progressive refinement, in built-in functions only.

Texts are equal if they are identical without their ASCII white space. Documents are grouped by length, those that
share one by the hash of their first bytes, and only those that still have company are hashed in full. Of equal texts
the longest original stays, and among those the smallest id.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from quickhook.functions.expressions import aggregate, literal
from quickhook.llm.selection import mark_ids
from quickhook.llm.texts import BLANKS, TEXT
from quickhook.operators.lookup import Lookup
from quickhook.sources.scratch import checkpoint

# The text without white space, as bytes. Plain replacements need no decoding, as a regular expression would.
NORMALISED = f"binary({reduce(lambda text, blank: f'replace({text}, {literal(blank)})', BLANKS, TEXT)})"

PREFIX_BYTES = 128

DIGEST = f"unhex(sha2({NORMALISED}, 256))"
DEDUP_SORT_KEY = (
    f"struct(-length({TEXT}) AS shortness, doc_id IS NULL AS unnamed, doc_id)"
)


def exact_duplicates(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """For every row `doc_id`, `keep_id` (of the row that stays), `group_size`, `kept` and the expressions in `carry`.

    No text is shuffled. Null, empty and blank texts form one group. Rows that tie in both length and id, as repeats
    of a row do, all count towards the size, and are all marked kept if one is.
    """
    columns = [
        f"IF(suspect, {DIGEST}, NULL) AS digest",
        f"{DEDUP_SORT_KEY} AS preference",
        "carried",
    ]
    rows = checkpoint(
        _flag_duplicate_candidates(docs, carry).selectExpr("doc_id", *columns)
    )
    hashed = rows.filter("digest IS NOT NULL")
    groups = aggregate(hashed, ["digest"], n="count(*)", best="min(preference)").filter(
        "n > 1"
    )
    settled = Lookup.of(groups).attach(hashed, ["digest"], spread="doc_id")
    return settled.unionByName(
        rows.filter("digest IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "coalesce(best, preference).doc_id AS keep_id",
        "coalesce(n, 1) AS group_size",
        "best IS NULL OR best = preference AS kept",
        "carried.*",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Exactly one row of each group of equal texts, with all its columns. Only suspects' texts are shuffled."""
    rows = _flag_duplicate_candidates(docs, ["*"])
    hashed = rows.filter("suspect").selectExpr(
        f"{DIGEST} AS digest", f"{DEDUP_SORT_KEY} AS preference", "carried"
    )
    best = aggregate(hashed, ["digest"], carried="min_by(carried, preference)")
    return (
        rows.filter("NOT suspect")
        .select("carried")
        .union(best.select("carried"))
        .select("carried.*")
    )


def find_duplicate_candidates(docs: DataFrame) -> DataFrame:
    """The ids of the rows that agree with another in the length and the first bytes of their normalised texts."""
    normalised = docs.selectExpr("doc_id", f"{NORMALISED} AS content")
    head = f"xxhash64(substring(content, 1, {PREFIX_BYTES})) AS head"
    rows = checkpoint(normalised.selectExpr("doc_id", "length(content) AS size", head))
    lone_sizes = aggregate(rows, ["size"], alone="count(*) = 1").filter("alone")
    rows = (
        Lookup.of(lone_sizes)
        .attach(rows, ["size"], spread="doc_id")
        .filter("alone IS NULL")
    )
    shared_heads = aggregate(rows, ["size", "head"], shared="count(*) > 1").filter(
        "shared"
    )
    return (
        Lookup.of(shared_heads)
        .attach(rows, ["size", "head"], spread="doc_id")
        .filter("shared")
        .select("doc_id")
    )


def _flag_duplicate_candidates(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    rows = docs.selectExpr("doc_id", "text", f"struct({', '.join(carry)}) AS carried")
    return mark_ids(rows, find_duplicate_candidates(docs), "suspect")
