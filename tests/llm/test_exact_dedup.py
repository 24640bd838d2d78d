"""Tests for exact deduplication against brute-force and SQL reference implementations."""

from collections import defaultdict

from quickhook.llm import queries
from quickhook.llm.definitions import EXACT_DUPLICATE_GROUPS_SQL
from quickhook.llm.exact_dedup import (
    PREFIX_BYTES,
    drop_exact_duplicates,
    exact_duplicates,
    find_duplicate_candidates,
)
from quickhook.llm.selection import bounded_sample, mark_ids
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_documents,
    to_multiset,
    create_documents_df,
    split_words,
)
from tests.support import assert_same_rows, column


def group_duplicates(rows):
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        groups["".join(split_words(row[1]))].append(row)
    return list(groups.values())


def test_duplicate_groups_match_reference(odd, any_plan):
    expected = [
        (row[0], group[0][0], len(group), row == group[0])
        for group in group_duplicates(EDGE_CASE_ROWS)
        for row in group
    ]
    assert to_multiset(exact_duplicates(odd)) == to_multiset(expected)


def test_keeps_one_full_row_per_group_without_python_udfs(odd, capsys):
    deduplicated_df = drop_exact_duplicates(odd)
    assert_documents(
        deduplicated_df, [group[0] for group in group_duplicates(EDGE_CASE_ROWS)]
    )
    deduplicated_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(nothing):
    assert (
        exact_duplicates(nothing).count() == drop_exact_duplicates(nothing).count() == 0
    )


def test_duplicate_candidates_share_length_and_prefix(spark):
    prefix = "h" * PREFIX_BYTES
    docs_df = create_documents_df(
        spark,
        list(
            enumerate(
                [
                    "alone in length",
                    "abc",
                    "xyz",
                    f"{prefix}1",
                    f" {prefix}2",
                    f"{prefix}33",
                ]
            )
        ),
    )
    assert column(find_duplicate_candidates(docs_df), "doc_id", "doc_id") == [3, 4]


def test_undersized_bitmap_has_false_positives_but_no_false_negatives(spark):
    ids_df = spark.range(1000).toDF("doc_id")
    flagged_ids = set(
        column(
            mark_ids(ids_df, ids_df.filter("doc_id < 50"), "flag", bits=256).filter(
                "flag"
            ),
            "doc_id",
        )
    )
    assert set(range(50)) < flagged_ids and len(flagged_ids) < 400


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    ids_df = spark.range(1000)
    sampled_ids = column(bounded_sample(ids_df, 40, "id"), "id")
    assert len(sampled_ids) == 40 and sampled_ids == column(
        bounded_sample(ids_df.repartition(7), 40, "id"), "id"
    )
    assert bounded_sample(ids_df, 1000, "id").count() == 1000


def test_report_matches_sql(spark, corpus_folder, corpus_sql):
    assert_same_rows(
        queries.exact_duplicate_groups(spark, corpus_folder),
        corpus_sql(EXACT_DUPLICATE_GROUPS_SQL),
    )
