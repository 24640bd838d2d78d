"""Tests for ingesting pitches without a full shuffle or excessive disk usage from raw text."""

from datetime import date

import pytest
from quickhook.operators import repeats
from quickhook.sources import tables
from tests.support import create_dataframe, record_calls


@pytest.mark.parametrize(
    "n_words", [repeats.BITMAP_WORDS, 1], ids=["roomy bitmap", "crowded bitmap"]
)
def test_deduplicate_is_exact_and_compares_only_candidate_duplicates(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(repeats, "BITMAP_WORDS", n_words)
    rows = [
        *((row_id, "a") for row_id in range(300)),
        (1, "a"),
        (2, "b"),
        (None, None),
        (None, None),
    ]
    df = create_dataframe(spark, rows, id="int", note="string")
    actual = repeats.deduplicate(df, ["id"]).collect()
    assert len(actual) == len(set(rows)) and set(actual) == set(rows)
    assert repeats.split_by_repeats(df, ["id"])[1].count() < 40


def test_large_batch_merge_shuffles_only_duplicate_or_existing_rows(
    spark, tmp_path, monkeypatch
):
    schema = {"id": "int", "game_date": "date"}
    split_calls = []
    monkeypatch.setattr(tables, "FEW_ROWS", 0)
    monkeypatch.setattr(
        tables, "split_by_repeats", record_calls(repeats.split_by_repeats, split_calls)
    )
    target_table = tables.AppendOnlyTable(spark, str(tmp_path), schema)
    rows = [(n, date(2023, n % 4 + 1, 1)) for n in range(90)]
    target_table.merge(create_dataframe(spark, rows[:50] + rows[:1], **schema), ["id"])
    target_table.merge(create_dataframe(spark, rows[47:] + rows[89:], **schema), ["id"])
    assert sorted(target_table.read().collect()) == rows
    assert [
        candidate_duplicates_df.count()
        for _, (_, candidate_duplicates_df) in split_calls
    ] == [2, 5]
