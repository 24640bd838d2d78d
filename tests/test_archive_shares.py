"""Tests for the number of rows each task sorts when merging a large batch."""

from datetime import date

from quickhook.sources import tables
from tests.support import assert_same_rows, record_calls


def test_large_partition_is_split_across_sort_tasks_without_losing_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FEW_ROWS", 0)
    monkeypatch.setattr(tables, "SORTED_ROWS", 250, raising=False)
    monkeypatch.setattr(
        tables.AppendOnlyTable,
        "_append",
        record_calls(tables.AppendOnlyTable._append, append_calls := []),
    )
    date_expr = f"date_add(DATE'{date(2023, 4, 1)}', int(id % 990 % 90)) AS game_date"
    batch_df = spark.range(0, 1000, 1, 1).selectExpr(
        "nullif(id % 990, 500) AS id", date_expr
    )
    archive = tables.AppendOnlyTable(
        spark, str(tmp_path), {"id": "bigint", "game_date": "date"}
    )
    archive.merge(batch_df, ["id"])
    (((_, appended_df), _),) = append_calls
    partition_sizes = (
        appended_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 300
    assert_same_rows(archive.read(), batch_df.distinct())
