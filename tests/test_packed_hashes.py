"""Tests for the packed hashes shuffled during duplicate key detection."""

from quickhook.operators import repeats
from tests.support import column, record_calls


def test_hashes_pack_under_four_bytes_and_match_across_batches_and_partitions(
    spark, monkeypatch
):
    df = spark.range(0, 200_010, 1, 2).selectExpr(
        "IF(id BETWEEN 20 AND 22, NULL, id % 200000) AS id"
    )
    monkeypatch.setattr(repeats, "HASHES_AT_ONCE", 50_000, raising=False)
    monkeypatch.setattr(
        type(df),
        "mapInArrow",
        record_calls(type(df).mapInArrow, map_in_arrow_calls := []),
    )
    _, duplicate_candidates_df = repeats.split_by_repeats(df, ["id"])
    candidate_ids = column(duplicate_candidates_df, "id")
    assert (
        candidate_ids.count(None) == 3
        and all(candidate_ids.count(key) == 2 for key in range(10))
        and len(candidate_ids) < 30
    )
    ((_, packed_df),) = map_in_arrow_calls
    assert packed_df.selectExpr("sum(length(gaps))").first()[0] < 4 * 200_000
