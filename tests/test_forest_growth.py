"""Tests for how rows are sampled, packed and shuffled during forest training."""

import numpy as np
import pytest

from quickhook.models import full_forest
from quickhook.models.forest import ForestSettings
from quickhook.models.out_of_bag import out_of_bag_votes
from quickhook.models.packing import to_records, pack, unpack
from quickhook.models.stored_forest import StoredForest
from tests.support import get_physical_plan, record_calls


def test_out_of_bag_votes_compute_bootstrap_counts_once_per_row_not_per_tree(
    league, league_sql
):
    training_df = league.spark.createDataFrame(
        league_sql.defined("training_table_build")
    ).checkpoint()
    plan = get_physical_plan(
        out_of_bag_votes(
            training_df,
            StoredForest.from_nodes(league["model_trees"]),
            ForestSettings(),
        )
    )
    assert plan.count("array_repeat") == 1 and plan.index("array_repeat") < plan.index(
        "lambdafunction"
    )


def test_training_rows_are_shuffled_to_trees_in_packed_batches(
    spark, league_sql, monkeypatch
):
    training_df = (
        spark.createDataFrame(league_sql.defined("training_table_build"))
        .dropna()
        .repartition(2)
    )
    members_calls = []
    monkeypatch.setattr(
        full_forest, "_members", record_calls(full_forest._members, members_calls)
    )
    full_forest.grow_forest(training_df, ForestSettings(n_trees=5))
    ((_, batches_df),) = members_calls
    assert batches_df.count() == 2 * 5
    assert (
        batches_df.selectExpr("sum(length(records))").first()[0]
        < 8 * 5 * training_df.count()
    )


@pytest.mark.parametrize("n_records", [0, 1, 300])
def test_pack_unpack_round_trip(n_records):
    dtype = np.dtype([("bins", np.uint16, 3), ("label", np.float64)])
    rng = np.random.default_rng(0)
    records = to_records(
        dtype, rng.integers(2**16, size=(n_records, 3)), rng.normal(size=n_records)
    )
    assert (
        unpack([pack(records), pack(records[:1])], dtype).tobytes()
        == records.tobytes() + records[:1].tobytes()
    )
