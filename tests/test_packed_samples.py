"""Tests for the binary-encoded samples scanned during random forest training."""

import numpy as np
import pytest

from quickhook.models import full_forest
from quickhook.models.bootstrap import ROW_HASH, compute_bootstrap_counts
from quickhook.models.forest import ForestSettings
from quickhook.models.splits import Splitter


@pytest.mark.parametrize("seed", [42, 0, -7, 2**31, -(2**40)])
def test_numpy_and_sql_bootstrap_counts_match(spark, seed):
    df = spark.range(2000)
    settings = ForestSettings(seed=seed)
    row_hashes = df.selectExpr(ROW_HASH).toArrow()[0].to_numpy()
    assert (
        compute_bootstrap_counts(row_hashes, settings).tolist()
        == full_forest.with_bootstrap_counts(df, settings)
        .toArrow()["draws"]
        .to_pylist()
    )


def test_encoded_record_uses_one_byte_per_bin_and_bootstrap_count(spark, league_sql):
    df = (
        spark.createDataFrame(league_sql.defined("training_table_build"))
        .dropna()
        .coalesce(1)
    )
    splitter = Splitter.of(df, ForestSettings(n_trees=40))
    encoded = (
        full_forest._encode_samples(df, splitter, 1).toArrow()["record"].to_pylist()
    )
    records = np.frombuffer(b"".join(encoded), splitter.row_type(40))
    expected = full_forest.with_bootstrap_counts(df, splitter.settings).toArrow()
    assert list(map(len, encoded)) == [14 + 40 + 8] * len(expected)
    assert records["draws"].tolist() == expected["draws"].to_pylist()
    assert records["label"].tolist() == expected["runs_scored"].to_pylist()
    for feature_index, (name, thresholds) in enumerate(
        splitter.thresholds.items(), len(splitter.levels)
    ):
        assert np.array_equal(
            records["bins"][:, feature_index],
            np.greater.outer(expected[name].to_numpy(), thresholds).sum(axis=1),
        )
