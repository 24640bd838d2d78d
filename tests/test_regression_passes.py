"""Tests for the data scanned in each iteration of a logistic regression fit."""

import math

import pytest

from quickhook.models import regression
from quickhook.models.inputs import Formula
from tests.support import record_calls


def test_logistic_fit_iterates_over_packed_batches_covering_all_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(
        regression,
        "checkpoint",
        record_calls(regression.checkpoint, checkpoint_calls := []),
    )
    df = spark.range(0, 12_000, 1, 2).selectExpr(
        "IF(id % 8 < 4, 'L', 'R') AS stand", "int(id % 8 IN (0, 4, 5)) AS y"
    )
    model = regression.fit(df, Formula("y", (), ("stand",), logistic=True))
    assert [batches_df.count() for _, batches_df in checkpoint_calls] == [
        2
    ] and model.n_rows == 12_000
    assert model.estimates == pytest.approx(
        {"intercept": -math.log(3), "stand=R": math.log(3)}, abs=1e-5
    )
