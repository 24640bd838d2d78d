"""Tests for the CLI, run in the test suite's Spark session."""

import pyarrow.parquet as pq
import pytest

from quickhook import cli
from quickhook.models.bundle import Models
from quickhook.models.forest import ForestSettings
from quickhook.streaming.definitions import PITCHING_CHANGES_SQL
from tests.support import assert_same_rows


@pytest.fixture
def run(league, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: league.spark)
    return lambda command: cli.main([*command.split(), "--feeds", league.folder])


def test_query_prints_results(run, capsys):
    run("query game_winners")
    assert "|winner|" in capsys.readouterr().out


def test_rejects_unknown_query(run, capsys):
    with pytest.raises(SystemExit):
        run("query _scored")
    assert "invalid choice" in capsys.readouterr().err


def test_train_uses_given_forest_settings(run, league, tmp_path):
    run(
        f"train --folder {tmp_path} --n-trees 2 --max-depth 3 --seed 9 --number-bins 40"
    )
    expected = ForestSettings(n_trees=2, max_depth=3, seed=9, number_bins=40)
    assert Models.load(league.spark, f"{tmp_path}/models").runs.settings == expected


def test_stream_processes_available_data_and_stops(run, league, league_sql, tmp_path):
    league["pitches"].write.parquet(f"{tmp_path}/landing/pitches")
    run(
        f"stream changes --landing {tmp_path}/landing --folder {tmp_path}/job --save {tmp_path}/changes"
    )
    assert_same_rows(
        pq.read_table(tmp_path / "changes"), league_sql(PITCHING_CHANGES_SQL)
    )
