"""Tests for computing prior (pre-play) form features together with the published form features."""

from quickhook.features import form
from quickhook.features.training import labelled_plays, build_leakage_comparison_sets
from quickhook.sources.schemas import PITCH_KEY
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, record_calls, settings


def test_both_feature_sets_share_one_row_numbering_pass(
    league, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        form, "number_rows", record_calls(form.number_rows, number_rows_calls := [])
    )
    assert (
        build_leakage_comparison_sets(league)["leak_free"].count()
        and len(number_rows_calls) == 1
    )


def test_prior_form_matches_standalone_computation(league):
    plays_df = labelled_plays(league)
    pitches_df = league["pitches"]
    columns = [*PITCH_KEY, *form.PRIOR_FORM]
    standalone_df = form.with_prior_form(
        form.with_league_form(plays_df, include_current=False), pitches_df
    )
    expected = (
        standalone_df.withColumnRenamed("avg_woba", "prior_avg")
        .select(columns)
        .toArrow()
    )
    with settings(league.spark, LARGE_DATA_SETTINGS):
        assert_same_rows(
            form.with_form(plays_df, pitches_df, form.PRIOR_FORM).select(columns),
            expected,
        )
