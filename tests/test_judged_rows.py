"""Tests for the evaluation set used to compare newly trained and live models."""

from quickhook.features.serving import season_candidates
from quickhook.features.training import labelled_plays
from quickhook.jobs import promotion, train
from quickhook.models.inputs import FEATURES
from quickhook.sources.schemas import PITCH_KEY
from tests.support import assert_same_rows


def test_evaluation_set_has_one_row_per_labelled_play_and_only_required_columns(sample):
    active_pitchers_df = (
        season_candidates(sample, 2023).filter("is_pitching = 1").dropna()
    )
    expected_df = active_pitchers_df.join(
        labelled_plays(sample).select(*PITCH_KEY, "win"), list(PITCH_KEY)
    )
    evaluation_df = promotion._build_evaluation_rows(
        sample.using(pitches=sample["pitches"].union(sample["pitches"])), 2023
    )
    assert evaluation_df.count()
    assert_same_rows(
        evaluation_df, expected_df.select(*PITCH_KEY, *FEATURES, *train.LABELS.values())
    )
