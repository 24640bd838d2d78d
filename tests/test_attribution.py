"""Tests comparing Shapley attribution of runs saved with brute force over all 24 factor permutations."""

import re
from functools import cache
from itertools import permutations

import numpy as np
import pytest

from quickhook.models.inputs import FEATURES
from quickhook.plans import scores
from quickhook.scoring.attribution import FACTORS
from tests.support import get_physical_plan
from tests.test_forests import traverse_tree


def test_shapley_values_match_brute_force_without_shuffling_exploded_rows(
    league, league_sql
):
    nodes = {
        node["node_id"]: node for node in league["model_trees"].toArrow().to_pylist()
    }
    roots = [node for node in nodes.values() if node["node_depth"] == 0]
    candidates = league_sql.defined("candidate_features").to_pylist()
    features = {
        (c["game_pk"], c["at_bat_number"], c["pitch_number"], c["person_id"]): c
        for c in candidates
    }

    @cache
    def predict_runs(*values):
        return np.mean(
            [traverse_tree(nodes, root, dict(zip(FEATURES, values))) for root in roots]
        )

    attribution_df = scores.runs_saved_attribution(league.spark, league.folder)
    assert (
        "Exchange"
        not in re.search(
            r"(?s)HashAggregate[^\n]*partial_sum.*?Generate",
            get_physical_plan(attribution_df),
        )[0]
    )
    actual = {row[:5]: row[5:] for row in attribution_df.collect()}
    plays = league_sql.defined("best_alternative").drop_null().to_pylist()
    assert len(actual) == len(plays) > 0
    for play in plays:
        pitch_key, shapley_values = tuple(play.values())[:3], dict.fromkeys(
            FACTORS, 0.0
        )
        alternative = features[*pitch_key, play["best_person_id"]]
        for permutation in permutations(FACTORS):
            row = {
                name: features[*pitch_key, play["pitcher"]][name] for name in FEATURES
            }
            for factor in permutation:
                runs_before = predict_runs(*row.values())
                row |= {name: alternative[name] for name in FACTORS[factor]}
                shapley_values[factor] += (
                    runs_before - predict_runs(*row.values())
                ) / 24
        expected = pytest.approx(
            (play["runs_saved"], *shapley_values.values()), abs=2e-9
        )
        assert actual[*pitch_key, play["pitcher"], play["best_person_id"]] == expected
    assert np.any(list(actual.values()), axis=0).all()
