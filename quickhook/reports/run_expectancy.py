"""Expected runs from each base-out state to the end of the half-inning."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from quickhook.features.plays import plate_appearances
from quickhook.functions.expressions import aggregate, derive


def run_expectancy(pitches: DataFrame) -> DataFrame:
    """Compute the play count, mean runs and run expectancy per season and base-out state.

    Half-innings are aggregated into state transition counts. A season has 24 states regardless of the number of
    games, so its Markov chain is solved exactly as a single linear system.
    """
    plays = plate_appearances(
        pitches,
        ["game_year", "inning_topbot", "uncapped_inning", "state", "runs_scored"],
    )
    half_inning_window = "PARTITION BY game_pk, game_year, inning_topbot, uncapped_inning ORDER BY at_bat_number, pitch_number"
    transitions = derive(plays, successor=f"lead(state) OVER ({half_inning_window})")
    transition_counts = aggregate(
        transitions,
        ["game_year", "state", "successor"],
        n_rows="count(*)",
        runs="sum(runs_scored)",
    )

    def solve_markov_chain(season_pdf: pd.DataFrame) -> pd.DataFrame:
        states = season_pdf.groupby(["game_year", "state"], as_index=False)[
            ["n_rows", "runs"]
        ].sum()
        get_state_indices = pd.Index(states["state"]).get_indexer
        non_terminal = season_pdf.dropna(subset="successor")
        count_matrix = np.zeros((len(states), len(states)))
        count_matrix[
            get_state_indices(non_terminal["state"]),
            get_state_indices(non_terminal["successor"]),
        ] = non_terminal["n_rows"]
        expected_runs = np.linalg.solve(
            np.diag(states["n_rows"]) - count_matrix, states["runs"]
        )
        return states.assign(
            mean_runs=states["runs"] / states["n_rows"], run_expectancy=expected_runs
        ).drop(columns="runs")

    output_schema = "game_year int, state string, n_rows bigint, mean_runs double, run_expectancy double"
    return transition_counts.groupBy("game_year").applyInPandas(
        solve_markov_chain, output_schema
    )
