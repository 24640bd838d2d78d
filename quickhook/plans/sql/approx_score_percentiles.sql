-- uses: score_percentiles
SELECT game_id, game_pk, pitching_team, runs_lost, 100 * n_greater / nullif(n_history, 0) AS approx_percentile
FROM score_percentiles
