-- uses: team_game_scores, score_distribution
WITH counted AS (
    SELECT game_id, game_pk, pitching_team, runs_lost,
           (SELECT count(total) FROM score_distribution) AS n_history,
           (SELECT count(*) FROM score_distribution WHERE total > runs_lost) AS n_greater
    FROM team_game_scores
)
SELECT *, round_even(100 * n_greater / nullif(n_history, 0), 0)::INT AS percentile FROM counted
