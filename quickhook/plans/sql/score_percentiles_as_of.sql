-- uses: team_game_scores, score_distribution
WITH counted AS (
    SELECT s.game_id, game_pk, s.pitching_team, s.game_date, runs_lost,
           count(total) AS n_history, count(*) FILTER (total > runs_lost) AS n_greater
    FROM team_game_scores s LEFT JOIN score_distribution d ON d.game_date <= s.game_date
    GROUP BY ALL
)
SELECT *, round_even(100 * n_greater / nullif(n_history, 0), 0)::INT AS percentile FROM counted
