-- uses: team_game_scores
WITH games AS (SELECT pitching_team, runs_lost::DOUBLE AS runs_lost FROM team_game_scores)
SELECT pitching_team, count(*) AS n_games, avg(runs_lost) AS mean_runs_lost,
       stddev_samp(runs_lost) / sqrt(count(*)) AS standard_error,
       (mean_runs_lost - (SELECT avg(runs_lost) FROM games)) / nullif(standard_error, 0) AS z_score
FROM games
GROUP BY pitching_team
