-- uses: schedule_scores, score_percentiles
WITH complete AS (
    SELECT s.game_pk, s.game_date, 'ok' AS status,
           h.runs_lost AS home_runs_lost, h.percentile AS home_percentile,
           a.runs_lost AS away_runs_lost, a.percentile AS away_percentile
    FROM schedule_scores s
    JOIN score_percentiles h ON h.game_id = s.game_id AND h.game_pk = s.game_pk AND h.pitching_team = home_team
    JOIN score_percentiles a ON a.game_id = s.game_id AND a.game_pk = s.game_pk AND a.pitching_team = away_team
)
SELECT game_pk, game_date, home_team, away_team, home_score, away_score, coalesce(status, 'error') AS status,
       home_runs_lost, home_percentile, away_runs_lost, away_percentile
FROM schedule_scores LEFT JOIN complete USING (game_pk, game_date)
WHERE year(game_date) = 2023
