-- uses: roster_history_update, candidate_features, situation_regret, daily_scorecard_run
WITH dated (table_name, row_date) AS (
    SELECT 'rosters', roster_date FROM roster_history_update WHERE roster_date <= (SELECT max(game_date) FROM pitches)
    UNION ALL SELECT 'pitches', game_date FROM (SELECT DISTINCT * FROM pitches WHERE game_year BETWEEN 2021 AND 2023)
    UNION ALL SELECT 'candidates', game_date FROM candidate_features
    UNION ALL SELECT 'decisions', game_date FROM situation_regret
    UNION ALL SELECT 'messages', game_date FROM daily_scorecard_run
)
SELECT table_name, row_date, count(*) AS n_rows FROM dated GROUP BY ALL
