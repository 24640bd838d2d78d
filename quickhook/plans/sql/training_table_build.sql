-- uses: ordered_plays, labelled_plate_appearances
WITH plays AS (
    SELECT p.*, win
    FROM ordered_plays p JOIN labelled_plate_appearances USING (game_pk, at_bat_number, pitch_number)
    WHERE p.game_year IN (2020, 2021)
),
rested AS (
    SELECT pitcher, game_date,
           least(coalesce(game_date - lag(game_date) OVER outings, 5), 5)::INT AS days_rest,
           (count(*) OVER (outings RANGE INTERVAL 5 DAYS PRECEDING) - 1)::INT AS n_games_last_5
    FROM (SELECT DISTINCT pitcher, game_date FROM plays)
    WINDOW outings AS (PARTITION BY pitcher ORDER BY game_date)
),
formed AS (
    SELECT *,
           avg(woba_value) OVER (PARTITION BY pitcher ORDER BY play_index ROWS 100 PRECEDING) AS pitcher_mean,
           avg(woba_value) OVER (PARTITION BY batter ORDER BY play_index ROWS 100 PRECEDING) AS batter_mean,
           count(*) OVER (PARTITION BY pitcher ORDER BY game_date RANGE INTERVAL 100 DAYS PRECEDING) AS pitcher_n_app,
           count(*) OVER (PARTITION BY batter ORDER BY game_date RANGE INTERVAL 100 DAYS PRECEDING) AS batter_n_app,
           count(*) OVER (PARTITION BY pitcher, game_pk ORDER BY play_index) AS n_batters,
           sum(coalesce(woba_value, 0)) OVER (PARTITION BY pitcher, game_pk ORDER BY play_index) AS pitcher_game_woba,
           avg(coalesce(woba_value, 0)) OVER (ORDER BY play_index ROWS 5000 PRECEDING) AS avg_woba,
           CASE WHEN lag(pitcher) OVER (PARTITION BY game_id, pitching_team ORDER BY play_index) <> pitcher
                THEN 1 ELSE 0 END AS new_pitcher
    FROM plays
)
SELECT game_pk, at_bat_number, pitch_number, game_date, game_year, game_id, pitching_team, pitcher, batter, stand,
       p_throws, inning, inning_topbot, state, score_diff, platoon, pitcher_n_app, batter_n_app, n_batters,
       pitcher_game_woba, avg_woba,
       CASE WHEN pitcher_n_app <= 15 THEN avg_woba ELSE pitcher_mean END AS pitcher_woba,
       CASE WHEN batter_n_app <= 15 THEN avg_woba ELSE batter_mean END AS batter_woba,
       CASE WHEN abs(pitcher_woba - batter_woba) <= 1e-9 THEN 0 ELSE pitcher_woba - batter_woba END AS woba_diff,
       days_rest, n_games_last_5, new_pitcher, runs_scored, win
FROM formed JOIN rested USING (pitcher, game_date)
