-- uses: ordered_plays
SELECT *,
       avg(woba_value) OVER (PARTITION BY pitcher ORDER BY play_index ROWS 100 PRECEDING) AS pitcher_woba,
       avg(woba_value) OVER (PARTITION BY batter ORDER BY play_index ROWS 100 PRECEDING) AS batter_woba,
       count(*) OVER (PARTITION BY pitcher ORDER BY game_date RANGE INTERVAL 100 DAYS PRECEDING) AS pitcher_n_app,
       count(*) OVER (PARTITION BY batter ORDER BY game_date RANGE INTERVAL 100 DAYS PRECEDING) AS batter_n_app,
       count(*) OVER (PARTITION BY pitcher, game_pk ORDER BY play_index) AS n_batters,
       sum(coalesce(woba_value, 0)) OVER (PARTITION BY pitcher, game_pk ORDER BY play_index) AS pitcher_game_woba,
       avg(coalesce(woba_value, 0)) OVER (ORDER BY play_index ROWS 5000 PRECEDING) AS avg_woba,
       CASE WHEN lag(pitcher) OVER (PARTITION BY game_id, pitching_team ORDER BY play_index) <> pitcher
            THEN 1 ELSE 0 END AS new_pitcher
FROM ordered_plays
WHERE game_year BETWEEN 2021 AND 2023
