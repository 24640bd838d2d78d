-- uses: play_candidates, candidate_form_fill, candidate_availability, candidate_rest
WITH usable AS (
    SELECT c.* REPLACE (
               a.pitcher_game_woba AS pitcher_game_woba,
               CASE WHEN pitcher_n_app <= 15 THEN avg_woba ELSE filled_woba END AS pitcher_woba,
               CASE WHEN batter_n_app <= 15 THEN avg_woba ELSE batter_woba END AS batter_woba
           ),
           days_rest, n_games_last_5
    FROM play_candidates c
    JOIN candidate_availability a USING (game_pk, at_bat_number, pitch_number, person_id)
    JOIN candidate_form_fill USING (game_pk, at_bat_number, pitch_number, person_id)
    JOIN candidate_rest USING (person_id, game_date)
    WHERE game_year = 2023 AND available = 1
),
filled AS (
    SELECT * REPLACE (coalesce(
        pitcher_woba,
        avg(pitcher_woba) OVER (ORDER BY game_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
        0
    ) AS pitcher_woba)
    FROM usable
)
SELECT game_pk, at_bat_number, pitch_number, person_id, game_date, game_id, pitching_team, is_pitching, stand, p_throws,
       inning, inning_topbot, state, score_diff, n_batters, new_pitcher, platoon, pitcher_woba, batter_woba,
       pitcher_game_woba,
       CASE WHEN abs(pitcher_woba - batter_woba) <= 1e-9 THEN 0 ELSE pitcher_woba - batter_woba END AS woba_diff,
       days_rest, n_games_last_5
FROM filled
