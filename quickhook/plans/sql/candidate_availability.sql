-- uses: play_candidates
WITH loaded AS (
    SELECT *, (sum(is_pitching) OVER (PARTITION BY person_id, game_pk ORDER BY play_index))::BIGINT AS n_batters_tot
    FROM play_candidates
)
SELECT game_pk, at_bat_number, pitch_number, person_id, is_pitching, n_batters_tot,
       (is_pitching = 1 OR (pos = 'RP' AND n_batters_tot = 0))::INT AS available,
       avg(coalesce(woba_value, 0) * n_batters_tot)
           OVER (PARTITION BY game_id, person_id, is_pitching ORDER BY play_index) AS pitcher_game_woba
FROM loaded
