-- uses: play_candidates
SELECT game_pk, at_bat_number, pitch_number, person_id,
       CASE WHEN is_pitching = 1 THEN pitcher_woba END AS own_woba,
       coalesce(
           last_value(own_woba IGNORE NULLS) OVER (own ROWS UNBOUNDED PRECEDING),
           first_value(own_woba IGNORE NULLS) OVER (own ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
       ) AS filled_woba
FROM play_candidates
WINDOW own AS (PARTITION BY person_id ORDER BY play_index)
