-- uses: ordered_plays
SELECT game_pk, at_bat_number, pitch_number, game_id, pitching_team, pitcher,
       lag(pitcher) OVER (PARTITION BY game_id, pitching_team ORDER BY play_index) AS previous_pitcher,
       CASE WHEN previous_pitcher <> pitcher THEN 1 ELSE 0 END AS new_pitcher
FROM ordered_plays
