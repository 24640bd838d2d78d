-- uses: ordered_plays
SELECT game_pk, at_bat_number, pitch_number, play_index,
       avg(coalesce(woba_value, 0)) OVER (ORDER BY play_index ROWS 5000 PRECEDING) AS avg_woba
FROM ordered_plays
