-- uses: ordered_plays
SELECT game_pk, at_bat_number, pitch_number, pitcher,
       count(woba_value) OVER recent AS n_values, avg(woba_value) OVER recent AS pitcher_woba
FROM ordered_plays
WINDOW recent AS (PARTITION BY pitcher ORDER BY play_index ROWS 100 PRECEDING)
