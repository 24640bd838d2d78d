-- uses: ordered_plays
SELECT game_pk, at_bat_number, pitch_number, pitcher,
       count(*) OVER so_far AS n_batters, sum(coalesce(woba_value, 0)) OVER so_far AS pitcher_game_woba
FROM ordered_plays
WINDOW so_far AS (PARTITION BY pitcher, game_pk ORDER BY play_index)
