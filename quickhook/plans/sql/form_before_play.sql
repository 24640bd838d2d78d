-- uses: ordered_plays
SELECT game_pk, at_bat_number, pitch_number, pitcher, batter,
       avg(woba_value) OVER (PARTITION BY pitcher ORDER BY play_index ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)
           AS prior_pitcher_woba,
       avg(woba_value) OVER (PARTITION BY batter ORDER BY play_index ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)
           AS prior_batter_woba,
       coalesce(sum(coalesce(woba_value, 0)) OVER (
           PARTITION BY pitcher, game_pk ORDER BY play_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ), 0) AS prior_game_woba
FROM ordered_plays
