-- uses: plate_appearances
SELECT game_pk, at_bat_number, pitch_number, game_date, pitcher, batter,
       count(*) OVER (PARTITION BY pitcher ORDER BY game_date RANGE INTERVAL 100 DAYS PRECEDING) AS pitcher_n_app,
       count(*) OVER (PARTITION BY batter ORDER BY game_date RANGE INTERVAL 100 DAYS PRECEDING) AS batter_n_app
FROM plate_appearances
