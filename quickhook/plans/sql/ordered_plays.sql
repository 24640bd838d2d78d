-- uses: plate_appearances
SELECT *,
       row_number() OVER (ORDER BY game_date, home_team, away_team, at_bat_number, game_pk, pitch_number) AS play_index
FROM plate_appearances
