-- uses: plate_appearances, game_winners
SELECT game_pk, at_bat_number, pitch_number, game_date, game_year, game_id, pitching_team, winner,
       (winner = pitching_team)::INT AS win
FROM plate_appearances JOIN game_winners USING (game_date, home_team, away_team)
QUALIFY count(*) OVER (PARTITION BY game_pk, at_bat_number, pitch_number) = 1
