-- uses: serving_plays
SELECT game_pk, at_bat_number, pitch_number, game_date, game_id, pitching_team, pitcher, batter, pitcher_woba,
       batter_woba, pitcher_n_app, batter_n_app, n_batters, pitcher_game_woba, avg_woba, new_pitcher
FROM serving_plays
