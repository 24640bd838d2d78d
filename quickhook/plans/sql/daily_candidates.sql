-- uses: candidate_features
SELECT game_pk, at_bat_number, pitch_number, person_id, game_date, is_pitching, platoon, pitcher_woba, batter_woba,
       pitcher_game_woba, woba_diff, days_rest, n_games_last_5
FROM candidate_features
WHERE game_date = (SELECT max(game_date) FROM pitches)
