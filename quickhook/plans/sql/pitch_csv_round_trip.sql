SELECT DISTINCT game_pk, at_bat_number, pitch_number, game_year, game_date, player_name, events, on_1b, woba_value,
       release_speed, des, posted_at
FROM pitches
