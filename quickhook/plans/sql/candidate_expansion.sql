-- uses: play_candidates
SELECT game_pk, at_bat_number, pitch_number, person_id, game_date, pitching_team, pitcher, pos, is_pitching, platoon
FROM play_candidates
