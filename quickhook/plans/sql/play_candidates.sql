-- uses: serving_plays, pitching_staff
SELECT p.* REPLACE ((stand = throws)::INT AS platoon), person_id, pos, (person_id = pitcher)::INT AS is_pitching
FROM serving_plays p JOIN pitching_staff ON team = pitching_team AND roster_date = game_date
