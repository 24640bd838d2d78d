SELECT DISTINCT team_id, roster_date, person_id, coalesce(canonical, team_abbreviation) AS team,
       CASE WHEN regexp_full_match(trim(jersey_number, ' '), '[0-9]{1,9}')
            THEN trim(jersey_number, ' ')::INT END AS jersey,
       person_full_name
FROM active_rosters JOIN teams USING (team_id) LEFT JOIN team_aliases ON code = team_abbreviation
WHERE league_code IN (103, 104)
