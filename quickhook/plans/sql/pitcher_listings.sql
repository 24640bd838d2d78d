SELECT DISTINCT coalesce(canonical, upper(team_abbr)) AS team, roster_date,
       nullif(player_id, '') AS player_id, nullif(player_name, '') AS player_name, pos,
       CASE WHEN regexp_full_match(trim(jersey, ' '), '[0-9]{1,9}') THEN trim(jersey, ' ')::INT END AS jersey,
       nullif(bats, '') AS bats, nullif(throws, '') AS throws
FROM roster_positions LEFT JOIN team_aliases ON code = upper(team_abbr)
WHERE pos IN ('SP', 'RP')
