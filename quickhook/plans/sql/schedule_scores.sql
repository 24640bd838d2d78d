WITH clubs AS (
    SELECT team_full_name, coalesce(canonical, team_abbreviation) AS team
    FROM teams LEFT JOIN team_aliases ON code = team_abbreviation
    WHERE league_code IN (103, 104)
    QUALIFY row_number() OVER (PARTITION BY team_full_name ORDER BY team_id) = 1
)
SELECT DISTINCT game_pk, game_date, strftime(game_date, '%Y%m%d') || '_' || h.team || '_' || a.team AS game_id,
       h.team AS home_team, a.team AS away_team, teams_home_score AS home_score, teams_away_score AS away_score
FROM game_schedule
LEFT JOIN clubs h ON h.team_full_name = teams_home_team_name
LEFT JOIN clubs a ON a.team_full_name = teams_away_team_name
