-- uses: schedule_scores, plate_appearances, pitching_staff, team_game_scores
WITH sides AS (
    SELECT *, unnest(['home', 'away']) AS side, unnest([home_team, away_team]) AS pitching_team
    FROM schedule_scores
    WHERE year(game_date) = 2023
),
counted AS (
    SELECT s.*, coalesce(n_decisions, 0) AS n_decisions,
           (SELECT count(*) FROM plate_appearances p WHERE p.game_year = 2023 AND p.game_id = s.game_id
                AND p.game_pk = s.game_pk AND p.pitching_team = s.pitching_team) AS n_plays,
           (SELECT count(*) FROM pitching_staff WHERE team = s.pitching_team AND roster_date = s.game_date) AS n_staff
    FROM sides s LEFT JOIN team_game_scores USING (game_id, game_pk, pitching_team)
)
SELECT game_pk, game_date, side, pitching_team, n_plays, n_staff, n_decisions,
       CASE WHEN n_decisions > 0 THEN 'ready' WHEN game_id IS NULL THEN 'unknown_club' WHEN n_plays = 0 THEN 'no_plays'
            WHEN n_staff = 0 THEN 'no_staff' ELSE 'no_decisions' END AS status
FROM counted
