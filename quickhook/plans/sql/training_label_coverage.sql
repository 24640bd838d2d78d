-- uses: plate_appearances, game_winners
WITH matchups AS (
    SELECT game_date, home_team, away_team, count(DISTINCT game_pk) AS n_games, count(*) AS n_plate_appearances
    FROM plate_appearances
    GROUP BY ALL
),
won AS (SELECT game_date, home_team, away_team, count(*) AS n_winners FROM game_winners GROUP BY ALL),
listed AS (
    SELECT game_date, coalesce(h.canonical, hm_tm) AS home_team, coalesce(a.canonical, vis_tm) AS away_team,
           count(*) AS n_logged
    FROM game_log LEFT JOIN team_aliases h ON h.code = hm_tm LEFT JOIN team_aliases a ON a.code = vis_tm
    GROUP BY ALL
)
SELECT matchups.*,
       CASE WHEN n_winners = 1 THEN 'labelled' WHEN n_winners > 1 THEN 'ambiguous'
            WHEN n_logged > 0 THEN 'doubleheader' ELSE 'not_logged' END AS status
FROM matchups
LEFT JOIN won USING (game_date, home_team, away_team)
LEFT JOIN listed USING (game_date, home_team, away_team)
