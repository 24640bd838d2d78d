SELECT game_date, game_number, hm_tm,
       coalesce(h.canonical, hm_tm) AS home_team, coalesce(a.canonical, vis_tm) AS away_team,
       CASE WHEN hm_runs > vis_runs THEN home_team ELSE away_team END AS winner
FROM game_log
LEFT JOIN team_aliases h ON h.code = hm_tm
LEFT JOIN team_aliases a ON a.code = vis_tm
QUALIFY count(*) OVER (PARTITION BY game_date, hm_tm, vis_tm) <> 2
