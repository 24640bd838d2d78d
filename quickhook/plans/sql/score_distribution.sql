-- uses: situation_regret
SELECT game_id, pitching_team, game_date, count(*) AS n_decisions, count(*) - count(runs_diff_adj) AS n_null,
       CASE WHEN count(runs_diff_adj) = count(*) THEN sum(runs_diff_adj) END AS total
FROM situation_regret
GROUP BY game_id, pitching_team, game_date
