-- uses: situation_regret
SELECT game_id, game_pk, pitching_team, game_date, count(*) AS n_decisions,
       coalesce(sum(round_even(runs_diff_adj, 2)::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS runs_lost
FROM situation_regret
WHERE n_batters > 3
GROUP BY ALL
