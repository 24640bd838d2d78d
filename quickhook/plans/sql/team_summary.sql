-- uses: situation_regret
SELECT pitching_team, count(DISTINCT game_pk) AS n_games, count(*) AS n_decisions,
       coalesce(sum(round_even(wp_diff, 3)::DECIMAL(18, 3)), 0)::DECIMAL(18, 3) AS wp_diff_total,
       coalesce(sum(round_even(runs_diff_adj, 3)::DECIMAL(18, 3)), 0)::DECIMAL(18, 3) AS runs_lost_total
FROM situation_regret
WHERE n_batters > 3
GROUP BY pitching_team
