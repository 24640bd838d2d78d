-- uses: situation_regret
SELECT * EXCLUDE (new_pitcher, max_wp, min_runs) FROM situation_regret WHERE n_batters > 3
