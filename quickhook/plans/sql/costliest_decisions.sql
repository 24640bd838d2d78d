-- uses: situation_regret
SELECT pitching_team,
       (row_number() OVER (
           PARTITION BY pitching_team ORDER BY round(runs_diff_adj, 9) DESC, game_pk, at_bat_number, pitch_number
       ))::INT AS place,
       game_pk, at_bat_number, pitch_number, person_id, game_date, situation_id, runs_diff, runs_diff_adj
FROM situation_regret
WHERE n_batters > 3 AND runs_diff_adj > 0
QUALIFY place <= 10
