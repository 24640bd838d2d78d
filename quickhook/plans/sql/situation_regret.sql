-- uses: plate_appearances, candidate_features, score_probabilities, score_expected_runs
WITH scored AS (
    SELECT c.*, pred_wp, pred_new_pitcher, CASE WHEN pred_runs < 0 THEN 0 ELSE pred_runs END AS pred_runs,
           concat_ws('_', p.game_id, p.inning_topbot, p.inning, p.state, fld_score, bat_score) AS situation_id
    FROM candidate_features c
    JOIN plate_appearances p USING (game_pk, at_bat_number, pitch_number)
    JOIN score_probabilities USING (game_pk, at_bat_number, pitch_number, person_id)
    JOIN score_expected_runs USING (game_pk, at_bat_number, pitch_number, person_id)
),
best AS (
    SELECT situation_id,
           CASE WHEN count(pred_wp) = count(*) THEN max(pred_wp) END AS max_wp,
           CASE WHEN count(pred_runs) = count(*) THEN min(pred_runs) END AS min_runs
    FROM scored
    GROUP BY situation_id
)
SELECT game_pk, at_bat_number, pitch_number, person_id, game_date, game_id, pitching_team, situation_id, n_batters,
       new_pitcher, pred_wp, pred_runs, pred_new_pitcher, max_wp, min_runs,
       pred_wp - max_wp AS wp_diff, min_runs - pred_runs AS runs_diff,
       CASE WHEN new_pitcher = 1 THEN runs_diff * (1 - pred_new_pitcher)
            ELSE -runs_diff * pred_new_pitcher END AS runs_diff_adj
FROM scored JOIN best USING (situation_id)
WHERE is_pitching = 1
