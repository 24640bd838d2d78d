-- uses: score_expected_runs
WITH alternatives AS (
    SELECT *, count(*) OVER play AS n
    FROM score_expected_runs
    WHERE is_pitching = 0 AND pred_runs IS NOT NULL
    WINDOW play AS (PARTITION BY game_pk, at_bat_number, pitch_number)
    QUALIFY row_number() OVER (play ORDER BY round(pred_runs, 9), person_id) = 1
)
SELECT game_pk, at_bat_number, pitch_number, s.person_id AS pitcher, s.pred_runs AS current_runs,
       coalesce(n, 0) AS n_alternatives, a.person_id AS best_person_id, a.pred_runs AS best_runs,
       s.pred_runs - a.pred_runs AS runs_saved
FROM score_expected_runs s LEFT JOIN alternatives a USING (game_pk, at_bat_number, pitch_number)
WHERE s.is_pitching = 1
