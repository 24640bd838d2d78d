-- uses: situation_regret, plate_appearances
WITH decided AS (
    SELECT date_trunc('month', d.game_date)::DATE AS month_start, runs_scored, new_pitcher, pred_runs,
           least(greatest(pred_new_pitcher, 1e-15), 1 - 1e-15) AS p,
           pred_runs IS NOT NULL AND pred_new_pitcher IS NOT NULL AS scored
    FROM situation_regret d JOIN plate_appearances USING (game_pk, at_bat_number, pitch_number)
)
SELECT month_start, count(*) AS n_decisions, count(*) FILTER (scored) AS n_scored,
       sqrt(avg((pred_runs - runs_scored) ** 2) FILTER (scored)) AS runs_rmse,
       stddev_pop(runs_scored) FILTER (scored) AS runs_baseline_rmse,
       -avg(new_pitcher * ln(p) + (1 - new_pitcher) * ln(1 - p)) FILTER (scored) AS change_log_loss,
       -avg(new_pitcher * ln(0.1) + (1 - new_pitcher) * ln(0.9)) FILTER (scored) AS change_baseline_log_loss
FROM decided
GROUP BY month_start
