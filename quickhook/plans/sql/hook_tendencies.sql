-- uses: situation_regret, plate_appearances
SELECT pitching_team, count(*) AS n_decisions, count(*) FILTER (changed) AS n_changes,
       sum(pred_new_pitcher) AS expected_changes,
       (n_changes - expected_changes) / nullif(sqrt(sum(pred_new_pitcher * (1 - pred_new_pitcher))), 0) AS z_score
FROM situation_regret
JOIN (SELECT game_pk, at_bat_number, pitch_number,
             pitcher <> lag(pitcher) OVER (PARTITION BY game_pk, pitching_team
                                           ORDER BY game_date, home_team, away_team, at_bat_number, pitch_number)
                 AS changed
      FROM plate_appearances
      WHERE game_year BETWEEN 2021 AND 2023) USING (game_pk, at_bat_number, pitch_number)
WHERE pred_new_pitcher IS NOT NULL
GROUP BY pitching_team
