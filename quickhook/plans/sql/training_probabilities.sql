-- uses: training_table_build
WITH inputs AS (
    SELECT *,
           MAP {'stand': stand, 'p_throws': p_throws, 'inning': inning::VARCHAR, 'inning_topbot': inning_topbot,
                'state': state} AS texts,
           MAP {'intercept': 1, 'score_diff': score_diff, 'platoon': platoon, 'pitcher_woba': pitcher_woba,
                'batter_woba': batter_woba, 'pitcher_game_woba': pitcher_game_woba, 'woba_diff': woba_diff,
                'days_rest': days_rest, 'n_games_last_5': n_games_last_5, 'n_batters': n_batters} AS numbers
    FROM training_table_build
),
summands AS (
    SELECT game_pk, at_bat_number, pitch_number, game_year, inning, win, new_pitcher, model_name,
           estimate * CASE
               WHEN term LIKE '%=%' THEN (texts[split_part(term, '=', 1)] = split_part(term, '=', 2))::INT
               WHEN term LIKE '%:%' THEN numbers[split_part(term, ':', 1)] * numbers[split_part(term, ':', 2)]
               ELSE numbers[term] END AS summand
    FROM inputs, model_terms
)
SELECT * EXCLUDE summand, 1 / (1 + exp(-fsum(summand))) AS probability
FROM summands
GROUP BY ALL
HAVING count(summand) = count(*)
