-- uses: candidate_features
WITH RECURSIVE numbered AS MATERIALIZED (SELECT row_number() OVER () AS candidate, * FROM candidate_features),
walk AS (
    SELECT candidate, node_id FROM numbered, model_trees WHERE node_depth = 0
    UNION ALL
    SELECT candidate,
           CASE WHEN CASE feature
               WHEN 'stand' THEN list_contains(left_levels, stand)
               WHEN 'p_throws' THEN list_contains(left_levels, p_throws)
               WHEN 'inning' THEN list_contains(left_levels, inning::VARCHAR)
               WHEN 'inning_topbot' THEN list_contains(left_levels, inning_topbot)
               WHEN 'state' THEN list_contains(left_levels, state)
               WHEN 'score_diff' THEN score_diff <= threshold
               WHEN 'platoon' THEN platoon <= threshold
               WHEN 'pitcher_woba' THEN pitcher_woba <= threshold
               WHEN 'batter_woba' THEN batter_woba <= threshold
               WHEN 'pitcher_game_woba' THEN pitcher_game_woba <= threshold
               WHEN 'woba_diff' THEN woba_diff <= threshold
               WHEN 'days_rest' THEN days_rest <= threshold
               WHEN 'n_games_last_5' THEN n_games_last_5 <= threshold
               WHEN 'n_batters' THEN n_batters <= threshold
           END THEN left_id ELSE right_id END
    FROM walk JOIN model_trees USING (node_id) JOIN numbered USING (candidate)
    WHERE kind <> 'leaf'
)
SELECT game_pk, at_bat_number, pitch_number, person_id, is_pitching, tree_number,
       CASE WHEN platoon IS NOT NULL AND batter_woba IS NOT NULL THEN prediction END AS vote
FROM walk JOIN model_trees USING (node_id) JOIN numbered USING (candidate)
WHERE kind = 'leaf'
