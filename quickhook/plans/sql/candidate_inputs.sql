-- uses: candidate_features
SELECT game_pk, at_bat_number, pitch_number, person_id, is_pitching,
       MAP {'stand': stand, 'p_throws': p_throws, 'inning': inning::VARCHAR, 'inning_topbot': inning_topbot,
            'state': state} AS texts,
       MAP {'intercept': 1, 'score_diff': score_diff, 'platoon': platoon, 'pitcher_woba': pitcher_woba,
            'batter_woba': batter_woba, 'pitcher_game_woba': pitcher_game_woba, 'woba_diff': woba_diff,
            'days_rest': days_rest, 'n_games_last_5': n_games_last_5, 'n_batters': n_batters} AS numbers
FROM candidate_features
