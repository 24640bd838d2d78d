-- uses: serving_features, candidate_expansion, candidate_features
SELECT 'pitches' AS stage, count(*) AS n_rows, max(game_date) AS max_date FROM pitches
UNION ALL SELECT 'plate_appearances', count(*), max(game_date) FROM plate_appearances
UNION ALL SELECT 'serving_features', count(*), max(game_date) FROM serving_features
UNION ALL SELECT 'pitcher_list_load', count(*), max(roster_date) FROM pitcher_listings
UNION ALL SELECT 'roster_history_update', count(*), max(roster_date) FROM roster_history_update
UNION ALL SELECT 'candidate_expansion', count(*), max(game_date) FROM candidate_expansion
UNION ALL SELECT 'candidate_features', count(*), max(game_date) FROM candidate_features
