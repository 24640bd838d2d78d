-- uses: candidate_inputs
WITH cells AS (
    SELECT game_date, list_count(map_values(texts)) + list_count(map_values(numbers)) < 15 AS incomplete,
           unnest(map_keys(texts) || map_keys(numbers)) AS feature,
           unnest(map_values(texts) || map_values(numbers)::VARCHAR[]) AS cell
    FROM candidate_inputs JOIN candidate_features USING (game_pk, at_bat_number, pitch_number, person_id)
)
SELECT game_date, feature, count(*) AS n_rows,
       count(*) FILTER (cell IS NULL) AS n_null, count(*) FILTER (incomplete) AS n_incomplete
FROM cells
WHERE feature <> 'intercept'
GROUP BY ALL
