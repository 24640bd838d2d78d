-- uses: training_probabilities
SELECT game_year, least(floor(20 * probability), 19)::INT AS bin, count(*) AS n_rows,
       count(*) FILTER (new_pitcher = 1) AS n_changes, avg(probability) AS mean_predicted,
       count(*) FILTER (new_pitcher = 1) / count(*) AS observed_rate
FROM training_probabilities
WHERE model_name = 'change'
GROUP BY ALL
