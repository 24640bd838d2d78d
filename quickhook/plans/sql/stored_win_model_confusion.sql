-- uses: training_probabilities
SELECT game_year, inning, (probability >= 0.5)::INT AS vote,
       count(*) FILTER (win = 0) AS n_lost, count(*) FILTER (win = 1) AS n_won
FROM training_probabilities
WHERE model_name = 'win'
GROUP BY ALL
